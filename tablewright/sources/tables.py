"""A common interface for reading job inputs from any supported source."""

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.expressions import column
from tablewright.functions.json_text import LOSSLESS_JSON_OPTIONS, to_json_document
from tablewright.plans.bounded import create_local_df
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.folders import exists, holds
from tablewright.sources.sql_tables import SqlTable

Source = DataFrame | CsvFiles | SqlTable | str


def read_table(
    spark: SparkSession, source: Source, as_text: Sequence[str] = ()
) -> DataFrame:
    """Read a source. A plain path is read as comma-separated CSV if its files have a CSV extension, else as Parquet.

    For CSV, type inference is skipped for the ``as_text`` columns.
    """
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, str):
        if not (
            source.lower().endswith((".csv", ".csv.gz"))
            or holds(spark, source, "*.{csv,csv.gz}")
        ):
            return spark.read.parquet(source)
        source = CsvFiles(source)
    if isinstance(source, CsvFiles):
        source = replace(source, as_text=(*source.as_text, *as_text))
    return source.read(spark)


def read_date_range(
    spark: SparkSession,
    source: Source,
    date_column: str,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Read the rows from ``start_date`` to ``end_date``, inclusive. The filter is pushed down to the source."""
    is_partitioned_by_date = (
        isinstance(source, SqlTable)
        and source.split_by == date_column
        and start_date <= end_date
    )
    df = (
        source.read(spark, (start_date, end_date))
        if is_partitioned_by_date
        else read_table(spark, source)
    )
    return df.filter(
        (column(date_column) >= start_date)
        & (column(date_column) < end_date + datetime.timedelta(days=1))
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if the path does not exist yet."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load(path)
        .select(*map(column, schema.names))
    )


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 JSON object per row, then read back each ``document`` with its parsed columns."""
    df.select(to_json_document(df, df.columns)).write.text(path)
    documents = df.sparkSession.read.text(path).withColumnRenamed("value", "document")
    return documents.withColumn(
        "row", F.from_json("document", df.schema, LOSSLESS_JSON_OPTIONS)
    ).select("row.*", "document")
