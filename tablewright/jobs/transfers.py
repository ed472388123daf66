"""Ingestion and export jobs for the heat-demand feed, SQL table extracts and paginated readings."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import datasets
from tablewright.operators.rows import nest_records, slice_rows
from tablewright.plans.parallel import ensure_min_partitions
from tablewright.sources.csv_documents import infer_columns
from tablewright.sources.heat_feed import FIELDS
from tablewright.sources.tables import (
    Source,
    export_json_lines,
    read_date_range,
    read_table,
)
from tablewright.workflows import heat

HEAT_INDEX = "HEAT_DEMAND_STAT_HOUR"
PAGE_SIZE = 100


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a common schema for all heat-demand files and count the missing values in each column."""
    return infer_columns(
        ensure_min_partitions(
            datasets.table(spark, data_dir, "heat_feed_files").select("csv_text")
        )
    )


def heat_feed_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Combine the heat-demand files from the table or the ``feed_dir`` directory into one CSV export."""
    source = feed_dir or datasets.table(spark, data_dir, "heat_feed_files")
    records = heat.export_feed(
        spark,
        source,
        datasets.resolve_output_dir(spark, output_dir, "heat_feed_export"),
    )
    return records.select("file_name", "site_id", *FIELDS)


def heat_index_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index: str = HEAT_INDEX,
) -> DataFrame:
    """Rebuild the hourly heat-demand search index, with one document per line and timestamps in UTC."""
    files = datasets.table(spark, data_dir, "heat_feed_files")
    documents = heat.load_index(
        spark,
        files,
        index,
        datasets.resolve_output_dir(spark, output_dir, "heat_index_load"),
    )
    return documents.select(
        "file_name", "line_no", "index_name", "doc_id", *FIELDS, "document"
    )


def meter_range_extract(
    spark: SparkSession,
    data_dir: str,
    source: Source | None = None,
    start_date: datetime.date = datetime.date(2020, 1, 1),
    end_date: datetime.date = datetime.date(2020, 12, 31),
) -> DataFrame:
    """Read daily power-meter values for a date range from the Parquet dump or a ``source`` such as a database."""
    meter_source = f"{data_dir}/power_meter_days.parquet" if source is None else source
    return read_date_range(spark, meter_source, "dt", start_date, end_date)


def vibration_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Export the vibration table from the Parquet dump or ``source`` as JSON Lines, and read it back."""
    records = read_table(
        spark, f"{data_dir}/vibration_readings.parquet" if source is None else source
    )
    return export_json_lines(
        records,
        f"{datasets.resolve_output_dir(spark, output_dir, 'vibration_json_export')}/records",
    )


def vibration_group_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each vibration channel's records into one array. For large channels, use ``vibration_record_pages``."""
    return nest_records(
        datasets.table(spark, data_dir, "vibration_readings"),
        "channel_name",
        "record_id",
    )


def vibration_record_pages(
    spark: SparkSession, data_dir: str, page_size: int = 10_000
) -> DataFrame:
    """Paginate each vibration channel's records into arrays of at most ``page_size`` to bound the row size."""
    return nest_records(
        datasets.table(spark, data_dir, "vibration_readings"),
        "channel_name",
        "record_id",
        page_size,
    )


def row_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the readings in time order, and the page starting at the midpoint."""
    columns = ["reading_id", "unit_id", "read_at", "tp3", "oil_temperature", "y"]
    readings = datasets.load_readings(spark, data_dir).select(columns)
    return slice_rows(
        readings,
        ["read_at", "reading_id"],
        lambda n_rows: [range(start, start + PAGE_SIZE) for start in (0, n_rows // 2)],
    )
