"""Read and parse the hourly heat demand feed: one small CSV file per site per day, in local time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.temporal import format_iso_timestamp, parse_timestamp
from tablewright.functions.text import parse_decimal
from tablewright.sources.csv_documents import (
    cell,
    explode_csv_lines,
    matches_header_length,
)
from tablewright.sources.file_tables import read_files

# Feed record fields and the UTC offset of the source timestamps.
MEASURES = (
    "heat_demand_hour_mean",
    "heat_demand_hour_max",
    "heat_demand_hour_min",
    "heat_demand_hour_total",
)
FIELDS = ("date", *MEASURES, "reg_dt")
UTC_OFFSET_HOURS = 9

# Source files are named heat_<time>_<site>_<serial>.csv.
SITE_ID_PATTERN = r"_(\d+)_\d+\.csv$"


def normalize_feed_files(
    files_df: DataFrame, site_pattern: str = SITE_ID_PATTERN
) -> DataFrame:
    """Convert batch or streaming raw files to ``file_name``, ``site_id`` and ``csv_text`` columns."""
    site_id = F.regexp_extract("file_name", site_pattern, 1).try_cast("bigint")
    return files_df.select(
        "file_name",
        site_id.alias("site_id"),
        F.col("file_bytes").cast("string").alias("csv_text"),
    )


def read_feed(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read the feed from a folder of CSV files. A DataFrame with one file per row is returned unchanged."""
    return (
        source
        if isinstance(source, DataFrame)
        else normalize_feed_files(read_files(spark, source))
    )


def parse_feed(
    files_df: DataFrame, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Parse each data line into ``FIELDS``. Malformed rows get an error in ``problem`` and keep the raw ``line``."""
    lines_df = explode_csv_lines(
        files_df.select("file_name", "site_id", "csv_text")
    ).filter("NOT is_header")
    timestamped_df = lines_df.withColumn("time", parse_timestamp(cell("date")))
    parse_error = F.when(~matches_header_length(), "wrong number of fields").when(
        F.col("time").isNull(), "unreadable date"
    )
    return timestamped_df.select(
        "file_name",
        "line_no",
        "site_id",
        format_iso_timestamp(F.col("time"), utc_offset_hours).alias("date"),
        *(parse_decimal(cell(name)).alias(name) for name in MEASURES),
        F.nullif(cell("reg_dt"), F.lit("")).alias("reg_dt"),
        parse_error.alias("problem"),
        F.when(parse_error.isNotNull(), F.col("line")).alias("line"),
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NULL").drop("problem", "line")


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "line"
    )
