"""Read and write dataset variants stored as ``<root>/<stage>/strategy=<name>``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import require_choice
from tablewright.plans.parallel import map_concurrently
from tablewright.sources.csv_files import write_csv
from tablewright.sources.folders import holds, claim_output_path, list_subfolders
from tablewright.sources.tables import read_table

STRATEGY = "strategy"
FORMATS = ("csv", "parquet")

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_stage(
    variants: Mapping[str, DataFrame],
    root: str,
    stage: str,
    file_format: str = "csv",
    compress: bool = False,
) -> None:
    """Overwrite a stage with one variant per strategy. CSV output is gzipped if ``compress`` is set.

    The variants are written concurrently, because a single partitioned write would sort all their rows by strategy.
    """
    require_choice("format", file_format, FORMATS)
    spark = next(iter(variants.values())).sparkSession
    path = claim_output_path(spark, root, stage)
    # Clear the stage with a partitioned overwrite of an empty DataFrame.
    empty_writer = (
        spark.range(0)
        .selectExpr("id", f"'' AS {STRATEGY}")
        .write.option(_MARK_SUCCESS_KEY, False)
    )
    empty_writer.save(
        path, "csv", "overwrite", STRATEGY, partitionOverwriteMode="static"
    )

    def write_variant(strategy: str) -> None:
        folder = f"{path}/{STRATEGY}={strategy}"
        if file_format == "csv":
            write_csv(variants[strategy], folder, compress=compress)
        else:
            variants[strategy].write.parquet(folder)

    map_concurrently(spark, write_variant, variants)


def find_variants(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Return the (stage, strategy) pair of every variant under ``root``."""
    prefix = f"{STRATEGY}="
    return [
        (stage, name.removeprefix(prefix))
        for stage in list_subfolders(spark, root)
        if holds(spark, f"{root}/{stage}", f"{prefix}*")
        for name in list_subfolders(spark, f"{root}/{stage}")
        if name.startswith(prefix)
    ]


def read_variant(
    spark: SparkSession, root: str, stage: str, strategy: str
) -> DataFrame:
    """Read a single variant without scanning the other variants' files."""
    return read_table(spark, f"{root}/{stage}/{STRATEGY}={strategy}")
