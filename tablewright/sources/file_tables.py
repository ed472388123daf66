"""Read a folder of arbitrary files as a DataFrame of ``file_name``, ``created_at`` and ``file_bytes``."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.bounded import create_local_df
from tablewright.plans.storage import materialize
from tablewright.sources.folders import get_task_filesystem, qualify_path

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _with_file_metadata(files_df: DataFrame, root: str) -> DataFrame:
    """Select the relative name, timestamp and content. Creation time is unavailable, so use modification time."""
    return files_df.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created_at"),
        F.col("content").alias("file_bytes"),
    )


def read_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Recursively read all non-hidden files in a folder. A DataFrame source is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    root = qualify_path(spark, source)
    empty_files_df = _with_file_metadata(
        _find_empty_files(spark, root).withColumn("content", F.lit(b"")), root
    )
    return read_non_empty_files(spark, root).unionByName(empty_files_df)


def read_non_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder with Spark's ``binaryFile`` source, which skips empty files."""
    root = qualify_path(spark, folder)
    return _with_file_metadata(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root),
        root,
    )


def _find_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Find empty files by breadth-first traversal, distributing each level's listing across the cluster."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_root = get_task_filesystem(root)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = filesystem.get_file_info(
                fs.FileSelector(fs_root + path.removeprefix(root))
            )
            if matches := [
                entry
                for entry in entries
                if not entry.size and not entry.base_name.startswith(("_", "."))
            ]:
                paths = [root + entry.path.removeprefix(fs_root) for entry in matches]
                mtimes = pa.array(
                    [entry.mtime for entry in matches], pa.timestamp("us", "UTC")
                )
                is_folder = [entry.type == fs.FileType.Directory for entry in matches]
                yield pa.record_batch(
                    {"path": paths, "modificationTime": mtimes, "is_folder": is_folder}
                )

    level_dfs = []
    folders_df = create_local_df(spark, [(root,)], "path string")
    while num_folders := folders_df.count():
        repartitioned_df = folders_df.repartition(
            min(num_folders, 4 * spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(
                    list_entries,
                    "path string, modificationTime timestamp, is_folder boolean",
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder")


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream non-empty files as they arrive in a landing folder."""
    root = qualify_path(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _with_file_metadata(
        reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        ).load(root),
        root,
    )
