"""Storage for intermediate results that tolerates executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.folders import create_temp_folder, temporary_subfolder

_SCRATCH_SCOPE_KEY = "tablewright.scratchScope"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Create a folder for intermediate data that is deleted when its ``scratch_scope`` or the application ends."""
    scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    path = f"{scope}/{uuid.uuid4().hex}" if scope else new_folder_path(spark, "scratch")
    create_temp_folder(spark, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit. Recommended for long-running sessions.

    Results must be written or collected inside the block. Other threads are not affected.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with temporary_subfolder(spark, get_shared_folder(spark)) as folder:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, truncating its lineage.

    Unlike ``checkpoint()``, this allows column pruning in later passes and gives Spark accurate
    size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
