"""Apply a saved preprocessing step or model to a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import select
from tablewright.sources.folders import exists, is_complete
from tablewright.sources.tables import read_table_or_empty
from tablewright.steps import Step
from tablewright.streaming.job import StreamJob


def fit_if_not_saved(
    spark: SparkSession, fit_fn: Callable[[], Step], step_dir: str
) -> str:
    """Fit and save a step unless it is already saved, so that a restarted stream reuses its model.

    Returns the saved step's path. An incomplete save is left in place, and the retry uses a path with a numeric suffix.
    """
    path, attempt = step_dir, 1
    while not is_complete(spark, f"{path}/metadata"):
        if not exists(spark, path):
            fit_fn().save(path)
            break
        attempt += 1
        path = f"{step_dir}-{attempt}"
    return path


def apply_to_stream(
    stream_df: DataFrame, step_dir: str, columns: Sequence[str], folder: str
) -> StreamJob:
    """Transform a stream with a saved step and append the selected ``columns`` to ``<folder>/table``.

    The query is stateless and never refits the step. The file sink's commit log guarantees exactly-once output.
    """
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    transformed_df = select(
        Step.read().session(spark).load(step_dir).transform(stream_df), columns
    )
    writer = transformed_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        writer,
        folder,
        lambda: read_table_or_empty(spark, table_path, transformed_df.schema),
    )
