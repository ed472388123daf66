"""Run a streaming query continuously or until all available input is processed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewright.plans.parallel import ensure_min_partitions
from tablewright.sources.folders import exists, is_complete, claim_output_path

MIN_FILES_PER_BATCH = 4
MAX_FILES_PER_CORE = 4


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. ``stored`` reads the current contents of its sink."""

    writer: DataStreamWriter
    folder: str
    stored: Callable[[], DataFrame]

    def _start(self, **trigger_options) -> StreamingQuery:
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query and process new input every ``interval`` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all input since the last checkpoint in micro-batches, then return the sink's contents."""
        self._start(availableNow=True).awaitTermination()
        return self.stored()


def replay_as_stream(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Replay a DataFrame as a stream of at least ``batches`` micro-batches, to backfill a streaming job.

    The rows are copied unchanged to ``<folder>/arrivals``, unless an earlier run completed the copy.
    Live files can be added to the same folder afterwards.
    """
    spark = df.sparkSession
    landing_path = claim_output_path(spark, folder, "arrivals")
    if not is_complete(spark, landing_path):
        ensure_min_partitions(df, batches * MIN_FILES_PER_BATCH).write.mode(
            "overwrite"
        ).parquet(landing_path)
    return _stream_folder(spark, landing_path, df.schema, batches)


def replay_parquet(
    spark: SparkSession,
    path: str,
    folder: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> DataFrame:
    """Like ``replay_as_stream``, but stream a Parquet table in place, including files added to it later.

    The table is copied only if it has fewer files than ``batches``. A stream that started from a copy resumes from it.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < batches or exists(spark, f"{folder}/arrivals"):
        return replay_as_stream(df.select(*columns), folder, batches)
    return _stream_folder(spark, path, df.schema, batches).select(*columns)


def _stream_folder(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> DataFrame:
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_trigger = min(
        max(num_files // batches, 1),
        MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )
