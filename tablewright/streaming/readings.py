"""Streaming jobs for sensor readings: deduplicated ingestion and missing-value monitoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.profile import null_profile
from tablewright.plans.bounded import collect_bounded, create_local_df
from tablewright.plans.storage import cached
from tablewright.reporting import report
from tablewright.sources.folders import (
    list_complete_versions,
    exists,
    is_complete,
    claim_output_path,
)
from tablewright.sources.tables import read_table_or_empty
from tablewright.steps import Step
from tablewright.streaming.job import StreamJob

MAX_PARTS_PER_BATCH = 100_000


def store_deduplicated(
    stream_df: DataFrame,
    key_column: str,
    partition_expr: Column,
    step: Step,
    folder: str,
) -> StreamJob:
    """Apply a step to each new row and append it to the table, skipping rows whose key already exists.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict a key from streaming state.
    Batches are instead deduplicated against the output table. It is partitioned by ``partition_expr``, an integer
    that must be equal for all duplicates, such as the day they first arrived. Each batch reads keys only from
    the partitions its rows belong to, so its cost does not grow with the table's history. A replayed batch
    skips the rows written by its first attempt and appends the rest.
    """
    spark = stream_df.sparkSession
    table_path = claim_output_path(stream_df.sparkSession, folder, "table")
    schema = step.transform(stream_df).schema

    def write_batch(incoming_df: DataFrame, batch_id: int) -> None:
        with cached(
            incoming_df.withColumn(
                "part", F.coalesce(partition_expr.cast("long"), F.lit(0))
            )
        ) as batch_df:
            affected_partitions = collect_bounded(
                batch_df.select("part").distinct(),
                MAX_PARTS_PER_BATCH,
                "parts in a batch",
            )
            paths = [
                path
                for row in affected_partitions
                if exists(spark, path := f"{table_path}/part={row.part}")
            ]
            new_df = batch_df.dropDuplicates([key_column])
            if paths:
                existing_keys_df = batch_df.sparkSession.read.schema(
                    StructType([schema[key_column]])
                ).parquet(*paths)
                new_df = new_df.join(existing_keys_df, key_column, "left_anti")
            step.transform(new_df).hint("rebalance", "part").write.partitionBy(
                "part"
            ).mode("append").parquet(table_path)
            report("stored batch", batch=batch_id, parts_read=len(paths))

    return StreamJob(
        stream_df.writeStream.foreachBatch(write_batch),
        folder,
        lambda: read_table_or_empty(spark, table_path, schema),
    )


def running_null_profile(
    stream_df: DataFrame,
    columns: Sequence[str],
    sparse_ratio: float,
    group_by: Sequence[str],
    folder: str,
) -> StreamJob:
    """Write the cumulative ``null_profile`` to ``<folder>/profile/batch=<n>`` after each batch.

    Readers use the latest complete version, so they never see a partial write. The state is one row of
    counts per group. Spark versions it per batch, so a replay does not double-count rows.
    """
    spark = stream_df.sparkSession
    path = claim_output_path(stream_df.sparkSession, folder, "profile")
    profile_df = null_profile(stream_df, columns, sparse_ratio, group_by)

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be computed, or Spark would not commit the state.
        version_path = f"{path}/batch={batch_id}"
        snapshot_df.write.save(
            version_path,
            "noop" if is_complete(spark, version_path) else "parquet",
            "overwrite",
        )

    def read_latest_snapshot() -> DataFrame:
        if versions := list_complete_versions(spark, path, "batch"):
            return read_table_or_empty(
                spark, f"{path}/batch={versions[-1]}", profile_df.schema
            )
        return create_local_df(spark, [], profile_df.schema)

    return StreamJob(
        profile_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        folder,
        read_latest_snapshot,
    )
