"""Streaming jobs for heat-demand files: append every valid line, or upsert the latest per site and hour."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.json_text import LOSSLESS_JSON_OPTIONS
from tablewright.plans.bounded import collect_bounded, create_local_df
from tablewright.plans.storage import cached
from tablewright.sources.folders import (
    list_complete_versions,
    is_complete,
    claim_output_path,
    list_subfolders,
)
from tablewright.sources.heat_feed import (
    UTC_OFFSET_HOURS,
    bad_lines,
    filter_valid_lines,
    parse_feed,
)
from tablewright.sources.search_index import document_id
from tablewright.sources.tables import read_table_or_empty
from tablewright.streaming.job import StreamJob

SITE_BUCKETS = 8
MAX_SHARDS_PER_COMPACTION = 100_000


def _build_valid_lines_writer(
    parsed_df: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes valid lines to ``write_batch`` and quarantines invalid ones in ``<folder>/rejected``."""
    rejected_path = claim_output_path(parsed_df.sparkSession, folder, "rejected")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            bad_lines(batch_df).write.mode("overwrite").json(
                f"{rejected_path}/batch={batch_id}"
            )
            write_batch(filter_valid_lines(batch_df), batch_id)

    return parsed_df.writeStream.foreachBatch(process_batch)


def forward_lines(
    files: DataFrame, folder: str, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> StreamJob:
    """Append one JSON document per valid line to ``<folder>/index``.

    Each batch writes to its own subfolder, which is overwritten on replay, so no line is lost or duplicated.
    """
    index_path = claim_output_path(files.sparkSession, folder, "index")
    parsed_df = parse_feed(files, utc_offset_hours)

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        documents = lines.withColumn("doc_id", document_id(["file_name", "line_no"]))
        documents.write.mode("overwrite").options(**LOSSLESS_JSON_OPTIONS).json(
            f"{index_path}/batch={batch_id}"
        )

    def read_sink() -> DataFrame:
        return read_table_or_empty(
            files.sparkSession, index_path, filter_valid_lines(parsed_df).schema, "json"
        )

    return StreamJob(
        _build_valid_lines_writer(parsed_df, folder, append_batch), folder, read_sink
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line per site and hour by registration time, breaking ties by highest file name, then line number."""
    window = Window.partitionBy("site_id", "date").orderBy(
        F.desc("reg_dt"), F.desc("file_name"), F.desc("line_no")
    )
    return (
        lines.withColumn("age", F.row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def upsert_latest_lines(
    files: DataFrame, folder: str, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> StreamJob:
    """Upsert each batch into a merge-on-read table in ``folder``, deduplicated by ``get_latest_lines``.

    Each batch writes its latest lines to ``<folder>/table/batch=<n>`` without reading existing data, so its cost
    depends only on the batch size and replays are idempotent. Versions are resolved at read time; run
    ``compact_latest_lines`` periodically to keep reads cheap.
    """
    spark = files.sparkSession
    table_path = claim_output_path(files.sparkSession, folder, "table")
    parsed_df = parse_feed(files, utc_offset_hours)
    schema = filter_valid_lines(parsed_df).schema

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        if not is_complete(spark, path := f"{table_path}/batch={batch_id}"):
            get_latest_lines(lines).write.mode("overwrite").parquet(path)

    def read_sink() -> DataFrame:
        shard_paths, batch_paths = _list_snapshot_paths(spark, folder)
        paths = [*shard_paths.values(), *batch_paths.values()]
        return get_latest_lines(
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )

    return StreamJob(
        _build_valid_lines_writer(parsed_df, folder, upsert_batch), folder, read_sink
    )


def _list_snapshot_paths(
    spark: SparkSession, folder: str
) -> tuple[dict[str, str], dict[int, str]]:
    """Return the paths of each shard's latest compacted version and of the batches written since the last compaction."""
    compactions = list_complete_versions(spark, f"{folder}/compacted", "upto")
    roots = [
        f"{folder}/compacted/upto={last_batch_id}" for last_batch_id in compactions
    ]
    shard_paths = {
        name.removeprefix("shard="): f"{root}/{name}"
        for root in roots
        for name in list_subfolders(spark, root)
    }
    pending_ids = [
        n
        for n in list_complete_versions(spark, f"{folder}/table", "batch")
        if n > max(compactions, default=-1)
    ]
    return shard_paths, {
        batch_id: f"{folder}/table/batch={batch_id}" for batch_id in pending_ids
    }


def compact_latest_lines(spark: SparkSession, folder: str) -> None:
    """Compact the batches written by ``upsert_latest_lines`` into shards by day and site bucket.

    Only the shards affected by those batches get a new version. Nothing is modified in place, so compaction
    can run concurrently with the stream and its readers, and is safe to interrupt at any point.
    """
    shard_paths, batch_paths = _list_snapshot_paths(spark, folder)
    if not batch_paths:
        return
    shard_key = F.concat_ws(
        "_",
        F.substring_index("date", "T", 1),
        F.pmod(F.hash("site_id"), F.lit(SITE_BUCKETS)),
    )
    pending_df = spark.read.parquet(*batch_paths.values())
    affected_shards = collect_bounded(
        pending_df.select(shard_key).distinct(),
        MAX_SHARDS_PER_COMPACTION,
        "shards to compact",
    )
    paths = [
        *batch_paths.values(),
        *(shard_paths[name] for (name,) in affected_shards if name in shard_paths),
    ]
    latest_df = get_latest_lines(
        spark.read.schema(pending_df.schema).parquet(*paths)
    ).withColumn("shard", shard_key)
    version_path = (
        f"{claim_output_path(spark, folder, 'compacted')}/upto={max(batch_paths)}"
    )
    latest_df.hint("rebalance", "shard").write.save(
        version_path, "parquet", "overwrite", "shard", partitionOverwriteMode="static"
    )
