"""Batch-load the heat-demand feed from CSV files stored in a folder or a table."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.parallel import ensure_min_partitions, run_concurrently
from tablewright.plans.storage import materialize
from tablewright.reporting import report
from tablewright.sources.csv_files import write_csv
from tablewright.sources.folders import claim_output_path, require_outputs_absent
from tablewright.sources.heat_feed import (
    FIELDS,
    UTC_OFFSET_HOURS,
    bad_lines,
    filter_valid_lines,
    parse_feed,
    read_feed,
)
from tablewright.sources.search_index import (
    SearchIndexClient,
    to_documents,
    index_name,
    rebuild_bulk_folder,
    send_documents,
)


def export_feed(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write the valid lines, in local time, to ``export`` and the invalid lines to ``rejected``."""
    require_outputs_absent(spark, output_dir, "export", "rejected")
    parsed_df = materialize(
        parse_feed(ensure_min_partitions(read_feed(spark, source)), utc_offset_hours=0)
    )
    *_, num_rejected = run_concurrently(
        spark,
        lambda: write_csv(
            filter_valid_lines(parsed_df), f"{output_dir}/export", FIELDS
        ),
        lambda: bad_lines(parsed_df).write.json(f"{output_dir}/rejected"),
        bad_lines(parsed_df).count,
    )
    report("feed export", bad_lines=num_rejected)
    return filter_valid_lines(parsed_df)


def load_index(
    spark: SparkSession,
    source: DataFrame | str,
    index: str,
    output_dir: str,
    client: SearchIndexClient | None = None,
    utc_offset_hours: int = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Rebuild the index with one document per valid line, and return the lines with their documents.

    Bulk requests are written to ``<output_dir>/index/<index>``. If ``client`` is given, the live index is also rebuilt.
    Invalid lines and rejected documents are counted in the report and written to ``rejected/<index>``.
    """
    index = index_name(index)
    parsed_df = materialize(
        parse_feed(ensure_min_partitions(read_feed(spark, source)), utc_offset_hours)
    )
    documents, rejected_df = to_documents(
        filter_valid_lines(parsed_df), index, ["file_name", "line_no"], FIELDS
    ), bad_lines(parsed_df)
    if client:
        client.recreate(index)
        responses_df = materialize(send_documents(documents, client.send))
        documents = responses_df.filter("refusal IS NULL").drop("refusal")
        failed_df = responses_df.filter("refusal IS NOT NULL")
        rejected_df = rejected_df.unionByName(
            failed_df.selectExpr(
                "file_name",
                "line_no",
                "'refused' AS problem",
                "document AS line",
                "refusal",
            ),
            allowMissingColumns=True,
        )
    *_, skipped_counts = run_concurrently(
        spark,
        lambda: rebuild_bulk_folder(documents, output_dir, index),
        lambda: rejected_df.write.mode("overwrite").json(
            f"{claim_output_path(spark, output_dir, 'rejected')}/{index}"
        ),
        rejected_df.groupBy("problem").count().collect,
    )
    report("index load", index=index, skipped=dict(skipped_counts))
    return documents
