"""Backfills that run the streaming jobs over historical data.

Each job replays its table as a stream, processes all available data and returns the contents of its sink.
Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import datasets
from tablewright.jobs.datasets import PAYMENT_FEATURES, SENSORS, table_path
from tablewright.operators.reshape import TransformColumns
from tablewright.operators.scale import fit_median_minmax
from tablewright.plans.parallel import run_concurrently
from tablewright.sources.heat_feed import FIELDS
from tablewright.steps import Recipe
from tablewright.streaming.apply import apply_to_stream, fit_if_not_saved
from tablewright.streaming.heat import forward_lines, upsert_latest_lines
from tablewright.streaming.job import replay_parquet
from tablewright.streaming.readings import running_null_profile, store_deduplicated
from tablewright.workflows.training import train_with_median_imputation


def heat_stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid line of the incoming heat-demand files to the index exactly once."""
    job_dir = datasets.resolve_output_dir(spark, output_dir, "heat_stream_ingest")
    stream_df = replay_parquet(spark, table_path(data_dir, "heat_feed_files"), job_dir)
    return forward_lines(stream_df, job_dir).catch_up()


def heat_index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest document per site and hour as heat-demand files are redelivered and revised."""
    job_dir = datasets.resolve_output_dir(spark, output_dir, "heat_index_upsert")
    stream_df = replay_parquet(spark, table_path(data_dir, "heat_feed_files"), job_dir)
    return (
        upsert_latest_lines(stream_df, job_dir)
        .catch_up()
        .select("site_id", *FIELDS, "file_name")
    )


def stream_prepare_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and scale incoming readings using a recipe fitted on the labelled readings."""
    job_dir = datasets.resolve_output_dir(spark, output_dir, "stream_prepare_readings")
    readings_df = datasets.load_readings(spark, data_dir)
    columns = ["reading_id", "unit_id", "read_at", *SENSORS]
    labelled_df = readings_df.filter("y IS NOT NULL")
    stream_df, saved_recipe = run_concurrently(
        spark,
        lambda: replay_parquet(
            spark, table_path(data_dir, "compressor_readings"), job_dir, columns
        ),
        lambda: fit_if_not_saved(
            spark, lambda: fit_median_minmax(labelled_df, SENSORS), f"{job_dir}/recipe"
        ),
    )
    return apply_to_stream(stream_df, saved_recipe, columns, job_dir).catch_up()


def stream_score_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming payments with a fraud model that is trained and saved before the stream starts."""
    job_dir = datasets.resolve_output_dir(spark, output_dir, "stream_score_payments")
    payments_df = datasets.payments(spark, data_dir)

    def train() -> Recipe:
        log_amount = TransformColumns({"amount": datasets.LOG_AMOUNT})
        return train_with_median_imputation(
            payments_df,
            ["payment_id"],
            PAYMENT_FEATURES,
            "is_fraud",
            "binary",
            [log_amount],
        )

    stream_df, saved_model = run_concurrently(
        spark,
        lambda: replay_parquet(spark, table_path(data_dir, "card_payments"), job_dir),
        lambda: fit_if_not_saved(spark, train, f"{job_dir}/model"),
    )
    return apply_to_stream(
        stream_df,
        saved_model,
        ["payment_id", "split", "probability", "prediction"],
        job_dir,
    ).catch_up()


def stream_fault_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label incoming readings from the fault log and store them, deduplicated by ``reading_id``."""
    job_dir = datasets.resolve_output_dir(spark, output_dir, "stream_fault_label")
    columns = ["reading_id", "unit_id", "read_at", "received_at"]
    stream_df, label_step = run_concurrently(
        spark,
        lambda: replay_parquet(
            spark, table_path(data_dir, "compressor_readings"), job_dir, columns
        ),
        lambda: datasets.build_fault_label_step(spark, data_dir),
    )
    first_received_week = F.expr("unix_date(DATE(received_at)) div 7")
    return (
        store_deduplicated(
            stream_df, "reading_id", first_received_week, label_step, job_dir
        )
        .catch_up()
        .drop("received_at")
    )


def stream_null_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track running missing-value ratios per compressor and sensor to detect those that become too sparse."""
    job_dir = datasets.resolve_output_dir(spark, output_dir, "stream_null_profile")
    stream_df = replay_parquet(
        spark,
        table_path(data_dir, "compressor_readings"),
        job_dir,
        ["unit_id", *SENSORS],
    )
    profile_job = running_null_profile(
        stream_df, SENSORS, datasets.SPARSE_RATIO, ["unit_id"], job_dir
    )
    return profile_job.catch_up().drop("is_complete")
