"""Jobs that build experiment datasets: train/test splits, class balancing and noise injection."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import datasets
from tablewright.jobs.cleaning import fault_log_audit
from tablewright.jobs.datasets import PARTICLE_FEATURES, PAYMENT_FEATURES, SENSORS
from tablewright.operators.balance import smote, upsample
from tablewright.operators.encode import class_counts, class_proportions
from tablewright.operators.impute import fit_fill
from tablewright.operators.rows import timestamp_from_position, add_duplicate_index
from tablewright.operators.sampling import inject_nulls, flip_labels, train_test_split
from tablewright.plans.neighbours import APPROXIMATE_REACH
from tablewright.plans.ordering import number_rows
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.storage import materialize
from tablewright.reporting import report
from tablewright.sources.csv_files import should_compress, write_csv

# Noisy dataset settings: null injection rate per sensor, label flip rate per class, and start timestamp.
NOISY_MISSING_RATES = {
    **dict.fromkeys(
        [
            "dv_pressure",
            "reservoirs",
            "oil_temperature",
            "motor_current",
            "comp",
            "dv_electric",
        ],
        0.6,
    ),
    **dict.fromkeys(["towers", "mpg", "lps", "pressure_switch", "oil_level"], 0.65),
}
NOISY_LABEL_FLIP_RATES = {1: 0.1, 0: 0.25}
NOISY_START = datetime.datetime(2019, 9, 1)


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Split the distinct labelled readings into train and test sets, stratified by fault label."""
    labelled = materialize(
        datasets.load_readings(spark, data_dir)
        .select("reading_id", "y")
        .filter("y IS NOT NULL")
        .distinct()
    )
    return train_test_split(labelled, ["reading_id"], test_share, seed, stratify="y")


def random_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Split all loan applications into train and test sets without stratification."""
    loans = datasets.load_loans(spark, data_dir).select("application_id", "outcome")
    return train_test_split(loans, ["application_id"], test_share, seed)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratio: float = 0.15,
    seed: int = 0,
) -> DataFrame:
    """Return the SMOTE samples needed to bring the fraud to non-fraud ratio up to ``ratio``.

    Also writes the original and synthetic rows together to ``balanced``.
    """
    payments = datasets.load_labelled_payments(spark, data_dir).selectExpr(
        "payment_id", *PAYMENT_FEATURES, "is_fraud"
    )
    imputed = fit_fill(payments, PAYMENT_FEATURES, default=0.0).transform(payments)
    oversampled = smote(
        imputed, "payment_id", PAYMENT_FEATURES, "is_fraud", ratio, seed, minority=1
    )
    oversampled.stacked.write.parquet(
        f"{datasets.resolve_output_dir(spark, output_dir, 'smote_oversample')}/balanced"
    )
    return oversampled.synthetic


def upsample_minority(
    spark: SparkSession, data_dir: str, draws: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the non-fault readings plus fault readings sampled with replacement, equally many by default."""
    labelled = (
        datasets.load_readings(spark, data_dir)
        .filter("y IN (0, 1)")
        .selectExpr("reading_id", *SENSORS, "y")
    )
    return upsample(labelled, ["reading_id"], "y", minority=1, draws=draws, seed=seed)


def fault_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Label readings from the fault log, inject 15% nulls into four pressure sensors and write ``dataset``."""
    masked_columns = ["tp2", "tp3", "h1", "reservoirs"]
    id_columns = ["reading_id", "unit_id", "read_at"]
    readings = datasets.load_readings(spark, data_dir).selectExpr(*id_columns, *SENSORS)
    # Resent duplicates are sampled independently, so each needs its own index.
    label_step, indexed = run_concurrently(
        spark,
        lambda: datasets.build_fault_label_step(spark, data_dir),
        lambda: add_duplicate_index(readings, "reading_id", "copy"),
    )
    dataset = label_step.transform(
        inject_nulls(
            indexed, ["reading_id", "copy"], dict.fromkeys(masked_columns, 0.15), seed
        )
    )
    output_path = datasets.resolve_output_dir(spark, output_dir, "fault_dataset_build")
    run_concurrently(
        spark,
        lambda: write_csv(
            dataset, f"{output_path}/dataset", [*id_columns, *SENSORS, "fault"]
        ),
        lambda: write_csv(
            fault_log_audit(spark, data_dir), f"{output_path}/unusable_intervals"
        ),
        lambda: report(
            "class shares", fault=class_proportions(class_counts(dataset, "fault"))
        ),
    )
    return dataset.select(
        *id_columns,
        "fault",
        *masked_columns,
        *(f"{name}_blanked" for name in masked_columns),
    )


def balanced_noisy_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Build a preprocessing stress test dataset with SMOTE-balanced classes, high null rates and label noise.

    Rows get new timestamps one minute apart, originals first. ``y_clean`` holds the label before flipping.
    """
    labelled, row_count = number_rows(
        datasets.load_labelled_readings(spark, data_dir), ["reading_id"], "row"
    )
    imputed = fit_fill(labelled, SENSORS, default=0.0).transform(labelled)
    oversampled = smote(
        imputed, "reading_id", SENSORS, "y", seed=seed, reach=APPROXIMATE_REACH
    )
    row_index = F.coalesce("row", F.col("synthetic_no") + (row_count - 1))
    balanced = oversampled.stacked.withColumns(
        {"row": row_index, "y_clean": F.col("y")}
    )

    noisy_df = flip_labels(
        inject_nulls(balanced, ["row"], NOISY_MISSING_RATES, seed),
        ["row"],
        "y",
        NOISY_LABEL_FLIP_RATES,
        seed,
    )
    dataset = noisy_df.withColumn(
        "stamp",
        timestamp_from_position("row", NOISY_START, datetime.timedelta(minutes=1)),
    )
    path = f"{datasets.resolve_output_dir(spark, output_dir, 'balanced_noisy_dataset')}/dataset"
    columns = ["stamp", *SENSORS, "y"]
    _, counts_before, counts_after = run_concurrently(
        spark,
        lambda: write_csv(
            dataset,
            path,
            columns,
            should_compress(row_count + oversampled.count, len(columns)),
        ),
        lambda: class_counts(labelled, "y"),
        lambda: class_counts(dataset, "y"),
    )
    report(
        "class shares",
        before=class_proportions(counts_before),
        synthetic_rows=oversampled.count,
        after=class_proportions(counts_after),
    )
    return dataset.selectExpr(
        "stamp", "reading_id", "neighbour_id", "gap", *SENSORS, "y_clean", "y"
    )


def particle_null_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Inject 30% nulls into every particle feature and write ``dataset`` for imputation experiments."""
    events = datasets.particles(spark, data_dir)
    masked_df = inject_nulls(
        events, ["event_id"], dict.fromkeys(PARTICLE_FEATURES, 0.3), seed
    )
    columns = ["event_id", "split", *PARTICLE_FEATURES, "event_class"]
    path = f"{datasets.resolve_output_dir(spark, output_dir, 'particle_null_dataset')}/dataset"
    run_concurrently(
        spark,
        lambda: write_csv(masked_df, path, columns),
        lambda: report(
            "class shares",
            event_class=class_proportions(class_counts(events, "event_class")),
        ),
    )
    masked_names_sql = ", ".join(
        f"IF({name}_blanked, '{name}', NULL)" for name in PARTICLE_FEATURES
    )
    return masked_df.selectExpr(
        *columns, f"array_compact(array({masked_names_sql})) AS blanked"
    )
