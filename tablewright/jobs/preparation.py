"""End-to-end preprocessing jobs that turn raw tables into model training datasets."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import datasets
from tablewright.jobs.datasets import (
    LOAN_ROLES,
    PARTICLE_FEATURES,
    PAYMENT_FEATURES,
    SENSORS,
    SPARSE_RATIO,
    MISSING_SENTINEL,
)
from tablewright.operators.impute import STRATEGIES
from tablewright.plans.parallel import ensure_min_partitions
from tablewright.settings import Settings
from tablewright.workflows.exports import export_labelled, export_train_test
from tablewright.workflows.prepare import apply_saved_step, prepare


def auto_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the loan applications: drop columns, impute, encode, bin age, remove amount outliers and scale.

    Writes each stage as CSV and returns the scaled data in long format, one row per application and feature.
    """
    settings = Settings(
        target="outcome",
        key=["application_id"],
        keep=["age", "income", "amount", "dependents", "collateral", "home", "purpose"],
        one_hot=["home"],
        binned=["age"],
        outliers=["amount"],
    )
    output_path = datasets.resolve_output_dir(spark, output_dir, "auto_preprocess")
    preparation = prepare(
        spark, datasets.load_loans(spark, data_dir), settings, output_path
    )
    scaled = preparation.variants["median"].scaled
    long_df = datasets.to_long_format(
        scaled, preparation.features, ["application_id", "outcome", "split"]
    )
    return long_df.selectExpr(
        "application_id", "feature", "value", "outcome AS target", "split"
    )


def auto_preprocess_all_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess all loan columns, including the JSON, radix, mixed, date, vector and text columns.

    Writes each stage as CSV and returns the scaled data in wide format, one column per feature.
    """
    settings = Settings(
        target="outcome",
        key=["application_id"],
        mixed=["desk_code"],
        one_hot=["home"],
        binned=["age"],
        outliers=["amount"],
        **LOAN_ROLES,
    )
    output_path = datasets.resolve_output_dir(
        spark, output_dir, "auto_preprocess_all_roles"
    )
    return (
        prepare(spark, datasets.load_loans(spark, data_dir), settings, output_path)
        .variants["median"]
        .scaled
    )


def auto_preprocess_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the loans with a stratified train/test split.

    Imputation and encoding are fitted on the training set. Outliers are trimmed from both splits, and each
    split is scaled independently. Outlier rows remain in the result with ``kept`` false and null features.
    """
    settings = Settings(
        target="outcome",
        key=["application_id"],
        keep=["income", "amount"],
        mixed=["desk_code"],
        null_threshold=None,
        outliers=["amount"],
        test_share=0.3,
        trim_on_all=True,
        scale_per_split=True,
    )
    output_path = datasets.resolve_output_dir(
        spark, output_dir, "auto_preprocess_train_test"
    )
    preparation = prepare(
        spark, datasets.load_loans(spark, data_dir), settings, output_path
    )
    scaled = preparation.variants["median"].scaled_with_outliers
    feature_exprs = [
        f"IF(kept, {name}, NULL) AS {name}" for name in preparation.features
    ]
    return scaled.selectExpr(
        "application_id", *feature_exprs, "outcome AS target", "split", "kept"
    )


def imputation_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the sensor readings under each imputation strategy, and return all scaled variants."""
    readings = ensure_min_partitions(datasets.load_readings(spark, data_dir))
    settings = Settings(
        target="y",
        code_target=False,
        key=["reading_id"],
        keep=SENSORS,
        null_threshold=SPARSE_RATIO,
        strategies=STRATEGIES,
        outliers=["oil_temperature"],
    )
    preparation = prepare(
        spark,
        readings,
        settings,
        datasets.resolve_output_dir(spark, output_dir, "imputation_variants"),
    )
    return datasets.pad_dropped_columns(
        preparation.stacked("scaled"),
        readings,
        ["strategy", "reading_id", *SENSORS, "y"],
    )


def label_encode_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled particle events with the target label-encoded and sparse features dropped."""
    events = datasets.table(spark, data_dir, "particle_events")
    settings = Settings(
        target="event_class",
        key=["event_id"],
        keep=PARTICLE_FEATURES,
        sentinel=MISSING_SENTINEL,
        null_threshold=SPARSE_RATIO,
    )
    output_path = datasets.resolve_output_dir(spark, output_dir, "label_encode_export")
    exported = export_labelled(spark, events, settings, output_path).withColumnRenamed(
        "event_class", "target"
    )
    return datasets.pad_dropped_columns(
        exported, events, ["event_id", *PARTICLE_FEATURES, "target"]
    )


def train_test_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the imputed, scaled payment features and their targets as separate train and test sets."""
    output_path = datasets.resolve_output_dir(spark, output_dir, "train_test_export")
    scaled = export_train_test(
        datasets.payments(spark, data_dir),
        ["payment_id"],
        PAYMENT_FEATURES,
        "is_fraud",
        output_path,
    )
    return scaled.selectExpr("payment_id", "split", *PAYMENT_FEATURES, "is_fraud")


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessing recipe on the labelled loans, save it, then load and apply it to the pending loans."""
    loans = datasets.load_loans(spark, data_dir)
    settings = Settings(
        target="outcome",
        key=["application_id"],
        keep=["age", "income", "amount", "dependents", "home", "purpose"],
        null_threshold=None,
        one_hot=["home"],
    )
    recipe_path = f"{datasets.resolve_output_dir(spark, output_dir, 'apply_saved_preparation')}/recipe"
    preparation = prepare(spark, loans, settings)
    preparation.variants["median"].recipe.save(recipe_path)
    pending = apply_saved_step(spark, recipe_path, loans.filter("outcome IS NULL"))
    return datasets.to_long_format(
        pending, preparation.features, ["application_id"]
    ).drop("series")
