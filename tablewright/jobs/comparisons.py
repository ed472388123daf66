"""Jobs that compare preprocessing strategies, mostly by downstream classifier performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import datasets
from tablewright.jobs.datasets import (
    ANALOG_SENSORS,
    PARTICLE_FEATURES,
    PAYMENT_FEATURES,
)
from tablewright.models.boosted import Boosting
from tablewright.operators.impute import STRATEGIES, fit_imputers
from tablewright.operators.outliers import fit_outlier_filter
from tablewright.operators.reshape import ColumnTransform
from tablewright.operators.rows import compare_by_key
from tablewright.operators.sampling import IS_TEST
from tablewright.plans.parallel import map_concurrently
from tablewright.settings import Settings
from tablewright.sources.csv_files import KOREAN_WINDOWS_ENCODING, write_summary_csv
from tablewright.sources.folders import require_outputs_absent
from tablewright.sources.stages import read_variant, write_stage
from tablewright.workflows import search, variant_search
from tablewright.workflows.diagnostics import compare_fills
from tablewright.workflows.prepare import prepare
from tablewright.workflows.training import score_with_saved_model


def score_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the unimputed particle events and each strategy's imputed and scaled variants, then rank them.

    The ranking is also written to ``scores``, encoded for spreadsheets on Korean Windows. The job
    fails if that output already exists.
    """
    output_path = datasets.resolve_output_dir(spark, output_dir, "score_variants")
    require_outputs_absent(spark, output_path, "scores")
    settings = Settings(
        target="is_signal",
        code_target=False,
        key=["event_id"],
        split_column="split",
        null_threshold=None,
        strategies=STRATEGIES,
    )
    preparation = prepare(
        spark, datasets.load_labelled_particles(spark, data_dir), settings
    )
    preparation.write(output_path, ("draft", "imputed", "scaled"), "parquet")
    scores = search.score_variants(spark, output_path, "is_signal", ["event_id"])
    write_summary_csv(scores, f"{output_path}/scores", KOREAN_WINDOWS_ENCODING)
    return scores


def loan_variant_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the loans under each imputation strategy, and rank the written CSV stages on three classes."""
    output_path = datasets.resolve_output_dir(spark, output_dir, "loan_variant_scores")
    settings = Settings(
        target="outcome",
        key=["application_id"],
        keep=[
            "age",
            "income",
            "amount",
            "rate",
            "balance",
            "term_months",
            "dependents",
            "open_loans",
            "home",
        ],
        one_hot=["home"],
        strategies=STRATEGIES,
        outliers=["amount"],
        test_share=0.3,
    )
    prepare(spark, datasets.load_loans(spark, data_dir), settings).write(
        output_path, ("imputed", "scaled")
    )
    return search.score_variants(spark, output_path, "outcome", settings.key)


def imputation_errors(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compare imputation methods for each analog sensor by their error on held-out observed values."""
    readings = datasets.load_readings(spark, data_dir).select(
        "reading_id", "unit_id", "read_at", *ANALOG_SENSORS
    )
    return compare_fills(
        readings.dropDuplicates(["reading_id"]),
        "reading_id",
        ANALOG_SENSORS,
        ["unit_id"],
        "read_at",
        seed=seed,
    )


def transform_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the best log transform and outlier filter for signal vs. background classification."""
    return search.transform_search(
        datasets.load_labelled_particles(spark, data_dir),
        PARTICLE_FEATURES,
        "is_signal",
    )


def variant_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = ("logistic",),
    baseline_models: Sequence[str] = ("boosted",),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Rank models, log transforms and outlier filters across all imputation variants of the particle events.

    The best model is saved with its preprocessing steps and train and test sets, then reloaded to write ``predictions``
    for the raw test events. ``models`` run on every trial, and ``baseline_models`` on each unmodified variant.
    """
    output_path = datasets.resolve_output_dir(spark, output_dir, "variant_model_search")
    require_outputs_absent(
        spark, output_path, *variant_search.EXPORT_NAMES, "predictions"
    )
    settings = Settings(
        target="is_signal",
        key=["event_id"],
        keep=PARTICLE_FEATURES,
        sentinel=datasets.MISSING_SENTINEL,
        strategies=STRATEGIES,
        models=models,
        baseline_models=baseline_models,
        boosting=boosting,
    )
    variant_search.save_scaled_variants(
        datasets.load_labelled_particles(spark, data_dir), settings, output_path
    )
    leaderboard = variant_search.search_variants(spark, output_path, settings)
    if leaderboard.export_winner(output_path, f"{output_path}/recipes"):
        raw_test_df = datasets.table(spark, data_dir, "particle_events").filter(
            f"{IS_TEST} AND event_class IN ('s', 'b')"
        )
        score_with_saved_model(
            spark, f"{output_path}/model", raw_test_df, settings.key, output_path
        )
    return leaderboard.table()


def vif_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping the most collinear particle features affects model scores."""
    return search.vif_ablation(
        datasets.load_labelled_particles(spark, data_dir),
        PARTICLE_FEATURES,
        "is_signal",
    )


def pca_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fraud detection with varying numbers of principal components."""
    return search.pca_sweep(
        datasets.load_labelled_payments(spark, data_dir), PAYMENT_FEATURES, "is_fraud"
    )


def preparation_step_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each individual preprocessing step on fraud detection."""
    power_transform = ColumnTransform("amount", "power", 0.3, at_least=0)
    payments = datasets.load_labelled_payments(spark, data_dir)
    return search.score_preprocessing_steps(
        payments, "payment_id", PAYMENT_FEATURES, "is_fraud", power_transform
    )


def fraud_before_after_scores(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Evaluate logistic and boosted fraud models before and after log-transforming amount and removing v14 outliers."""
    payments = datasets.load_labelled_payments(spark, data_dir)
    return search.score_before_and_after(
        payments,
        PAYMENT_FEATURES,
        "is_fraud",
        datasets.LOG_AMOUNT,
        "v14",
        boosting=boosting,
    )


def variant_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save min- and max-imputed particle events with outliers removed, then compare their values by key."""
    output_path = datasets.resolve_output_dir(spark, output_dir, "variant_diff")
    events = datasets.particles(spark, data_dir)
    strategies = ["min", "max"]
    imputed = [
        imputer.transform(events)
        for imputer in fit_imputers(events, PARTICLE_FEATURES, strategies).values()
    ]
    trimmed = map_concurrently(
        spark,
        lambda variant: fit_outlier_filter(variant, ["pri_met"]).transform(variant),
        imputed,
    )
    write_stage(dict(zip(strategies, trimmed)), output_path, "trimmed", "parquet")

    saved_variants = [
        read_variant(spark, output_path, "trimmed", strategy) for strategy in strategies
    ]
    differences = compare_by_key(*saved_variants, ["event_id"], PARTICLE_FEATURES)
    return differences.withColumnsRenamed(
        {"n_only_left": "n_only_min", "n_only_right": "n_only_max"}
    )
