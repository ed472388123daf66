"""Jobs for classifier training, inference, evaluation and feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import datasets
from tablewright.jobs.datasets import (
    PARTICLE_FEATURES,
    PAYMENT_FEATURES,
    SENSORS,
    WINE_FEATURES,
)
from tablewright.models import importance, knn, metrics
from tablewright.models.boosted import Boosting
from tablewright.models.logistic import fit_logistic
from tablewright.operators.encode import class_counts
from tablewright.operators.sampling import IS_TEST, IS_TRAIN, train_test_split
from tablewright.operators.scale import fit_median_minmax
from tablewright.plans.bounded import create_local_df
from tablewright.plans.neighbours import APPROXIMATE_REACH
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.storage import materialize
from tablewright.reporting import report
from tablewright.settings import Settings
from tablewright.sources.csv_files import CsvFiles
from tablewright.steps import Recipe
from tablewright.workflows import training

# Minimum acceptable F1 score for fault detection.
TARGET_F1 = 0.85


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual wine quality against the maker's grade."""
    return metrics.confusion_matrix(
        datasets.wines(spark, data_dir), "quality", "maker_grade"
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the card issuer's alerts against the fraud labels for each split."""
    return metrics.binary_metrics(
        datasets.payments(spark, data_dir), "is_fraud", "alerted", by=["split"]
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the makers' grades against actual wine quality for each averaging method."""
    return metrics.multiclass_metrics(
        datasets.wines(spark, data_dir), "quality", "maker_grade"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a signal vs. background logistic regression on scaled features and return its weights."""
    train_df = datasets.load_labelled_particles(spark, data_dir).filter(IS_TRAIN)
    scaled = fit_median_minmax(train_df, PARTICLE_FEATURES, default=0.0).transform(
        train_df
    )
    model = fit_logistic(scaled, PARTICLE_FEATURES, "is_signal", classes=[0, 1])
    fit_stats = model.objective(scaled, "is_signal")
    rows = [
        (term, weight, *fit_stats)
        for term, weight in zip([*PARTICLE_FEATURES, "intercept"], model.weights[1])
    ]
    return create_local_df(
        spark, rows, "term string, weight double, objective double, n_train bigint"
    )


def _split_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(
        materialize(datasets.load_labelled_readings(spark, data_dir)),
        ["reading_id"],
        0.3,
        stratify="y",
    )


def train_boosted_trees(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train boosted trees to detect compressor faults and report whether they meet ``TARGET_F1``."""
    readings = _split_readings(spark, data_dir)
    model = training.train_with_median_imputation(
        readings, ["reading_id"], SENSORS, "y", "boosted", boosting=boosting
    )
    predictions = model.transform(readings)
    training.report_test_scores(predictions, "y", TARGET_F1)
    return predictions.select("reading_id", "y", "split", "prediction")


def best_model_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_column: str = "lps",
    trim_column: str = "oil_temperature",
) -> DataFrame:
    """Refit the selected fault model and save it with its preprocessing steps and train and test sets."""
    output_path = datasets.resolve_output_dir(spark, output_dir, "best_model_export")
    readings = _split_readings(spark, data_dir)
    predictions = training.export_best_model(
        readings, ["reading_id"], SENSORS, "y", log_column, trim_column, output_path
    )
    return predictions.select(
        "reading_id", "y", "split", "kept", "probability", "prediction"
    )


def _predict_test_wines(
    wines: DataFrame, model_type: str, boosting: Boosting = Boosting()
) -> DataFrame:
    model = training.train_with_median_imputation(
        wines, ["sample_id"], WINE_FEATURES, "quality", model_type, boosting=boosting
    )
    predictions = model.transform(wines)
    run_concurrently(
        wines.sparkSession,
        lambda: report("rows per class", quality=class_counts(wines, "quality")),
        lambda: training.report_test_scores(predictions, "quality"),
    )
    return predictions.filter(IS_TEST).selectExpr(
        "sample_id", "INT(quality) AS quality", "INT(prediction) AS prediction"
    )


def boosted_multiclass(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict the quality of each test wine with boosted trees."""
    return _predict_test_wines(datasets.wines(spark, data_dir), "boosted", boosting)


def wine_quality_classifier(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Predict the quality of each labelled test wine with multinomial logistic regression.

    If ``csv_path`` is set, read the laboratory's semicolon-delimited export instead of the table.
    """
    wines = (
        CsvFiles(csv_path, delimiter=";").read(spark)
        if csv_path
        else datasets.wines(spark, data_dir)
    )
    return _predict_test_wines(wines.filter("quality IS NOT NULL"), "multinomial")


def prepare_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess raw loan applications, train a classifier and predict their outcomes."""
    settings = Settings(
        target="outcome",
        key=["application_id"],
        keep=[
            "age",
            "income",
            "amount",
            "rate",
            "balance",
            "collateral",
            "home",
            "purpose",
        ],
        null_threshold=0.3,
        scaling=None,
        test_share=0.1,
        stratify=False,
    )
    predictions = training.prepare_and_train(
        spark, datasets.load_loans(spark, data_dir), settings
    )
    return predictions.selectExpr(
        "application_id", "outcome AS target", "split", "prediction"
    )


def saved_model_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a fraud model with its imputer, then reload it and score the held-out payments."""
    output_path = datasets.resolve_output_dir(
        spark, output_dir, "saved_model_validation"
    )
    payments = datasets.payments(spark, data_dir)
    key = ["payment_id"]
    training.train_with_median_imputation(
        payments, key, PAYMENT_FEATURES, "is_fraud", "binary"
    ).save(f"{output_path}/model")
    predictions = training.score_with_saved_model(
        spark,
        f"{output_path}/model",
        payments.filter(IS_TEST),
        key,
        output_path,
        "is_fraud",
    )
    return predictions.select("payment_id", "is_fraud", "probability", "prediction")


def _knn_predict_test_wines(
    spark: SparkSession, data_dir: str, reach: float
) -> DataFrame:
    wines = datasets.wines(spark, data_dir)
    train_filter = f"{IS_TRAIN} AND quality IS NOT NULL"
    scaler = fit_median_minmax(wines.filter(train_filter), WINE_FEATURES)
    train_df, test_df = (
        scaler.transform(wines.filter(condition))
        for condition in (train_filter, IS_TEST)
    )
    return knn.knn_classify(
        train_df, test_df, "sample_id", scaler.varying(), "quality", 3, reach
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the quality of each test wine with exact k-nearest neighbours (k=3)."""
    predictions = _knn_predict_test_wines(spark, data_dir, reach=1.0)
    return predictions.selectExpr(
        "sample_id", "prediction", "array_max(distances) AS farthest_distance"
    )


def approx_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the quality of each test wine with approximate k-NN (k=3), probing only the best candidate cells."""
    predictions = _knn_predict_test_wines(spark, data_dir, APPROXIMATE_REACH)
    return predictions.select(
        "sample_id", "quality", "neighbour_ids", "distances", "prediction"
    )


def _train_signal_trees(events: DataFrame, boosting: Boosting) -> tuple[Recipe, int]:
    return run_concurrently(
        events.sparkSession,
        lambda: training.train_with_median_imputation(
            events,
            ["event_id"],
            PARTICLE_FEATURES,
            "is_signal",
            "boosted",
            boosting=boosting,
        ),
        events.filter(IS_TRAIN).count,
    )


def tree_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Rank the particle features by split gain in a boosted tree model."""
    recipe, n_train = _train_signal_trees(
        datasets.load_labelled_particles(spark, data_dir), boosting
    )
    ranked = importance.tree_importance(spark, recipe.steps[-1]).withColumn(
        "n_train", F.lit(n_train).cast("bigint")
    )
    return ranked.select("feature", "n_train", "raw_share", "importance", "place")


def permutation_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Rank the particle features by the drop in boosted tree test accuracy when each is permuted."""
    events = datasets.load_labelled_particles(spark, data_dir)
    recipe, n_train = _train_signal_trees(events, boosting)
    imputer, model = recipe.steps
    ranked = importance.permutation_importance(
        model, imputer.transform(events.filter(IS_TEST)), ["event_id"], "is_signal"
    )
    ranked = ranked.withColumn("n_train", F.lit(n_train).cast("bigint"))
    return ranked.select(
        "feature",
        "n_train",
        "n_test",
        "base_accuracy",
        "mean_drop",
        "importance",
        "place",
    )
