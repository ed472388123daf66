"""Data profiling jobs for exploring the tables before choosing preprocessing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import datasets
from tablewright.jobs.datasets import (
    ANALOG_SENSORS,
    LOAN_ROLES,
    PARTICLE_FEATURES,
    PAYMENT_FEATURES,
    SENSORS,
)
from tablewright.operators import correlation, dates, distribution, profile
from tablewright.operators.rows import union_with_source
from tablewright.operators.sampling import IS_TEST, IS_TRAIN
from tablewright.settings import Settings
from tablewright.workflows import diagnostics

LABEL_COLUMNS = {
    "compressor_readings": "y",
    "loan_applications": "outcome",
    "particle_events": "event_class",
    "card_payments": "is_fraud",
    "wine_samples": "quality",
}
LOAN_SETTINGS = Settings(target="outcome", key=["application_id"], **LOAN_ROLES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values for each column of the readings, flagging complete and overly sparse columns."""
    readings = datasets.load_readings(spark, data_dir)
    return profile.null_profile(readings, readings.columns, datasets.SPARSE_RATIO)


def column_roles(
    spark: SparkSession, data_dir: str, settings: Settings = LOAN_SETTINGS
) -> DataFrame:
    """Classify each loan column without a declared role as discrete, continuous or categorical."""
    loans = datasets.load_loans(spark, data_dir)
    undeclared_columns = [
        name
        for name in loans.columns
        if name not in (*settings.passengers, *settings.declared)
    ]
    return profile.infer_column_roles(
        loans, undeclared_columns, settings.discrete_threshold
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of every labelled table."""
    distributions = {
        name: profile.class_distribution(datasets.table(spark, data_dir, name), label)
        for name, label in LABEL_COLUMNS.items()
    }
    return union_with_source(distributions, "table_name").select(
        "table_name", "class_value", "n_rows", "share"
    )


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of each payment feature to find those that need a transform."""
    shape_stats = distribution.shape_profile(
        datasets.payments(spark, data_dir), PAYMENT_FEATURES
    )
    return shape_stats.select("feature", "n", "skewness", "kurtosis")


def entropy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each discrete, categorical or text column of the loans."""
    columns = [
        "term_months",
        "dependents",
        "open_loans",
        "home",
        "purpose",
        "employer",
        "desk_code",
        "note",
        "outcome",
    ]
    return profile.entropy_profile(datasets.load_loans(spark, data_dir), columns)


def histogram_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each analog sensor."""
    return distribution.histogram(
        datasets.load_readings(spark, data_dir), ANALOG_SENSORS, bins=30
    )


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points and fitted line of each analog sensor's normal Q-Q plot."""
    return distribution.normal_qq(
        datasets.load_readings(spark, data_dir), ANALOG_SENSORS
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the train and test sets for each particle feature."""
    events = datasets.particles(spark, data_dir)
    distances = distribution.ks_two_sample(
        events, PARTICLE_FEATURES, F.expr(IS_TRAIN), F.expr(IS_TEST)
    )
    return distances.withColumnsRenamed({"n_first": "n_train", "n_second": "n_test"})


def ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each payment feature and its fitted normal distribution."""
    normality_stats = distribution.normality_profile(
        datasets.payments(spark, data_dir), PAYMENT_FEATURES
    )
    return normality_stats.select("feature", "n", "mean", "deviation", "ks_distance")


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the sensors and the fault label, using pairwise complete rows."""
    return correlation.compute_pairwise_correlations(
        datasets.load_readings(spark, data_dir), [*SENSORS, "y"]
    )


def vif_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sensors with the highest variance inflation factor (VIF), with their roles."""
    return diagnostics.find_most_collinear(
        datasets.load_readings(spark, data_dir), SENSORS
    )


def correlated_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier bounds and counts for the five sensors most correlated with the fault label."""
    return diagnostics.report_correlated_outliers(
        datasets.load_readings(spark, data_dir), SENSORS, "y"
    )


def distribution_transform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the normality of three pressure sensors under each distribution transform."""
    return diagnostics.compare_transforms(
        datasets.load_readings(spark, data_dir), ["tp3", "reservoirs", "dv_pressure"]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sensor in a single pass: counts, role, approximate quartiles and outlier bounds."""
    return profile.approximate_profile(datasets.load_readings(spark, data_dir), SENSORS)


def temporal_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each temporal loan column holds dates, times or both, and report how much fails to parse."""
    return dates.infer_temporal_kinds(
        datasets.load_loans(spark, data_dir), LOAN_ROLES["dates"]
    )
