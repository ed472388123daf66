"""Jobs for outlier removal, missing value imputation and value standardisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import finite
from tablewright.functions.temporal import parse_date
from tablewright.jobs import datasets
from tablewright.jobs.datasets import (
    ANALOG_SENSORS,
    PARTICLE_FEATURES,
    SENSORS,
    WINE_FEATURES,
)
from tablewright.operators.carry_forward import forward_fill
from tablewright.operators.encode import class_counts
from tablewright.operators.gaussian_fill import fit_gaussian_fill
from tablewright.operators.impute import ConstantImputer, fit_mode_imputer
from tablewright.operators.outliers import (
    IQR_FACTOR,
    OutlierFilter,
    fit_outlier_filter,
    fit_sequential_outlier_filter,
)
from tablewright.operators.profile import summarize_columns
from tablewright.operators.rows import drop_incomplete, recode
from tablewright.operators.sampling import IS_TRAIN
from tablewright.operators.text_columns import standardize_spellings
from tablewright.plans.storage import materialize
from tablewright.reporting import report


def iqr_filter_sequential(
    spark: SparkSession,
    data_dir: str,
    outliers: Sequence[str] = ("oil_temperature", "tp3", "dv_pressure"),
    iqr_factor: float = IQR_FACTOR,
) -> DataFrame:
    """Remove outlier readings one sensor at a time, recomputing the IQR bounds on the remaining rows."""
    readings = datasets.load_readings(spark, data_dir).select(
        "reading_id", "unit_id", *outliers, "y"
    )
    return fit_sequential_outlier_filter(readings, outliers, iqr_factor).transform(
        readings
    )


def _fit_wine_bounds(wines: DataFrame) -> OutlierFilter:
    continuous_columns = [
        name
        for name, stats in summarize_columns(wines, WINE_FEATURES).items()
        if stats.role == "continuous"
    ]
    return fit_outlier_filter(wines.filter(IS_TRAIN), continuous_columns)


def iqr_trim_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop wines with an outlier in any continuous feature from both splits, using IQR bounds fitted on train."""
    wines = datasets.wines(spark, data_dir).selectExpr(
        "sample_id", "split", *WINE_FEATURES, "quality"
    )
    return _fit_wine_bounds(wines).transform(wines)


def trimmed_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wines that ``iqr_trim_fitted`` drops, with one row per out-of-bounds feature."""
    wines = datasets.wines(spark, data_dir)
    dropped = _fit_wine_bounds(wines).dropped(wines)
    return dropped.select(
        "sample_id", "split", "quality", F.explode("outlying").alias("feature")
    )


def fault_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault log entries that are invalid for labelling, with the reason, for manual correction."""
    invalid_entries = datasets.load_fault_log(spark, data_dir).filter(
        "problem IS NOT NULL"
    )
    return invalid_entries.select(
        "fault_id", "unit_id", "start_text", "end_text", "problem"
    )


def class_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove v14 outliers within the fraud class, keeping all other payments."""
    payments = datasets.payments(spark, data_dir).select(
        "payment_id", "split", "v14", "amount", "is_fraud"
    )
    return fit_outlier_filter(payments, ["v14"], among="is_fraud = 1").transform(
        payments
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop particle events with a missing class or feature, as an alternative to imputation."""
    events = datasets.table(spark, data_dir, "particle_events")
    complete_events = drop_incomplete(
        events, [*PARTICLE_FEATURES, "event_class"], datasets.MISSING_SENTINEL
    )
    return complete_events.selectExpr(
        "event_id", "split", *PARTICLE_FEATURES, "event_class"
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip wine quality to [4, 8], merging the rare extreme classes into the adjacent ones."""
    wines = datasets.wines(spark, data_dir).select("sample_id", "split", "quality")
    recoded = recode(
        wines, "quality", [(F.col("quality") < 4, 4), (F.col("quality") > 8, 8)]
    )
    report("rows per class", quality=class_counts(recoded, "quality"))
    return recoded


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loan's ``home`` and ``purpose`` to canonical spellings and parse its due date."""
    loans = datasets.load_loans(spark, data_dir)
    parsed = loans.select(
        "application_id", "home", "purpose", parse_date(F.col("due_on")).alias("due_on")
    )
    return standardize_spellings(
        parsed, ["home", "purpose"], datasets.table(spark, data_dir, "value_synonyms")
    )


def impute_mode_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the loans' categorical columns with the mode and their amount columns with zero."""
    categorical_columns = ["home", "purpose", "employer", "dependents"]
    amount_columns = ["collateral", "balance"]
    loans = datasets.load_loans(spark, data_dir).select(
        "application_id", *categorical_columns, *amount_columns
    )
    return ConstantImputer(
        fit_mode_imputer(loans, categorical_columns).values
        | dict.fromkeys(amount_columns, 0)
    ).transform(loans)


def impute_locf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing sensor values for each compressor (last observation carried forward)."""
    readings = datasets.load_readings(spark, data_dir).selectExpr(
        "reading_id", "unit_id", "read_at", *SENSORS
    )
    return forward_fill(
        readings, SENSORS, by=["unit_id"], order=["read_at", "reading_id"]
    )


def impute_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing analog values from each reading's other sensors using expectation-maximisation."""
    readings = (
        datasets.load_readings(spark, data_dir)
        .select("reading_id", *ANALOG_SENSORS)
        .dropDuplicates(["reading_id"])
    )
    readings = materialize(readings)
    imputer = fit_gaussian_fill(readings, ANALOG_SENSORS)
    report(
        "expectation-maximisation",
        iterations=imputer.iterations,
        converged=imputer.converged,
    )
    missing_count_sql = " + ".join(
        f"INT({finite(name)} IS NULL)" for name in ANALOG_SENSORS
    )
    return imputer.transform(readings.withColumn("n_filled", F.expr(missing_count_sql)))
