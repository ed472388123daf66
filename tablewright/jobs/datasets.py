"""Dataset loaders and feature column definitions shared by the jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import unpivot_expressions, double, series_name
from tablewright.functions.missing import nullify_missing
from tablewright.operators.intervals import (
    IntervalLabel,
    fit_interval_label,
    parse_intervals,
)
from tablewright.operators.reshape import ColumnTransform
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.storage import new_folder_path
from tablewright.reporting import report

ANALOG_SENSORS = (
    "tp2",
    "tp3",
    "h1",
    "dv_pressure",
    "reservoirs",
    "oil_temperature",
    "motor_current",
)
DIGITAL_SENSORS = (
    "comp",
    "dv_electric",
    "towers",
    "mpg",
    "lps",
    "pressure_switch",
    "oil_level",
)
SENSORS = (*ANALOG_SENSORS, *DIGITAL_SENSORS)

PARTICLE_FEATURES = (
    "der_pt_h",
    "der_deltaeta_jet_jet",
    "der_mass_jet_jet",
    "der_prodeta_jet_jet",
    "der_deltar_tau_lep",
    "der_pt_tot",
    "der_sum_pt",
    "der_pt_ratio_lep_tau",
    "der_met_phi_centrality",
    "der_lep_eta_centrality",
    "pri_tau_pt",
    "pri_tau_eta",
    "pri_tau_phi",
    "pri_lep_pt",
    "pri_lep_eta",
    "pri_lep_phi",
    "pri_met",
    "pri_met_phi",
    "pri_met_sumet",
    "pri_jet_num",
    "pri_jet_leading_pt",
    "pri_jet_leading_eta",
    "pri_jet_leading_phi",
    "pri_jet_subleading_pt",
    "pri_jet_subleading_eta",
    "pri_jet_subleading_phi",
    "pri_jet_all_pt",
)
# Sentinel value that the detector writes for undefined features.
MISSING_SENTINEL = -999

PAYMENT_FEATURES = (*(f"v{i}" for i in range(1, 29)), "amount")
# Refunds are negative, so clip amounts at zero before the log transform.
LOG_AMOUNT = ColumnTransform("amount", "log1p", at_least=0)

WINE_FEATURES = (
    "acidity",
    "volatile_acid",
    "citric_acid",
    "sugar",
    "chlorides",
    "free_sulfur",
    "total_sulfur",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# Loan application columns that need parsing, keyed by their role in the settings.
LOAN_ROLES = {
    "dates": ("applied_at", "due_on", "call_time"),
    "json": ("details",),
    "radix": ("flags",),
    "vectors": ("history",),
    "texts": ("note",),
}

# Null ratio at which a sensor or particle feature is too sparse to be worth imputing.
SPARSE_RATIO = 0.3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the air compressor sensor readings. Rows that share a ``reading_id`` are resent duplicates."""
    return table(spark, data_dir, "compressor_readings")


def load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor readings manually labelled 0 or 1, deduplicated by ``reading_id``."""
    labelled = load_readings(spark, data_dir).filter("y IN (0, 1)")
    return labelled.select("reading_id", *SENSORS, "y").dropDuplicates(["reading_id"])


def load_fault_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained fault log, parse its timestamps and flag invalid entries in ``problem``."""
    fault_log = parse_intervals(
        table(spark, data_dir, "fault_intervals"), "start_text", "end_text"
    )
    return fault_log.withColumn(
        "problem", F.expr("coalesce(problem, IF(unit_id IS NULL, 'no unit', NULL))")
    )


def build_fault_label_step(spark: SparkSession, data_dir: str) -> IntervalLabel:
    """Build the step that labels readings from the fault log, and report invalid entry counts."""
    fault_log = load_fault_log(spark, data_dir)
    label_step, invalid_counts = run_concurrently(
        spark,
        lambda: fit_interval_label(fault_log, ["unit_id"], "read_at", "fault"),
        fault_log.filter("problem IS NOT NULL").groupBy("problem").count().collect,
    )
    report("fault log", unusable=dict(invalid_counts))
    return label_step


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "loan_applications")


def particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collision events, replacing undefined feature values with null."""
    return nullify_missing(
        table(spark, data_dir, "particle_events"), PARTICLE_FEATURES, MISSING_SENTINEL
    )


def load_labelled_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signal and background events, with ``is_signal`` as their 0/1 label."""
    labelled = particles(spark, data_dir).filter("event_class IN ('s', 'b')")
    return labelled.selectExpr(
        "* EXCEPT (event_class)", "INT(event_class = 's') AS is_signal"
    )


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "card_payments")


def load_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments whose ``is_fraud`` label is 0 or 1."""
    return payments(spark, data_dir).filter("is_fraud IN (0, 1)")


def wines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wine_samples")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Report and return a job's output directory, defaulting to a new path shared by all executors."""
    return report(
        "output", job=job_name, folder=output_dir or new_folder_path(spark, job_name)
    )["folder"]


def to_long_format(
    df: DataFrame, features: Mapping[str, str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, for results with a data-dependent schema."""
    long_df = unpivot_expressions(df, map(double, features), *id_columns)
    return long_df.select(
        *id_columns,
        "series",
        series_name(list(features.values())).alias("feature"),
        "value",
    )


def pad_dropped_columns(
    df: DataFrame, source_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` in order, adding any dropped ones as nulls with their type in ``source_df``."""
    null_columns = {
        name: F.lit(None).cast(source_df.schema[name].dataType)
        for name in columns
        if name not in df.columns
    }
    return df.withColumns(null_columns).selectExpr(*columns)
