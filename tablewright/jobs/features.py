"""Feature engineering jobs: parsing, encoding, binning, log and power transforms, scaling and PCA."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import collection_literal
from tablewright.jobs import datasets
from tablewright.jobs.datasets import (
    ANALOG_SENSORS,
    PARTICLE_FEATURES,
    PAYMENT_FEATURES,
    SENSORS,
    WINE_FEATURES,
)
from tablewright.operators import binning, dates, scale
from tablewright.operators.components import fit_pca, fit_vector_pca
from tablewright.operators.distribution import top_skewed
from tablewright.operators.embedding import EmbedText, EncoderFactory
from tablewright.operators.encode import fit_label_encoder, fit_target_ordinal_encoder
from tablewright.operators.impute import CategoricalImputer
from tablewright.operators.json_columns import (
    ParseJson,
    fit_json_columns,
    explode_json_members,
)
from tablewright.operators.reshape import (
    TransformColumns,
    ColumnTransform,
    fit_power_transform,
    add_transformed_columns,
)
from tablewright.operators.sampling import IS_TRAIN
from tablewright.operators.text_columns import RadixToInteger, SplitAlphanumeric
from tablewright.plans.parallel import ensure_min_partitions, run_concurrently
from tablewright.plans.storage import materialize
from tablewright.reporting import report

HISTORY_LENGTH = 8


def split_mixed(
    spark: SparkSession,
    data_dir: str,
    mixed: str = "desk_code",
    mixed_slice: tuple[int, int] = (0, 1),
) -> DataFrame:
    """Split each loan's alphanumeric desk code into a number and a letter."""
    return SplitAlphanumeric([mixed], *mixed_slice).transform(
        datasets.load_loans(spark, data_dir).select("application_id", mixed)
    )


def radix_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each loan's flags from a binary, hexadecimal or decimal string into an integer."""
    return RadixToInteger(["flags"]).transform(
        datasets.load_loans(spark, data_dir).select("application_id", "flags")
    )


def flatten_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the loans' JSON details and return them in long format.

    Also writes one typed column per JSON key to keyed tables ``wide/columns_<n>`` of at most 1,000 columns each.
    """
    loans = datasets.load_loans(spark, data_dir).selectExpr(
        "application_id", "details", "details IS NOT NULL AS given"
    )
    parsed = materialize(ParseJson(["details"]).transform(ensure_min_partitions(loans)))
    wide_path = f"{datasets.resolve_output_dir(spark, output_dir, 'flatten_json')}/wide"

    def write_wide_tables() -> None:
        for index, group in enumerate(fit_json_columns(parsed, "details").in_groups()):
            group.transform(parsed.drop("given")).write.parquet(
                f"{wide_path}/columns_{index}"
            )

    return run_concurrently(
        spark,
        lambda: explode_json_members(parsed, "details", ["application_id"]),
        write_wide_tables,
        lambda: report(
            "json", unparsed=parsed.filter("given AND details IS NULL").count()
        ),
    )[0]


def date_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract all calendar features from each loan's ``applied_at`` and the time of day from ``call_time``."""
    loans = datasets.load_loans(spark, data_dir).select(
        "application_id", "applied_at", "call_time"
    )
    features_by_column = {
        "applied_at": list(dates.FEATURES),
        "call_time": [dates.TIME_OF_DAY],
    }
    return dates.DateFeatures(features_by_column, strict).transform(loans)


def vector_pca(
    spark: SparkSession, data_dir: str, pca_components: int = 3
) -> DataFrame:
    """Reduce each loan's payment history, a string-encoded vector, to its top principal components."""
    loans = datasets.load_loans(spark, data_dir).select("application_id", "history")
    return fit_vector_pca(loans, "history", pca_components, HISTORY_LENGTH).transform(
        loans
    )


def embed_text(
    spark: SparkSession, data_dir: str, encoder: EncoderFactory | str | None = None
) -> DataFrame:
    """Compute an embedding of the full text of each loan's note."""
    notes = datasets.load_loans(spark, data_dir).select("application_id", "note")
    embedded = EmbedText("note", encoder=encoder).transform(notes)
    return embedded.selectExpr(
        "application_id", "size(note) AS n_dims", "note AS embedding"
    )


def ordered_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode employers by the mean outcome of their labelled loans, with no cardinality limit."""
    loans = CategoricalImputer(["employer"]).transform(
        datasets.load_loans(spark, data_dir)
    )
    loans = loans.selectExpr(
        "application_id", "employer", "employer AS employer_ordinal", "outcome"
    )
    labelled = fit_label_encoder(loans, "outcome").transform(
        loans.filter("outcome IS NOT NULL")
    )
    encoded = fit_target_ordinal_encoder(
        labelled, ["employer_ordinal"], "outcome"
    ).transform(loans)
    return encoded.selectExpr(
        "application_id", "employer", "BIGINT(employer_ordinal) AS employer_ordinal"
    )


def _bin_sensors(readings: DataFrame, bins: binning.Bins) -> DataFrame:
    return bins.transform(readings).selectExpr(
        "reading_id", *(f"{name} AS {name}_bin" for name in ANALOG_SENSORS)
    )


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each analog sensor into ten equal-width bins."""
    readings = datasets.load_readings(spark, data_dir)
    return _bin_sensors(readings, binning.fit_equal_width(readings, ANALOG_SENSORS))


def bin_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each analog sensor into up to ten bins of approximately equal frequency."""
    readings = datasets.load_readings(spark, data_dir)
    return _bin_sensors(readings, binning.fit_equal_frequency(readings, ANALOG_SENSORS))


def bin_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin loan balances with a fixed width of ten, and convert rates to integer bins by decimal scaling."""
    loans = datasets.load_loans(spark, data_dir)
    bins = binning.fit_fixed_bins(loans, ["balance", "rate"])
    return bins.transform(loans).selectExpr(
        "application_id",
        "balance AS balance_bin",
        "rate AS rate_bin",
        f"{bins.shifts['rate']} AS n_shifts",
    )


def fixed_transforms(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return log, reciprocal and power transforms of selected sensors alongside the passthrough columns."""
    transforms = {
        "tp3_log": ColumnTransform("tp3", "log"),
        "reservoirs_log": ColumnTransform("reservoirs", "log"),
        "tp3_reciprocal": ColumnTransform("tp3", "reciprocal"),
        "dv_pressure_root": ColumnTransform("dv_pressure", "power", 0.5),
        "oil_temperature_power": ColumnTransform("oil_temperature", "power", 0.3),
    }
    transformed = add_transformed_columns(
        datasets.load_readings(spark, data_dir), transforms, strict
    )
    return transformed.select(
        "reading_id", *transforms, "motor_current", "y", "n_invalid"
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the payment features using the training set's mean and standard deviation."""
    payments = datasets.payments(spark, data_dir).selectExpr(
        "payment_id", "split", *PAYMENT_FEATURES, "is_fraud"
    )
    return scale.fit_scaler(
        payments.filter(IS_TRAIN), PAYMENT_FEATURES, "standard"
    ).transform(payments)


def normalize_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each wine's feature vector to unit L2 norm."""
    wines = datasets.wines(spark, data_dir).selectExpr(
        "sample_id", *WINE_FEATURES, "quality"
    )
    return scale.normalize_l2(wines, WINE_FEATURES)


def _lookup_by_feature(values: Sequence[float | None]) -> Column:
    return collection_literal(list(values), "array<double>")[F.col("series")]


def _apply_power_transform(
    df: DataFrame, key: str, columns: Sequence[str], method: str
) -> DataFrame:
    transformer = fit_power_transform(df, columns, method)
    long_df = datasets.to_long_format(
        transformer.transform(df), dict(zip(columns, columns)), [key]
    )
    exponent = _lookup_by_feature(
        [transformer.outputs[name].exponent for name in columns]
    )
    return long_df.select(
        key, "feature", exponent.alias("exponent"), F.col("value").alias("transformed")
    )


def box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a Box-Cox transform to each of four positive, long-tailed particle features."""
    columns = ["der_mass_jet_jet", "der_sum_pt", "pri_tau_pt", "pri_met"]
    return _apply_power_transform(
        datasets.particles(spark, data_dir), "event_id", columns, "box_cox"
    )


def yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a Yeo-Johnson transform to each of four payment features that can be negative."""
    columns = ["amount", "v14", "v16", "v28"]
    return _apply_power_transform(
        datasets.payments(spark, data_dir), "payment_id", columns, "yeo_johnson"
    )


def log_top_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log1p to the three most skewed particle features."""
    events = datasets.particles(spark, data_dir)
    skew_by_feature = top_skewed(events, PARTICLE_FEATURES, 3)
    transformed = TransformColumns(
        {name: ColumnTransform(name, "log1p") for name in skew_by_feature}
    ).transform(events)
    return datasets.to_long_format(
        transformed, dict(zip(skew_by_feature, skew_by_feature)), ["event_id"]
    ).select(
        "event_id",
        "feature",
        (F.col("series") + 1).alias("place"),
        _lookup_by_feature(list(skew_by_feature.values())).alias("skewness"),
        F.col("value").alias("log_value"),
    )


def table_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale the sensor columns, then project them onto the first three principal components."""
    readings = datasets.load_readings(spark, data_dir)
    scaled = scale.fit_median_minmax(readings, SENSORS, default=0.0).transform(readings)
    pca = fit_pca(scaled, SENSORS, 3)
    return pca.transform(scaled).select("reading_id", *pca.outputs, "y")
