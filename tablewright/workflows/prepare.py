"""Transform a raw labelled table into model-ready numeric features.

1. Expand the declared JSON, radix, alphanumeric and date columns into scalar columns.
2. Drop sparse features and unlabelled rows, encode the target and assign the split.
3. Apply PCA to vectors, embed text and encode categorical columns, fitting on the training split.
4. For each imputation strategy: impute (``imputed``), bin and remove outliers (``trimmed``), scale (``scaled``).

Fitting runs as aggregation passes shared by all strategies. Each stage of a variant is one table scan with no
shuffle. If a categorical column's lookup table is too large to broadcast, the encoded table is materialized first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import require_choice, require_columns, select
from tablewright.operators.components import ExpandVector, fit_vector_pca
from tablewright.operators.dates import DateFeatures
from tablewright.operators.embedding import EmbedText
from tablewright.operators.encode import (
    LookupTableEncoder,
    fit_one_hot,
    fit_target_ordinal_encoder,
)
from tablewright.operators.impute import (
    NumericImputer,
    CategoricalImputer,
    ConstantImputer,
    fit_imputers,
)
from tablewright.operators.outliers import OutlierFilter
from tablewright.operators.rows import union_with_source
from tablewright.operators.sampling import SPLIT
from tablewright.operators.scale import (
    GroupedScaler,
    fit_grouped_scaler,
    fit_vector_scaler,
)
from tablewright.plans.compiling import short_methods, add_codegen_barrier
from tablewright.plans.parallel import map_concurrently, run_concurrently
from tablewright.plans.storage import materialize
from tablewright.settings import Settings
from tablewright.sources.csv_files import should_compress
from tablewright.sources.stages import STRATEGY, write_stage
from tablewright.sources.tables import Source, read_table
from tablewright.steps import Recipe, Step
from tablewright.workflows import strategies
from tablewright.workflows.labelling import LabelledDataset, label_table, assign_split

STAGES = ("imputed", "trimmed", "scaled")
TRAIN_ROWS_FILTER = f"{SPLIT} IN ('train', 'full')"


@dataclass(frozen=True)
class EncodedDataset:
    """The numerically encoded table before numeric imputation, and the ``recipe`` that produces it.

    ``numbers`` maps each scalar feature column to its exact label; the two differ only where labels collide
    as column names. Each embedding stays in one array column until ``laid_out`` expands it, since plans with
    hundreds of columns are several times slower.
    """

    table: DataFrame
    recipe: Recipe
    numbers: dict[str, str]
    embeddings: list[ExpandVector]
    settings: Settings

    @property
    def features(self) -> dict[str, str]:
        return self.numbers | {
            name: name for embedding in self.embeddings for name in embedding.outputs
        }

    def laid_out(self, stage: DataFrame, *extra_cols: str) -> DataFrame:
        output_cols = [
            *self.settings.key,
            *self.features,
            self.settings.target,
            SPLIT,
            *extra_cols,
        ]
        return select(Recipe(self.embeddings).transform(stage), output_cols)


@dataclass(frozen=True)
class Variant:
    """The dataset under one imputation strategy. Each stage has the key, features, target and split."""

    encoded: EncodedDataset
    fill: NumericImputer
    bins: Step
    trim: OutlierFilter
    scale: Step
    scale_for_new_rows: Step

    def _after(self, *steps: Step) -> DataFrame:
        df = self.encoded.table
        for step in steps:
            df = step.transform(add_codegen_barrier(df))
        return df

    @property
    def imputed(self) -> DataFrame:
        return self.encoded.laid_out(self._after(self.fill))

    @property
    def trimmed(self) -> DataFrame:
        return self.encoded.laid_out(self._after(self.fill, self.bins, self.trim))

    @property
    def scaled(self) -> DataFrame:
        return self.encoded.laid_out(
            self._after(self.fill, self.bins, self.trim, self.scale)
        )

    @property
    def scaled_with_outliers(self) -> DataFrame:
        """The ``scaled`` stage with outlier rows retained and flagged by setting ``kept`` to false."""
        flagged_df = self._after(self.fill, self.bins).withColumn(
            "kept", F.expr(self.trim.keeps())
        )
        return self.encoded.laid_out(self.scale.transform(flagged_df), "kept")

    @property
    def recipe(self) -> Recipe:
        """The recipe that applies the same preprocessing to new raw rows. It needs no target and drops no rows."""
        return Recipe(
            [
                self.encoded.recipe,
                self.fill,
                self.bins,
                self.scale_for_new_rows,
                *self.encoded.embeddings,
            ]
        )


@dataclass(frozen=True)
class PreparedDataset:
    """A prepared dataset, with one variant per imputation strategy."""

    labelled: LabelledDataset
    encoded: EncodedDataset
    variants: dict[str, Variant]

    @property
    def features(self) -> dict[str, str]:
        """Mapping from each feature column to its label."""
        return self.encoded.features

    def _stage(self, stage: str) -> dict[str, DataFrame]:
        if stage == "draft":
            return {"none": self.encoded.laid_out(self.encoded.table)}
        return {
            strategy: getattr(variant, stage)
            for strategy, variant in self.variants.items()
        }

    def stacked(self, stage: str) -> DataFrame:
        """Union one of the ``STAGES`` across all variants, adding a ``strategy`` column to identify each."""
        require_choice("stage", stage, STAGES)
        return union_with_source(self._stage(stage), STRATEGY)

    def write(
        self,
        output_dir: str,
        stages: Sequence[str] = STAGES,
        file_format: str = "csv",
        compress: bool | None = None,
    ) -> None:
        """Write any of the ``STAGES`` or the unimputed ``draft``, overwriting their previous output.

        ``compress`` controls whether CSV files are gzipped. By default, only large datasets are compressed.
        """
        for stage in stages:
            require_choice("stage", stage, ("draft", *STAGES))
        if compress is None and file_format == "csv":
            num_cols = len(self.encoded.settings.passengers) + len(self.features)
            compress = should_compress(
                self.labelled.table.count() * len(self.variants), num_cols
            )

        def write_variants(stage: str) -> None:
            write_stage(
                self._stage(stage), output_dir, stage, file_format, bool(compress)
            )

        spark = self.encoded.table.sparkSession
        with short_methods(spark):
            map_concurrently(spark, write_variants, stages)


def prepare(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    output_dir: str | None = None,
) -> PreparedDataset:
    """Prepare a dataset. If ``output_dir`` is set, also write every stage of every variant as CSV."""
    with short_methods(spark):
        labelled = label_table(spark, source, settings)
        encoded, imputers = _encode(labelled, settings.without(labelled.dropped))
        prepared = PreparedDataset(labelled, encoded, _fit_variants(encoded, imputers))
    if output_dir:
        prepared.write(output_dir)
    return prepared


def apply_saved_step(spark: SparkSession, step_dir: str, source: Source) -> DataFrame:
    """Load a saved recipe or model and apply it without refitting. Fails if a column it was fitted on is missing."""
    step = Step.read().session(spark).load(step_dir)
    return step.transform(read_table(spark, source, as_text=_date_columns(step)))


def _date_columns(step: Step) -> list[str]:
    if isinstance(step, Recipe):
        return [name for child_step in step.steps for name in _date_columns(child_step)]
    return list(step.inputs()) if isinstance(step, DateFeatures) else []


def _encode(
    labelled: LabelledDataset, settings: Settings
) -> tuple[EncodedDataset, dict[str, NumericImputer]]:
    """Fit and apply the encoding shared by all strategies, fitting each strategy's imputer concurrently."""
    split_df = assign_split(labelled.table, settings)
    extractors = [
        fit_vector_pca(
            split_df.filter(TRAIN_ROWS_FILTER), name, settings.pca_components
        )
        for name in settings.vectors
    ]
    extractors += [
        EmbedText(name, settings.embedding_size, settings.encoder)
        for name in settings.texts
    ]
    if extractors:
        split_df = add_codegen_barrier(
            materialize(Recipe(extractors).transform(split_df))
        )
    require_columns(split_df, [*settings.one_hot, *settings.binned, *settings.outliers])

    def get_scalar_features(df: DataFrame) -> list[str]:
        return [
            name
            for name in df.columns
            if name not in (*settings.passengers, SPLIT, *settings.texts)
        ]

    ordinal_cols = [
        name
        for name, role in labelled.roles.items()
        if role == "categorical" and name not in settings.one_hot
    ]
    categorical_imputer = CategoricalImputer([*settings.one_hot, *ordinal_cols])
    numeric_cols = [
        name
        for name in get_scalar_features(split_df)
        if name not in categorical_imputer.columns
    ]
    train_df = categorical_imputer.transform(split_df).filter(TRAIN_ROWS_FILTER)
    imputers, one_hot_encoder, ordinal_encoder = run_concurrently(
        split_df.sparkSession,
        lambda: fit_imputers(train_df, numeric_cols, settings.strategies),
        lambda: fit_one_hot(train_df, settings.one_hot),
        lambda: fit_target_ordinal_encoder(train_df, ordinal_cols, settings.target),
    )

    encoding_steps = [categorical_imputer, one_hot_encoder, ordinal_encoder]
    if settings.unseen_code is not None:
        encoding_steps.append(
            ConstantImputer(dict.fromkeys(ordinal_cols, settings.unseen_code))
        )
    encoded_df = Recipe(encoding_steps).transform(split_df)
    if any(
        isinstance(step, LookupTableEncoder) and not step.small
        for step in ordinal_encoder.steps
    ):
        encoded_df = materialize(encoded_df)
    recipe = Recipe([labelled.expansion, *extractors, *encoding_steps])
    feature_labels = {
        name: name for name in get_scalar_features(encoded_df)
    } | one_hot_encoder.labels()
    embedding_indices = range(settings.embedding_size)
    embeddings = [
        ExpandVector(name, [f"{name}_vec_{i}" for i in embedding_indices])
        for name in settings.texts
    ]
    return (
        EncodedDataset(encoded_df, recipe, feature_labels, embeddings, settings),
        imputers,
    )


def _fit_variants(
    encoded: EncodedDataset, imputers: dict[str, NumericImputer]
) -> dict[str, Variant]:
    """Fit one variant per imputation strategy, sharing passes over the data."""
    settings = encoded.settings
    strategy_names = list(imputers)
    imputed_df = strategies.fill_per_strategy(encoded.table, imputers)
    bins, outlier_filters = _fit_bins_and_trims(
        encoded,
        imputed_df if settings.trim_on_all else imputed_df.filter(TRAIN_ROWS_FILTER),
        strategy_names,
    )
    trimmed_df = strategies.trim_per_strategy(
        strategies.apply_per_strategy(imputed_df, bins), outlier_filters
    )

    per_split = bool(
        settings.scale_per_split and (settings.test_share or settings.split_column)
    )
    scoped_df = trimmed_df.withColumn(
        "_scope", F.concat(STRATEGY, F.lit("/"), SPLIT if per_split else F.lit("train"))
    )
    scalers = _fit_scales(
        encoded,
        scoped_df if per_split else scoped_df.filter(TRAIN_ROWS_FILTER),
        "_scope",
    )

    def build_variant(strategy: str) -> Variant:
        def map_scopes_to_splits(scaler: GroupedScaler) -> dict[str, str]:
            return {
                scope: scope.partition("/")[2]
                for scope in scaler.groups
                if scope.startswith(f"{strategy}/")
            }

        train_scaler = Recipe(
            [scaler.of_group(f"{strategy}/train") for scaler in scalers]
        )
        variant_scaler = (
            Recipe(
                [
                    scaler.regrouped(SPLIT, map_scopes_to_splits(scaler))
                    for scaler in scalers
                ]
            )
            if per_split
            else train_scaler
        )
        return Variant(
            encoded,
            imputers[strategy],
            bins[strategy],
            outlier_filters[strategy],
            variant_scaler,
            train_scaler,
        )

    return {strategy: build_variant(strategy) for strategy in strategy_names}


def _fit_bins_and_trims(
    encoded: EncodedDataset, imputed_df: DataFrame, strategy_names: list[str]
) -> Sequence[dict[str, Step]]:
    """Fit each strategy's bins and outlier filter, concurrently unless the filter depends on a binned column."""
    settings = encoded.settings

    def fit_bins() -> dict[str, Step]:
        return strategies.fit_bins_per_strategy(
            imputed_df,
            strategy_names,
            settings.binned,
            settings.binning,
            encoded.table.schema,
        )

    def fit_outlier_filters(df: DataFrame) -> dict[str, OutlierFilter]:
        return strategies.fit_trims_per_strategy(
            df, strategy_names, settings.outliers, settings.iqr_factor
        )

    if set(settings.binned).isdisjoint(settings.outliers):
        return run_concurrently(
            imputed_df.sparkSession, fit_bins, lambda: fit_outlier_filters(imputed_df)
        )
    bins = fit_bins()
    return bins, fit_outlier_filters(strategies.apply_per_strategy(imputed_df, bins))


def _fit_scales(encoded: EncodedDataset, df: DataFrame, by: str) -> list[GroupedScaler]:
    settings = encoded.settings
    if settings.scaling is None:
        return []
    vector_scalers = [
        fit_vector_scaler(df, name, settings.embedding_size, settings.scaling, by)
        for name in settings.texts
    ]
    return [
        fit_grouped_scaler(df, list(encoded.numbers), by, settings.scaling),
        *vector_scalers,
    ]
