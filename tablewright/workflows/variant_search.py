"""Rank combinations of saved variant, model, log transform and outlier filter, and export the best candidate."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import quoted
from tablewright.functions.missing import numeric_columns
from tablewright.models.trials import SCORE_COLUMNS, TrialResult, Trial, run_trials
from tablewright.operators.impute import SentinelToNull, NumericImputer, fit_imputers
from tablewright.operators.outliers import OutlierFilter
from tablewright.operators.reshape import TransformColumns, ColumnTransform
from tablewright.operators.sampling import IS_TRAIN, SPLIT
from tablewright.operators.scale import ImputingScaler, fit_scaler
from tablewright.plans.bounded import create_local_df
from tablewright.plans.parallel import map_concurrently, run_concurrently
from tablewright.reporting import report
from tablewright.settings import Settings
from tablewright.sources.folders import require_outputs_absent
from tablewright.sources.stages import find_variants, read_variant, write_stage
from tablewright.steps import Recipe, Step
from tablewright.workflows.exports import write_splits
from tablewright.workflows.search import UNUSED, build_log_and_trim_trials, rank_by_f1
from tablewright.workflows.training import fit_classifier

EXPORT_NAMES = (
    "model",
    "train_features",
    "train_targets",
    "test_features",
    "test_targets",
)


class Candidate(NamedTuple):
    """The configuration that identifies one leaderboard entry."""

    strategy: str
    model: str
    log_column: str
    trim_column: str


@dataclass(frozen=True)
class CandidateResult:
    """A candidate's training inputs and evaluation result."""

    table: DataFrame
    features: list[str]
    trim: OutlierFilter
    outcome: TrialResult


@dataclass(frozen=True)
class Leaderboard:
    """The result of ``search_variants``."""

    spark: SparkSession
    settings: Settings
    entries: dict[Candidate, CandidateResult]

    @property
    def places(self) -> dict[Candidate, int]:
        """1-based ranks by descending F1 (to three decimals), then by name. Untrainable candidates are excluded."""
        return rank_by_f1(
            {candidate: entry.outcome for candidate, entry in self.entries.items()}, 3
        )

    def table(self) -> DataFrame:
        """Return one row per candidate, with null scores for untrainable candidates."""
        ranks = self.places
        candidate_schema = ", ".join(f"{name} string" for name in Candidate._fields)
        rows = [
            (
                *candidate,
                entry.outcome.n_train,
                *entry.outcome.scores(3),
                ranks.get(candidate),
            )
            for candidate, entry in self.entries.items()
        ]
        rows.sort(key=lambda row: row[-1] or len(self.entries))
        return create_local_df(
            self.spark,
            rows,
            f"{candidate_schema}, n_train bigint, {SCORE_COLUMNS}, place int",
        )

    def export_winner(
        self, output_dir: str, recipes_dir: str | None = None
    ) -> Candidate | None:
        """Refit the top-ranked candidate, if there is one, and write the outputs listed in ``EXPORT_NAMES``.

        ``recipes_dir`` holds each strategy's saved preprocessing recipe. If it is given, the exported ``model``
        scores raw rows. Otherwise it expects rows that are preprocessed like those of the searched stage.
        """
        if (winner := next(iter(self.places), None)) is None:
            return None
        require_outputs_absent(self.spark, output_dir, *EXPORT_NAMES)
        entry = self.entries[winner]
        key = self.settings.key
        label = self.settings.target
        log_transform = TransformColumns(
            {
                name: ColumnTransform(name, "log1p")
                for name in entry.features
                if name == winner.log_column
            }
        )
        transformed_df = log_transform.transform(entry.table)
        filtered_df = entry.trim.transform(transformed_df)

        def fit_and_save() -> None:
            model_type = "binary" if winner.model == "logistic" else winner.model
            model = fit_classifier(
                filtered_df.filter(IS_TRAIN),
                key,
                entry.features,
                label,
                model_type,
                self.settings.boosting,
            )
            preprocessing_steps = (
                [
                    Step.read()
                    .session(self.spark)
                    .load(f"{recipes_dir}/{winner.strategy}")
                ]
                if recipes_dir
                else []
            )
            Recipe([*preprocessing_steps, log_transform, model]).save(
                f"{output_dir}/model"
            )

        column_groups = {"features": entry.features, "targets": [label]}
        run_concurrently(
            self.spark,
            fit_and_save,
            lambda: write_splits(filtered_df, key, column_groups, output_dir),
        )
        report("winner", **winner._asdict(), **entry.outcome.summary())
        return winner


def save_scaled_variants(df: DataFrame, settings: Settings, root: str) -> None:
    """Impute the ``settings.keep`` features with each strategy, min-max scale them and save the variants.

    ``df`` must already have a split column; the imputers and scaler are fitted on all rows, including test rows.
    Writes the stage to ``<root>/scaled``, and the recipes that produce it from raw rows to
    ``<root>/recipes/<strategy>``.
    """
    spark = df.sparkSession
    features = list(settings.keep)
    require_outputs_absent(spark, root, "scaled", "recipes")
    sentinel_to_null = SentinelToNull(features, settings.sentinel)
    cleaned_df = sentinel_to_null.transform(df)
    imputers, scaler = run_concurrently(
        spark,
        lambda: fit_imputers(cleaned_df, features, settings.strategies),
        lambda: fit_scaler(cleaned_df, features),
    )

    def build_recipe(imputer: NumericImputer) -> Recipe:
        non_null_imputer = NumericImputer(
            {name: value for name, value in imputer.values.items() if value is not None}
        )
        return Recipe(
            [sentinel_to_null, ImputingScaler(non_null_imputer, scaler, default=0.0)]
        )

    columns = list(map(quoted, [*settings.key, *features, settings.target, SPLIT]))
    variants = {
        strategy: build_recipe(imputer).transform(df).select(columns)
        for strategy, imputer in imputers.items()
    }
    write_stage(variants, root, "scaled", "parquet")
    map_concurrently(
        spark,
        lambda strategy: build_recipe(imputers[strategy]).save(
            f"{root}/recipes/{strategy}"
        ),
        imputers,
    )


def search_variants(
    spark: SparkSession, root: str, settings: Settings, stage: str = "scaled"
) -> Leaderboard:
    """Run the trials from ``build_log_and_trim_trials`` on every variant in the stage, using the configured models.

    The target must be 0 or 1, and every other numeric column except the key is a feature. Each candidate is scored
    on all test rows of its variant. Candidates with missing values or a single class are listed as untrainable.
    """
    strategies = [
        strategy
        for stage_name, strategy in find_variants(spark, root)
        if stage_name == stage
    ]
    if not strategies:
        raise ValueError(f"{root}/{stage} holds no variants")

    def evaluate_variant(strategy: str) -> dict[Candidate, CandidateResult]:
        variant_df = read_variant(spark, root, stage, strategy)
        features = [
            name
            for name in numeric_columns(variant_df)
            if name not in settings.passengers
        ]
        extended_df, trials, outlier_filters = build_log_and_trim_trials(
            variant_df, features, settings.target
        )

        def evaluate_model(model: str) -> dict[Candidate, CandidateResult]:
            model_trials = (
                trials
                if model in settings.models
                else {(UNUSED, UNUSED): Trial.on(features)}
            )
            trial_results = run_trials(
                extended_df, settings.target, model_trials, model, settings.boosting
            )
            return {
                Candidate(strategy, model, *name): CandidateResult(
                    variant_df, features, outlier_filters[name], result
                )
                for name, result in trial_results.items()
            }

        model_results = map_concurrently(
            spark,
            evaluate_model,
            dict.fromkeys([*settings.models, *settings.baseline_models]),
        )
        return {
            candidate: entry
            for entries in model_results
            for candidate, entry in entries.items()
        }

    variant_results = map_concurrently(spark, evaluate_variant, strategies)
    return Leaderboard(
        spark,
        settings,
        {
            candidate: entry
            for entries in variant_results
            for candidate, entry in entries.items()
        },
    )
