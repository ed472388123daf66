"""Train a classifier, save it with its preprocessing steps, and use it for batch scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, quoted, require_choice
from tablewright.models.boosted import BoostedTreesModel, Boosting, fit_boosted
from tablewright.models.logistic import LogisticModel, fit_logistic
from tablewright.models.metrics import collect_confusion_counts
from tablewright.operators.impute import NumericImputer, fit_fill
from tablewright.operators.outliers import fit_outlier_filter
from tablewright.operators.reshape import TransformColumns, ColumnTransform
from tablewright.operators.sampling import IS_TEST, IS_TRAIN
from tablewright.operators.scale import fit_median_minmax
from tablewright.plans.parallel import run_concurrently
from tablewright.reporting import report
from tablewright.settings import Settings
from tablewright.sources.csv_files import write_csv
from tablewright.sources.tables import Source
from tablewright.steps import Recipe, Step
from tablewright.workflows.exports import write_splits
from tablewright.workflows.prepare import TRAIN_ROWS_FILTER, apply_saved_step, prepare

CLASSIFIERS = ("binary", "multinomial", "boosted")


def fit_classifier(
    train_df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    label_col: str,
    model_type: str,
    boosting: Boosting = Boosting(),
) -> LogisticModel | BoostedTreesModel:
    """Fit a binary (0/1 label) or multinomial logistic regression, or boosted trees."""
    require_choice("classifier", model_type, CLASSIFIERS)
    if model_type == "boosted":
        return fit_boosted(train_df, features, label_col, key_cols, boosting)
    if model_type == "binary":
        return fit_logistic(train_df, features, label_col, classes=[0, 1])
    return fit_logistic(train_df, features, label_col, multinomial=True)


def train_with_median_imputation(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    label_col: str,
    model_type: str,
    extra_steps: Sequence[Step] = (),
    boosting: Boosting = Boosting(),
) -> Recipe:
    """Fit a median imputer and a classifier on the labelled training rows, applying ``extra_steps`` in between."""
    train_df = df.filter(IS_TRAIN).filter(
        column(label_col).isin(0, 1)
        if model_type == "binary"
        else column(label_col).isNotNull()
    )
    steps = [fit_fill(train_df, features, default=0.0), *extra_steps]
    return Recipe(
        [
            *steps,
            fit_classifier(
                Recipe(steps).transform(train_df),
                key_cols,
                features,
                label_col,
                model_type,
                boosting,
            ),
        ]
    )


def report_test_scores(
    scored_df: DataFrame, label_col: str, f1_goal: float | None = None
) -> dict:
    """Report the test metrics and confusion matrix, and whether F1 reaches ``f1_goal`` if one is set."""
    summary = collect_confusion_counts(scored_df.filter(IS_TEST), label_col).summary()
    goal_fields = (
        {}
        if f1_goal is None
        else {"f1_goal": f1_goal, "reaches_goal": summary["f1"] >= f1_goal}
    )
    return report("test scores", **summary, **goal_fields)


def prepare_and_train(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    model_type: str = "multinomial",
) -> DataFrame:
    """Prepare a raw table, train on the first imputation strategy's variant, and return its rows with predictions."""
    prepared = prepare(spark, source, settings)
    variant = prepared.variants[settings.strategies[0]]
    features = list(prepared.features)
    # A feature with no training values stays null after imputation; zero-fill it so that rows are not excluded.
    imputed_df = NumericImputer(
        {
            name: 0.0
            for name, fill_value in variant.fill.values.items()
            if fill_value is None
        }
    ).transform(variant.scaled)
    model = fit_classifier(
        imputed_df.filter(TRAIN_ROWS_FILTER),
        settings.key,
        features,
        settings.target,
        model_type,
        settings.boosting,
    )
    scored_df = model.transform(imputed_df)
    report_test_scores(scored_df, settings.target)
    return scored_df


def export_best_model(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    label_col: str,
    log_col: str,
    trim_col: str,
    output_dir: str,
) -> DataFrame:
    """Refit and save the best ``transform_search`` trial, given a DataFrame with a split column and a 0/1 label.

    Writes ``model``, which scores raw rows, and the train and test features and targets. Returns
    all rows with predictions; ``kept`` is false for positive training rows excluded as outliers.
    """
    preprocessing = Recipe(
        [
            fit_median_minmax(df, features, 0.0),
            TransformColumns({log_col: ColumnTransform(log_col, "log1p")}),
        ]
    )
    prepared_df = preprocessing.transform(df)
    outlier_filter = fit_outlier_filter(
        prepared_df, [trim_col], among=f"{IS_TRAIN} AND {quoted(label_col)} = 1"
    )
    trimmed_df = outlier_filter.transform(prepared_df)

    def fit_and_save() -> DataFrame:
        model = fit_logistic(
            trimmed_df.filter(IS_TRAIN), features, label_col, classes=[0, 1]
        )
        Recipe([preprocessing, model]).save(f"{output_dir}/model")
        scored_df = model.transform(
            prepared_df.withColumn("kept", F.expr(outlier_filter.keeps()))
        )
        report_test_scores(scored_df, label_col)
        return scored_df

    cols_by_dataset = {"features": features, "targets": [label_col]}
    return run_concurrently(
        df.sparkSession,
        fit_and_save,
        lambda: write_splits(trimmed_df, key_cols, cols_by_dataset, output_dir),
    )[0]


def score_with_saved_model(
    spark: SparkSession,
    model_dir: str,
    source: Source,
    key_cols: Sequence[str],
    output_dir: str,
    label_col: str | None = None,
) -> DataFrame:
    """Score a table without refitting and write ``predictions``. If ``label_col`` is set, report validation metrics."""
    scored_df = apply_saved_step(spark, model_dir, source)
    actions = [
        lambda: write_csv(
            scored_df, f"{output_dir}/predictions", [*key_cols, "prediction"]
        )
    ]
    if label_col:
        actions.append(
            lambda: report(
                "validation scores",
                **collect_confusion_counts(scored_df, label_col).summary(),
            )
        )
    run_concurrently(spark, *actions)
    return scored_df
