"""Experiments that rank preprocessing options by classifier performance.

Unless stated otherwise, each takes a DataFrame with a ``split`` column and a 0/1 label.
"""

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.functions.missing import numeric_columns
from tablewright.models.boosted import Boosting
from tablewright.models.trials import SCORE_COLUMNS, TrialResult, Trial, run_trials
from tablewright.operators.balance import smote
from tablewright.operators.components import fit_pca
from tablewright.operators.correlation import top_correlated, variance_inflation_factors
from tablewright.operators.distribution import top_skewed
from tablewright.operators.impute import fit_fill
from tablewright.operators.outliers import OutlierFilter, fit_outlier_filter
from tablewright.operators.reshape import ColumnTransform
from tablewright.operators.rows import union_with_source
from tablewright.operators.sampling import IS_TEST, IS_TRAIN, SPLIT
from tablewright.operators.scale import fit_median_minmax, fit_scaler
from tablewright.plans.bounded import create_local_df
from tablewright.plans.parallel import map_concurrently, run_concurrently
from tablewright.reporting import report
from tablewright.sources.stages import find_variants, read_variant

UNUSED = "none"


def rank_by_f1(results: Mapping[Hashable, TrialResult], digits: int) -> dict:
    """Return the 1-based rank of each trainable trial, ordered by rounded F1 descending, then by name."""
    trained = [name for name, result in results.items() if result.confusion]
    ranked = sorted(trained, key=lambda name: (-results[name].scores(digits)[0], name))
    return {name: rank for rank, name in enumerate(ranked, 1)}


def score_variants(
    spark: SparkSession,
    root_dir: str,
    label_col: str,
    key_cols: Sequence[str] = (),
    model: str = "logistic",
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score and rank all variants in the stage directories, each on its own test split.

    The label may have any number of encoded classes. All columns except the key, label and split are features.
    A variant with a non-numeric feature or missing feature values is reported as untrainable.
    """
    variant_ids = find_variants(spark, root_dir)
    if not variant_ids:
        raise ValueError(f"{root_dir} holds no variants")
    variant_dfs, trials = {}, {}
    for i, df in enumerate(
        map_concurrently(
            spark,
            lambda variant_id: read_variant(spark, root_dir, *variant_id),
            variant_ids,
        )
    ):
        features, numeric_cols = [
            name for name in df.columns if name not in (*key_cols, label_col, SPLIT)
        ], numeric_columns(df)
        feature_exprs = [
            f"DOUBLE({quoted(name) if name in numeric_cols else 'NULL'}) AS {quoted(name)}"
            for name in features
        ]
        variant_dfs[str(i)] = df.selectExpr(*feature_exprs, quoted(label_col), SPLIT)
        is_variant = f"_variant = '{i}'"
        trials[variant_ids[i]] = Trial.on(
            features,
            train=f"{is_variant} AND {IS_TRAIN}",
            test=f"{is_variant} AND {IS_TEST}",
        )

    results = run_trials(
        union_with_source(variant_dfs, "_variant"), label_col, trials, model, boosting
    )
    ranks = rank_by_f1(results, 2)
    rows = []
    for variant_id in [
        *ranks,
        *(variant_id for variant_id in variant_ids if variant_id not in ranks),
    ]:
        result = results[variant_id]
        report(
            "variant", stage=variant_id[0], strategy=variant_id[1], **result.summary()
        )
        status = "ok" if result.confusion else "untrainable"
        rows.append(
            (
                *variant_id,
                status,
                result.n_train,
                result.n_test,
                *result.scores(2),
                ranks.get(variant_id),
            )
        )
    schema = f"stage string, strategy string, status string, n_train bigint, n_test bigint, {SCORE_COLUMNS}, place int"
    return create_local_df(spark, rows, schema)


def build_log_and_trim_trials(
    df: DataFrame, features: Sequence[str], label_col: str, num_candidates: int = 3
) -> tuple[
    DataFrame, dict[tuple[str, str], Trial], dict[tuple[str, str], OutlierFilter]
]:
    """Build a baseline trial and log1p trials for the most skewed features, with and without outlier removal.

    Returns the DataFrame with log columns added, the trials keyed by (log column, trim column), and each trial's
    outlier filter, to be applied after the log transform. Outliers are detected on one of the features most
    correlated with the label and removed only from positive training rows, so all trials share the same test set.
    """
    train_df = df.filter(IS_TRAIN)
    is_positive_train = f"{IS_TRAIN} AND {quoted(label_col)} = 1"
    skewed_cols, correlated_cols = run_concurrently(
        df.sparkSession,
        lambda: top_skewed(train_df, features, num_candidates, skip_constant=True),
        lambda: top_correlated(train_df, features, label_col, num_candidates),
    )
    log_aliases = {name: f"_log_{i}" for i, name in enumerate(skewed_cols)}
    df = df.selectExpr(
        "*",
        *(
            f"{ColumnTransform(name, 'log1p').expression()} AS {alias}"
            for name, alias in log_aliases.items()
        ),
    )
    bounds = fit_outlier_filter(
        df,
        [
            *correlated_cols,
            *(log_aliases[name] for name in correlated_cols if name in log_aliases),
        ],
        among=is_positive_train,
    ).bounds

    trials = {(UNUSED, UNUSED): Trial.on(features)}
    outlier_filters = {}
    for log_col, alias in log_aliases.items():
        trials[log_col, UNUSED] = Trial.on(features, {log_col: alias})
        for trim_col in correlated_cols:
            filter_col = alias if trim_col == log_col else trim_col
            col_bounds = bounds.get(filter_col, [-math.inf, math.inf])
            is_inlier = OutlierFilter(
                {filter_col: col_bounds}, is_positive_train
            ).keeps()
            outlier_filters[log_col, trim_col] = OutlierFilter(
                {trim_col: col_bounds}, is_positive_train
            )
            trials[log_col, trim_col] = Trial.on(
                features, {log_col: alias}, train=f"{IS_TRAIN} AND {is_inlier}"
            )
    return (
        df,
        trials,
        {name: outlier_filters.get(name, OutlierFilter({})) for name in trials},
    )


def transform_search(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    num_candidates: int = 3,
    model: str = "logistic",
) -> DataFrame:
    """Rank the trials from ``build_log_and_trim_trials``, plus one that combines all their log transforms.

    Features are median-imputed and min-max scaled first.
    """
    scaled_df = fit_median_minmax(df, features, 0.0).transform(df)
    trial_df, base_trials, _ = build_log_and_trim_trials(
        scaled_df, features, label_col, num_candidates
    )
    log_exprs = {
        name: ColumnTransform(name, "log1p").expression()
        for name, _ in base_trials
        if name != UNUSED
    }
    trials = {**base_trials, ("combined", UNUSED): Trial.on(features, log_exprs)}
    results = run_trials(trial_df, label_col, trials, model)
    ranks = rank_by_f1(results, 3)
    report(
        "leaderboard", f1={":".join(name): results[name].scores(3)[0] for name in ranks}
    )
    return create_local_df(
        df.sparkSession,
        [
            (*name, result.n_train, *result.scores(3), ranks.get(name))
            for name, result in results.items()
        ],
        f"log_column string, trim_column string, n_train bigint, {SCORE_COLUMNS}, place int",
    )


def pca_sweep(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    component_counts: Sequence[int] | None = None,
    model: str = "logistic",
) -> DataFrame:
    """Score each PCA component count on standardised features, by default from 2 to half the feature count."""
    component_counts = component_counts or range(2, max(len(features) // 2, 2) + 1)
    imputed_df = fit_fill(df, features, default=0.0).transform(df)
    scaled_df = fit_scaler(imputed_df, features, "standard").transform(imputed_df)
    pca = fit_pca(scaled_df, features, max(component_counts))
    trials = {k: Trial.on(pca.outputs[:k]) for k in component_counts}
    results = run_trials(pca.transform(scaled_df), label_col, trials, model)
    ranks = rank_by_f1(results, 3)
    return create_local_df(
        df.sparkSession,
        [
            (k, sum(pca.shares[:k]), *results[k].scores(3), ranks.get(k))
            for k in component_counts
        ],
        f"n_components int, explained_share double, {SCORE_COLUMNS}, place int",
    )


def vif_ablation(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    top_n: int = 3,
    model: str = "logistic",
) -> DataFrame:
    """Score a baseline and trials that drop the highest-VIF features, individually and cumulatively."""
    imputed_df = fit_fill(df.filter(IS_TRAIN), features, default=0.0).transform(df)
    features_by_rank = dict(
        enumerate(list(variance_inflation_factors(imputed_df, features))[:top_n], 1)
    )
    ablations = [
        (),
        *((rank,) for rank in features_by_rank),
        *(tuple(range(1, rank + 1)) for rank in features_by_rank if rank > 1),
    ]
    dropped_by_trial = {
        "_".join(["drop", *map(str, ranks)]) if ranks else "baseline": [
            features_by_rank[rank] for rank in ranks
        ]
        for ranks in ablations
    }
    trials = {
        trial: Trial.on([name for name in features if name not in dropped_cols])
        for trial, dropped_cols in dropped_by_trial.items()
    }
    results = run_trials(imputed_df, label_col, trials, model)
    rows = [
        (trial, "/".join(dropped_cols), *results[trial].scores(3))
        for trial, dropped_cols in dropped_by_trial.items()
    ]
    return create_local_df(
        df.sparkSession, rows, f"trial string, dropped string, {SCORE_COLUMNS}"
    )


def score_preprocessing_steps(
    df: DataFrame,
    key_col: str,
    features: Sequence[str],
    label_col: str,
    power_transform: ColumnTransform,
    model: str = "logistic",
    seed: int = 0,
) -> DataFrame:
    """Score median imputation alone and paired with each of scaling, outlier removal, ``power_transform`` and SMOTE."""
    imputed_df = fit_fill(df.filter(IS_TRAIN), features, default=0.0).transform(df)
    train_df = imputed_df.filter(IS_TRAIN)
    scaler, outlier_filter, smote_result = run_concurrently(
        df.sparkSession,
        lambda: fit_scaler(train_df, features),
        lambda: fit_outlier_filter(train_df, features),
        lambda: smote(train_df, key_col, features, label_col, seed=seed),
    )
    synthetic_df = smote_result.synthetic.withColumn(SPLIT, F.lit("synthetic"))
    trial_df = imputed_df.withColumn(
        "_inlier", F.expr(outlier_filter.keeps())
    ).unionByName(synthetic_df, allowMissingColumns=True)
    trials = {
        "imputed": Trial.on(features),
        "minmax": Trial.on(features, scaler.expressions()),
        "trimmed": Trial.on(
            features, train=f"{IS_TRAIN} AND _inlier", test=f"{IS_TEST} AND _inlier"
        ),
        "power": Trial.on(
            features, {power_transform.column: power_transform.expression()}
        ),
        "oversampled": Trial.on(features, train=f"{SPLIT} IN ('train', 'synthetic')"),
    }
    rows = []
    for trial, result in run_trials(trial_df, label_col, trials, model).items():
        f1, accuracy, *_ = result.scores()
        f1_macro = (
            result.confusion.averaged("macro", classes=[0, 1])["f1"]
            if result.confusion
            else None
        )
        rows.append((trial, result.n_train, result.n_test, f1, f1_macro, accuracy))
    schema = "trial string, n_train bigint, n_test bigint, f1 double, f1_macro double, accuracy double"
    return create_local_df(df.sparkSession, rows, schema)


def score_before_and_after(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    transform: ColumnTransform,
    trim_col: str,
    models: Sequence[str] = ("logistic", "boosted"),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score each model before and after applying ``transform`` and removing outliers from positive training rows."""
    imputed_df = fit_fill(df.filter(IS_TRAIN), features, default=0.0).transform(df)
    outlier_filter = fit_outlier_filter(
        imputed_df, [trim_col], among=f"{IS_TRAIN} AND {quoted(label_col)} = 1"
    )
    trials = {
        "before": Trial.on(features),
        "after": Trial.on(
            features,
            {transform.column: transform.expression()},
            train=f"{IS_TRAIN} AND {outlier_filter.keeps()}",
        ),
    }
    results_per_model = map_concurrently(
        df.sparkSession,
        lambda model: run_trials(imputed_df, label_col, trials, model, boosting),
        models,
    )
    rows = []
    for model, results in zip(models, results_per_model):
        for trial, result in results.items():
            report("trial", preparation=trial, model=model, **result.summary())
            rows.append((trial, model, result.n_train, result.n_test, *result.scores()))
    schema = f"preparation string, model string, n_train bigint, n_test bigint, {SCORE_COLUMNS}"
    return create_local_df(df.sparkSession, rows, schema)
