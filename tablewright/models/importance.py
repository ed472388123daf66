"""Feature importance for fitted classifiers."""

from collections.abc import Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import collection_literal, quoted
from tablewright.functions.randomness import lot
from tablewright.models.boosted import BoostedTreesModel
from tablewright.models.logistic import LogisticModel
from tablewright.plans.blocks import vector_expr
from tablewright.plans.bounded import create_local_df
from tablewright.plans.ordering import number_rows
from tablewright.plans.parallel import ensure_min_partitions, run_concurrently


def rank_features(
    spark: SparkSession, scores: Mapping[str, float], score_col: str
) -> DataFrame:
    """Return each ``feature`` with its raw score, min-max scaled ``importance``, and rank as ``place``."""
    min_score = min(scores.values(), default=0)
    max_score = max(scores.values(), default=0)
    scaled_scores = {
        feature: (score - min_score) / ((max_score - min_score) or 1)
        for feature, score in scores.items()
    }
    ranked_features = sorted(
        scores, key=lambda feature: (-scaled_scores[feature], feature)
    )
    rows = [
        (feature, scores[feature], scaled_scores[feature], rank)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return create_local_df(
        spark,
        rows,
        f"feature string, {quoted(score_col)} double, importance double, place int",
    )


def tree_importance(spark: SparkSession, model: BoostedTreesModel) -> DataFrame:
    """Rank features by ``raw_share``, their share of the trees' gain. See ``rank_features``."""
    return rank_features(spark, model.gain_shares(), "raw_share")


def permutation_importance(
    model: BoostedTreesModel | LogisticModel,
    test_df: DataFrame,
    key: Sequence[str],
    label: str,
    repeats: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Rank features by ``mean_drop``, the accuracy lost when a feature is permuted across all rows.

    Rows are put in a random order once. Each repeat applies a circular shift by a random offset,
    implemented as a one-to-one self-join, and all features and repeats are scored in a single pass.
    Returns the ``rank_features`` columns plus the constant columns ``n_test`` and ``base_accuracy``.
    """
    spark = test_df.sparkSession
    features = model.features
    baseline_df = model.transform(test_df).selectExpr(
        f"{lot(key, seed, 'shuffle')} AS lot",
        f"{vector_expr([quoted(name) for name in features])} AS own",
        f"{quoted(label)} AS _actual",
        f"INT(prediction <=> {quoted(label)}) AS _was_right",
    )
    indexed_df, num_rows = number_rows(baseline_df, ["lot"], "position")

    rng = Random(seed)
    shifts = collection_literal(
        [rng.randrange(1, max(num_rows, 2)) for _ in range(repeats)], "array<bigint>"
    )
    shifted_df = ensure_min_partitions(indexed_df).withColumn(
        "shift", F.explode(shifts)
    )
    shifted_df = shifted_df.withColumn(
        "position", F.expr(f"(position + shift) % {max(num_rows, 1)}L")
    )
    # Skip scoring when the permuted value equals the original, since the prediction cannot change.
    changed_df = (
        shifted_df.join(indexed_df.selectExpr("position", "own AS given"), "position")
        .selectExpr(
            "own", "_actual", "_was_right", "posexplode(given) AS (_shuffled, value)"
        )
        .filter("NOT value <=> own[_shuffled]")
    )
    permuted_df = changed_df.selectExpr(
        "_shuffled",
        "_actual",
        "_was_right",
        *(
            f"IF(_shuffled = {i}, value, own[{i}]) AS {quoted(name)}"
            for i, name in enumerate(features)
        ),
    )
    error_deltas_df = (
        model.transform(permuted_df)
        .groupBy("_shuffled")
        .agg(F.expr("sum(_was_right - INT(prediction <=> _actual))"))
    )
    error_deltas, num_correct = run_concurrently(
        spark,
        lambda: dict(error_deltas_df.collect()),
        indexed_df.filter("_was_right = 1").count,
    )

    accuracy_drops = {
        name: error_deltas.get(i, 0) / max(num_rows * repeats, 1)
        for i, name in enumerate(features)
    }
    baseline_cols = {
        "n_test": F.lit(num_rows).cast("bigint"),
        "base_accuracy": F.lit(num_correct / max(num_rows, 1)),
    }
    return rank_features(spark, accuracy_drops, "mean_drop").withColumns(baseline_cols)
