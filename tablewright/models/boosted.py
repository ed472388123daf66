"""MLlib gradient-boosted trees for binary and one-vs-rest classification."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, double, quoted
from tablewright.functions.missing import is_finite
from tablewright.functions.randomness import lot
from tablewright.operators.encode import class_counts
from tablewright.plans.blocks import vector_expr
from tablewright.plans.parallel import map_concurrently
from tablewright.plans.storage import cached, get_shared_folder
from tablewright.steps import Step

MIN_ROWS_PER_TASK = 5_000
# MLlib caches several copies of each row, with its bins, prediction and error, and each pass reads all of them.
CACHED_BYTES_PER_ROW = 260
CACHED_BYTES_PER_FEATURE = 8
MAX_BYTES_PER_TASK = 96 << 20


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. Each level of each tree costs one pass over the cached rows."""

    trees: int = 32
    depth: int = 4
    learning_rate: float = 0.3
    seed: int = 0


def _with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the MLlib ``_features`` vector and a ``_complete`` flag marking rows with no missing features."""
    features_sql = vector_expr(
        [f"coalesce({double(name)}, DOUBLE('nan'))" for name in features]
    )
    is_complete = F.expr(
        f"{is_finite('array_min(_features)')} AND {is_finite('array_max(_features)')}"
    )
    assembled_df = df.withColumn("_features", F.expr(features_sql))
    return assembled_df.withColumns(
        {"_complete": is_complete, "_features": array_to_vector("_features")}
    )


@dataclass(eq=False)
class BoostedTreesModel(Step):
    """Adds ``prediction``, the class with the highest margin, or null if the row has a missing feature.

    Holds one model per class, except in binary classification, which needs only the model for the second class.
    """

    features: list[str]
    classes: list
    models: list[GBTClassificationModel]

    def inputs(self):
        return self.features

    def apply(self, df):
        scored_df = _with_features(df, self.features)
        raw_prediction_cols = [model.getRawPredictionCol() for model in self.models]
        for model in self.models:
            scored_df = model.transform(scored_df)
        margins = [F.lit(0.0)] * (len(self.classes) - len(raw_prediction_cols)) + [
            vector_to_array(name)[1] for name in raw_prediction_cols
        ]
        predicted_index = F.expr(
            "INT(array_position(_margins, array_max(_margins))) - 1"
        )
        return (
            scored_df.withColumn("_margins", F.array(*margins))
            .withColumn(
                "prediction",
                F.when(F.col("_complete"), F.get(F.lit(self.classes), predicted_index)),
            )
            .drop("_features", "_complete", "_margins", *raw_prediction_cols)
        )

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's share of the impurity reduction across the trees' splits."""
        gains = sum(
            (model.featureImportances.toArray() for model in self.models),
            np.zeros(len(self.features)),
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))


def _task_count(num_rows: int, features: int, num_cores: int) -> int:
    """Return a task count that keeps the cores busy and bounds the data each task caches and reads per pass."""
    estimated_bytes = num_rows * (
        CACHED_BYTES_PER_ROW + features * CACHED_BYTES_PER_FEATURE
    )
    return max(
        1,
        min(math.ceil(num_rows / MIN_ROWS_PER_TASK), num_cores),
        math.ceil(estimated_bytes / MAX_BYTES_PER_TASK),
    )


def fit_boosted(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: Sequence[str] = (),
    boosting: Boosting = Boosting(),
) -> BoostedTreesModel:
    """Fit gradient-boosted trees on the labelled rows that have no missing features.

    MLlib's split candidates depend on row order, so rows are first repartitioned and sorted by a hash of ``key``,
    or of the features if no key is given. This makes the model independent of input order and partitioning.
    """
    spark = df.sparkSession
    # MLlib truncates the growing lineage with checkpoints, but only if a checkpoint directory is set.
    get_shared_folder(spark)
    labelled_df = df.filter(column(label).isNotNull())
    num_partitions = _task_count(
        labelled_df.count(), len(features), spark.sparkContext.defaultParallelism
    )
    row_hash = lot(key or features, boosting.seed, "layout")
    partitioned_df = (
        _with_features(labelled_df, features)
        .selectExpr(
            f"{row_hash} AS lot", "_features", "_complete", f"{quoted(label)} AS class"
        )
        .repartition(num_partitions, "lot")
        .sortWithinPartitions("lot", "class")
    )

    with cached(partitioned_df):
        train_df = partitioned_df.filter("_complete")
        classes = list(class_counts(train_df, "class"))
        if not classes:
            raise ValueError(f"there are no complete rows with a {label} to learn from")

        def fit_one_vs_rest(class_index: int) -> GBTClassificationModel:
            estimator = GBTClassifier(
                featuresCol="_features", maxIter=boosting.trees, maxDepth=boosting.depth
            )
            estimator.setParams(
                stepSize=boosting.learning_rate,
                minInstancesPerNode=5,
                maxBins=64,
                seed=boosting.seed,
            )
            model = estimator.fit(
                train_df.withColumn(
                    "label", (F.col("class") == classes[class_index]).cast("double")
                )
            )
            return (
                model.setPredictionCol("")
                .setProbabilityCol("")
                .setRawPredictionCol(f"_margin_{class_index}")
            )

        models = map_concurrently(
            spark, fit_one_vs_rest, range(0 if len(classes) > 2 else 1, len(classes))
        )
    return BoostedTreesModel(list(features), classes, models)
