"""Classification metrics. Rows with a null label or prediction are ignored, and 0/0 is treated as 0."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted, require_choice
from tablewright.plans.bounded import collect_bounded

AVERAGING_METHODS = ("micro", "macro", "weighted")
METRICS = ("precision", "recall", "f1")
MAX_CLASS_PAIRS = 1_000_000


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


@dataclass(frozen=True)
class ConfusionCounts:
    """Driver-side counts per (actual, predicted) class pair, used by jobs to report metrics."""

    counts: dict[tuple, int]

    @property
    def classes(self) -> list:
        return sorted({label for pair, n in self.counts.items() if n for label in pair})

    @property
    def rows(self) -> int:
        return sum(self.counts.values())

    @property
    def accuracy(self) -> float:
        return _safe_divide(
            sum(
                n
                for (actual, predicted), n in self.counts.items()
                if actual == predicted
            ),
            self.rows,
        )

    def _rows_with(self, label, axis: int) -> int:
        return sum(n for pair, n in self.counts.items() if pair[axis] == label)

    def of_class(self, label) -> dict[str, float]:
        """Return one-vs-rest precision, recall and F1 for a class."""
        true_positives = self.counts.get((label, label), 0)
        num_actual = self._rows_with(label, 0)
        num_predicted = self._rows_with(label, 1)
        return {
            "precision": _safe_divide(true_positives, num_predicted),
            "recall": _safe_divide(true_positives, num_actual),
            "f1": _safe_divide(2 * true_positives, num_actual + num_predicted),
        }

    def averaged(
        self, averaging: str, classes: Sequence | None = None
    ) -> dict[str, float]:
        """Average precision, recall and F1 over ``classes``, which defaults to all observed classes."""
        require_choice("averaging", averaging, AVERAGING_METHODS)
        if averaging == "micro":
            return dict.fromkeys(METRICS, self.accuracy)
        classes = classes or self.classes
        weights = [
            self._rows_with(label, 0) if averaging == "weighted" else 1
            for label in classes
        ]
        class_metrics = [self.of_class(label) for label in classes]
        return {
            name: _safe_divide(
                sum(
                    weight * metrics[name]
                    for weight, metrics in zip(weights, class_metrics)
                ),
                sum(weights),
            )
            for name in METRICS
        }

    def scores(self) -> dict[str, float]:
        """Return accuracy, plus positive-class metrics for 0/1 labels or micro averages otherwise."""
        metrics = (
            self.of_class(1) if set(self.classes) <= {0, 1} else self.averaged("micro")
        )
        return {"accuracy": self.accuracy, **metrics}

    def summary(self) -> dict:
        """Return all metrics and the confusion matrix, which has one row per actual class."""
        classes = self.classes
        matrix = [
            [self.counts.get((actual, predicted), 0) for predicted in classes]
            for actual in classes
        ]
        averages = {
            averaging: self.averaged(averaging) for averaging in AVERAGING_METHODS
        }
        return {**self.scores(), **averages, "classes": classes, "confusion": matrix}


def _count_class_pairs(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    pairs_df = df.selectExpr(
        f"{quoted(label_col)} AS actual", f"{quoted(prediction_col)} AS predicted"
    )
    counts_df = pairs_df.groupBy("actual", "predicted").agg(
        F.expr("count(actual, predicted) AS n")
    )
    return counts_df.filter("n > 0")


def collect_confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> ConfusionCounts:
    """Count (actual, predicted) class pairs in Spark and collect the counts to the driver."""
    pair_counts = collect_bounded(
        _count_class_pairs(df, label_col, prediction_col),
        MAX_CLASS_PAIRS,
        "pairs of classes",
    )
    return ConfusionCounts(
        {(actual, predicted): n for actual, predicted, n in pair_counts}
    )


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the square confusion matrix in long format: ``n`` per ``actual`` and ``predicted`` class, including zeros."""
    counts_df = _count_class_pairs(df, label_col, prediction_col)
    zero_counts_df = (
        counts_df.selectExpr(
            "array_union(collect_set(actual), collect_set(predicted)) AS classes"
        )
        .selectExpr("explode(classes) AS actual", "classes")
        .selectExpr("actual", "explode(classes) AS predicted", "0L AS n")
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def _build_metric_exprs(
    true_positives: str, num_actual: str, num_predicted: str
) -> list[str]:
    ratios = (
        f"{true_positives}, {num_predicted}",
        f"{true_positives}, {num_actual}",
        f"2 * {true_positives}, {num_actual} + {num_predicted}",
    )
    return [
        f"coalesce(try_divide({ratio}), 0D) AS {name}"
        for name, ratio in zip(METRICS, ratios)
    ]


def binary_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy and positive-class metrics per group, on rows with a 0/1 label and prediction."""
    label_col, prediction_col = quoted(label_col), quoted(prediction_col)
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts_df = (
        df.filter(f"{label_col} IN (0, 1) AND {prediction_col} IN (0, 1)")
        .groupBy(*map(quoted, by))
        .agg(
            *(
                F.expr(
                    f"count_if({label_col} = {a} AND {prediction_col} = {p}) AS {name}"
                )
                for name, (a, p) in outcomes.items()
            )
        )
    )
    accuracy_sql = "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0D) AS accuracy"
    return counts_df.selectExpr(
        "*", accuracy_sql, *_build_metric_exprs("tp", "tp + fn", "tp + fp")
    )


def multiclass_metrics(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return ``n``, accuracy, precision, recall and F1 per averaging method. Empty if there are no scored rows."""
    per_class_df = (
        _count_class_pairs(df, label_col, prediction_col)
        .selectExpr("*", "explode(array_distinct(array(actual, predicted))) AS label")
        .groupBy("label")
        .agg(
            F.expr("sum(IF(actual = predicted, n, 0)) AS hits"),
            F.expr("sum(IF(actual = label, n, 0)) AS n_actual"),
            F.expr("sum(IF(predicted = label, n, 0)) AS n_predicted"),
        )
        .selectExpr(
            "hits", "n_actual", *_build_metric_exprs("hits", "n_actual", "n_predicted")
        )
    )
    formulas = {
        "micro": "sum(hits) / sum(n_actual)",
        "macro": "avg({})",
        "weighted": "sum({} * n_actual) / sum(n_actual)",
    }
    averages_sql = ", ".join(
        f"struct('{averaging}' AS averaging, sum(n_actual) AS n, {formulas['micro']} AS accuracy, "
        f"{', '.join(f'{formula.format(name)} AS {name}' for name in METRICS)})"
        for averaging, formula in formulas.items()
    )
    return (
        per_class_df.selectExpr(f"array({averages_sql}) AS averages")
        .selectExpr("inline(averages)")
        .filter("n > 0")
    )
