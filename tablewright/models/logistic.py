"""L2-penalised logistic regression: summed log-loss plus half the squared weights, excluding intercepts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, double, quoted, weighted_sum
from tablewright.functions.missing import is_finite
from tablewright.models.newton import WARM_START_ROWS, Problem, minimize
from tablewright.operators.encode import class_counts
from tablewright.plans.blocks import cached_blocks, vector_expr
from tablewright.steps import Step

# Above this many parameters, computing a Hessian per pass costs more than the extra passes L-BFGS needs.
MAX_NEWTON_PARAMETERS = 512
MAX_LBFGS_PASSES = 1000


@dataclass(eq=False)
class LogisticModel(Step):
    """Adds ``prediction``, the most likely class, and for binary models the ``probability`` of the second class.

    ``weights`` has a row per class: one weight per feature, then the intercept. The outputs are
    null for rows with a missing feature.
    """

    features: list[str]
    classes: list
    weights: list[list[float]]

    def inputs(self):
        return self.features

    def _scored(self, df: DataFrame) -> DataFrame:
        """Add the per-class logits as ``_scores``. A missing feature propagates as NaN and makes the array null."""
        terms = [
            *(f"coalesce({double(name)}, DOUBLE('nan'))" for name in self.features),
            "1D",
        ]
        logit_exprs = [
            weighted_sum(terms, class_weights) if any(class_weights) else "0D"
            for class_weights in self.weights[:-1]
        ]
        scored_df = df.withColumn(
            "_scores",
            F.expr(vector_expr([*logit_exprs, weighted_sum(terms, self.weights[-1])])),
        )
        return scored_df.withColumn(
            "_scores",
            F.expr(f"IF({is_finite(f'_scores[{len(logit_exprs)}]')}, _scores, NULL)"),
        )

    def apply(self, df):
        predicted_index = F.expr("INT(array_position(_scores, array_max(_scores))) - 1")
        output_cols = {"prediction": F.get(F.lit(self.classes), predicted_index)}
        if len(self.classes) == 2:
            output_cols = {
                "probability": F.expr("1 / (1 + exp(_scores[0] - _scores[1]))"),
                **output_cols,
            }
        return self._scored(df).withColumns(output_cols).drop("_scores")

    def objective(self, df: DataFrame, label: str) -> tuple[float, int]:
        """Return the penalised log-loss and the number of rows it covers."""
        true_class_logit = F.get(
            "_scores",
            F.array_position(F.lit(self.classes), column(label)).cast("int") - 1,
        )
        sum_exp_sql = " + ".join(
            f"exp(_scores[{i}] - array_max(_scores))" for i in range(len(self.classes))
        )
        losses_df = self._scored(df).select(
            (
                F.expr(f"array_max(_scores) + ln({sum_exp_sql})") - true_class_logit
            ).alias("loss")
        )
        loss, num_rows = losses_df.selectExpr(
            "coalesce(sum(loss), 0D)", "count(loss)"
        ).first()
        return loss + float((np.array(self.weights)[:, :-1] ** 2).sum()) / 2, num_rows


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence | None = None,
    multinomial: bool = False,
    warm_start_rows: int = WARM_START_ROWS,
) -> LogisticModel:
    """Fit on rows with no missing features and a label in ``classes``, which defaults to all observed classes.

    Binary models use a single weight vector unless ``multinomial`` is set; multiclass models have one per class.
    Raises ``ArithmeticError`` if the fit does not converge. For ``warm_start_rows``, see ``newton.minimize``.
    """
    classes = list(class_counts(df, label) if classes is None else classes)
    if not classes:
        raise ValueError(f"there are no rows with a {label} to learn from")
    train_df = df.withColumn(
        "_class", F.array_position(F.lit(classes), column(label)) - 1
    ).filter("_class >= 0")
    feature_exprs = [quoted(name) for name in features]
    problem = Problem.of(
        range(2, len(features) + 2), 1, range(len(classes)), multinomial
    )
    if problem.size > MAX_NEWTON_PARAMETERS:
        weights = _fit_with_lbfgs(train_df, feature_exprs, len(classes), multinomial)
    else:
        with cached_blocks(train_df, ["_class", "1", *feature_exprs]) as blocks:
            (weights,) = minimize(blocks, [problem], warm_start_rows)
    return LogisticModel(list(features), classes, weights.tolist())


def _fit_with_lbfgs(
    train_df: DataFrame,
    feature_exprs: Sequence[str],
    num_classes: int,
    multinomial: bool,
) -> np.ndarray:
    assembled_df = train_df.selectExpr(
        "DOUBLE(_class) AS label", f"{vector_expr(feature_exprs)} AS features"
    )
    assembled_df = assembled_df.filter(
        f"forall(features, value -> {is_finite('value')})"
    )
    model = LogisticRegression(
        family="multinomial" if multinomial or num_classes > 2 else "binomial",
        regParam=1 / max(assembled_df.count(), 1),
        standardization=False,
        maxIter=MAX_LBFGS_PASSES,
        tol=1e-10,
    ).fit(assembled_df.withColumn("features", array_to_vector("features")))
    if model.summary.totalIterations >= MAX_LBFGS_PASSES:
        raise ArithmeticError(
            f"logistic regression did not converge in {MAX_LBFGS_PASSES} passes"
        )
    weights = np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
    return np.pad(weights, ((num_classes - len(weights), 0), (0, 0)))
