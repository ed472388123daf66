"""Train and evaluate classifiers on multiple variants of one labelled table."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted, require_choice, with_expressions
from tablewright.models.boosted import Boosting, fit_boosted
from tablewright.models.knn import knn_classify
from tablewright.models.logistic import MAX_NEWTON_PARAMETERS, fit_logistic
from tablewright.models.metrics import ConfusionCounts, collect_confusion_counts
from tablewright.models.newton import Problem, minimize
from tablewright.operators.encode import class_counts
from tablewright.operators.sampling import IS_TEST, IS_TRAIN
from tablewright.plans.blocks import MatrixBlocks, cached_blocks
from tablewright.plans.ordering import number_rows
from tablewright.plans.parallel import map_concurrently

MODELS = ("logistic", "boosted", "knn")
SCORES = ("f1", "accuracy", "precision", "recall")
SCORE_COLUMNS = ", ".join(f"{name} double" for name in SCORES)


@dataclass(frozen=True)
class Trial:
    """A dataset variant defined in SQL: one expression per feature, plus train and test row filters."""

    features: Sequence[str]
    train: str = IS_TRAIN
    test: str = IS_TEST

    @classmethod
    def on(
        cls,
        columns: Sequence[str],
        overrides: Mapping[str, str] | None = None,
        **filters: str,
    ) -> "Trial":
        """Build a trial from the named columns, substituting any expressions given in ``overrides``."""
        return cls(
            [(overrides or {}).get(name, quoted(name)) for name in columns], **filters
        )


@dataclass(frozen=True)
class TrialResult:
    """A trial's row counts and test confusion counts. ``confusion`` is None if the trial is untrainable."""

    n_train: int
    n_test: int
    confusion: ConfusionCounts | None

    def scores(self, digits: int | None = None) -> tuple[float | None, ...]:
        """Return the metric values in ``SCORES`` order."""
        if self.confusion is None:
            return (None,) * len(SCORES)
        scores = self.confusion.scores()
        return tuple(
            scores[name] if digits is None else round(scores[name], digits)
            for name in SCORES
        )

    def summary(self) -> dict:
        scores = self.confusion.summary() if self.confusion else {"untrainable": True}
        return {"n_train": self.n_train, "n_test": self.n_test, **scores}


class _IndexedTrial(NamedTuple):
    """A trial with its expressions resolved to column indices in the cached blocks."""

    problem: Problem
    test_mask: int


class _TrialStats(NamedTuple):
    n_train: int
    n_test: int
    trainable: bool


def run_trials(
    df: DataFrame,
    label: str,
    trials: Mapping[Hashable, Trial],
    model: str = "logistic",
    boosting: Boosting = Boosting(),
) -> dict[Hashable, TrialResult]:
    """Train and evaluate a classifier for each trial. The label must be integer-encoded.

    The table is read once, and expressions shared by several trials are computed and cached
    once. Logistic trials also share every training pass. A trial with missing values or fewer
    than two training classes is marked untrainable without affecting the others.
    """
    require_choice("model", model, MODELS)
    expr_indices = {quoted(label): 0}
    for trial in trials.values():
        for sql in (*trial.features, trial.train, trial.test):
            expr_indices.setdefault(sql, len(expr_indices))

    with cached_blocks(
        df.filter(f"{quoted(label)} IS NOT NULL"), list(expr_indices)
    ) as blocks:
        classes = list(
            class_counts(
                blocks.vectors.selectExpr("BIGINT(vector[0]) AS label"), "label"
            )
        ) or [0]
        indexed_trials = {}
        for name, trial in trials.items():
            feature_indices = [expr_indices[sql] for sql in trial.features]
            problem = Problem.of(
                feature_indices, expr_indices[trial.train], classes, multinomial=False
            )
            indexed_trials[name] = _IndexedTrial(problem, expr_indices[trial.test])

        trial_stats = dict(
            zip(
                indexed_trials,
                _collect_trial_stats(
                    blocks, list(indexed_trials.values()), len(classes)
                ),
            )
        )
        trainable_names = [
            name for name in indexed_trials if trial_stats[name].trainable
        ]
        trainable_trials = [indexed_trials[name] for name in trainable_names]
        if model == "logistic" and all(
            trial.problem.size <= MAX_NEWTON_PARAMETERS for trial in trainable_trials
        ):
            confusion_counts = _score_trials_batched(blocks, trainable_trials, classes)
        else:
            vectors_df, _ = number_rows(
                blocks.vectors, [F.xxhash64("vector"), "vector"], "id"
            )
            confusion_counts = map_concurrently(
                df.sparkSession,
                lambda trial: _score_single_trial(vectors_df, trial, model, boosting),
                trainable_trials,
            )

    confusion_by_trial = dict(zip(trainable_names, confusion_counts))
    return {
        name: TrialResult(stats.n_train, stats.n_test, confusion_by_trial.get(name))
        for name, stats in trial_stats.items()
    }


def _collect_trial_stats(
    blocks: MatrixBlocks, trials: Sequence[_IndexedTrial], num_classes: int
) -> list[_TrialStats]:
    def count_rows(block: np.ndarray) -> np.ndarray:
        counts, is_missing = [], ~np.isfinite(block)
        for problem, test_mask in trials:
            is_train = block[:, problem.mask] == 1
            is_test = block[:, test_mask] == 1
            is_incomplete = is_missing[:, problem.features].any(axis=1) & (
                is_train | is_test
            )
            class_sizes = np.bincount(
                np.searchsorted(problem.classes, block[is_train, 0]),
                minlength=num_classes,
            )
            counts += [is_incomplete.sum(), is_test.sum(), *class_sizes]
        return np.array(counts, float)

    totals = (
        blocks.total(count_rows, len(trials) * (num_classes + 2))
        .astype(int)
        .reshape(-1, num_classes + 2)
    )
    return [
        _TrialStats(
            sum(class_sizes),
            n_test,
            not n_incomplete and np.count_nonzero(class_sizes) > 1,
        )
        for n_incomplete, n_test, *class_sizes in totals.tolist()
    ]


def _score_trials_batched(
    blocks: MatrixBlocks, trials: Sequence[_IndexedTrial], classes: list[int]
) -> list[ConfusionCounts]:
    if not trials:
        return []
    fitted_weights = minimize(blocks, [trial.problem for trial in trials])
    class_pairs = [(actual, predicted) for actual in classes for predicted in classes]

    def count_predictions(block: np.ndarray) -> np.ndarray:
        counts = []
        for (problem, test_mask), weights in zip(trials, fitted_weights):
            x, y = problem.examples(block, test_mask)
            counts.append(
                np.bincount(
                    y * len(classes) + (x @ weights.T).argmax(axis=1),
                    minlength=len(class_pairs),
                )
            )
        return np.concatenate(counts)

    confusion_matrices = (
        blocks.total(count_predictions, len(trials) * len(class_pairs))
        .astype(int)
        .reshape(len(trials), -1)
    )
    return [
        ConfusionCounts(dict(zip(class_pairs, matrix)))
        for matrix in confusion_matrices.tolist()
    ]


def _score_single_trial(
    vectors_df: DataFrame, trial: _IndexedTrial, model: str, boosting: Boosting
) -> ConfusionCounts:
    """Evaluate one trial with a model that cannot be batched. ``vectors_df`` must have an ``id`` column."""
    feature_exprs = {
        f"x{i}": f"vector[{col_index}]"
        for i, col_index in enumerate(trial.problem.features)
    }
    trial_df = with_expressions(
        vectors_df, feature_exprs | {"label": "BIGINT(vector[0])"}
    )
    features = list(feature_exprs)
    train_df = trial_df.filter(f"vector[{trial.problem.mask}] = 1").drop("vector")
    test_df = trial_df.filter(f"vector[{trial.test_mask}] = 1").drop("vector")
    if model == "knn":
        return collect_confusion_counts(
            knn_classify(train_df, test_df, "id", features, "label"), "label"
        )
    if model == "boosted":
        return collect_confusion_counts(
            fit_boosted(train_df, features, "label", ["id"], boosting).transform(
                test_df
            ),
            "label",
        )
    return collect_confusion_counts(
        fit_logistic(train_df, features, "label").transform(test_df), "label"
    )
