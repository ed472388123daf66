"""Newton's method for fitting multiple L2-penalised logistic regressions on one table.

Preprocessing experiments compare a dozen models on nearly the same rows, often unscaled, where
L-BFGS takes tens to hundreds of passes per model. Here a single pass aggregates the gradients and
Hessians of all models, and the solver converges in a few passes regardless of feature scaling.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tablewright.plans.blocks import MatrixBlocks

MAX_PASSES = 100
# Stop when the next step's predicted decrease is below this, or close to the objective's floating-point noise.
TOLERANCE = 1e-6
NOISE_TOLERANCE = 1e-12
WARM_START_ROWS = 50_000
WARM_START_STEPS = 20
MIN_LOCAL_PENALTY = 0.01


@dataclass(frozen=True)
class Problem:
    """A logistic regression over the columns of a block whose first column is the label.

    ``mask`` is the index of the column that is 1 on training rows. A row's logits are ``basis @ parameters @ x``,
    where ``x`` holds the features minus ``centre``, followed by 1 for the intercept.
    """

    features: list[int]
    mask: int
    classes: np.ndarray
    basis: np.ndarray
    centre: np.ndarray | float = 0.0

    @classmethod
    def of(
        cls,
        features: Sequence[int],
        mask: int,
        classes: Sequence[float],
        multinomial: bool,
    ) -> "Problem":
        num_classes = len(classes)
        if num_classes == 2 and not multinomial:
            basis = np.array([[0.0], [1.0]])
        else:
            # The optimal weights sum to zero across classes. An orthonormal basis of that
            # subspace preserves the penalty and removes the Hessian's flat directions.
            basis = np.linalg.qr((np.eye(num_classes) - 1 / num_classes)[:, 1:])[0]
        return cls(list(features), mask, np.array(classes, float), basis)

    @property
    def shape(self) -> tuple[int, int]:
        return self.basis.shape[1], len(self.features) + 1

    @property
    def size(self) -> int:
        return math.prod(self.shape)

    def examples(
        self, block: np.ndarray, mask: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the design matrix and class indices for rows selected by the mask that have no missing features."""
        rows = block[block[:, self.mask if mask is None else mask] == 1]
        x = np.ones((len(rows), len(self.features) + 1))
        x[:, :-1] = rows[:, self.features] - self.centre
        is_complete = np.isfinite(x).all(axis=1)
        return x[is_complete], np.searchsorted(self.classes, rows[is_complete, 0])

    def weights(self, parameters: np.ndarray) -> np.ndarray:
        """Return one row of feature weights and an intercept per class, for the original uncentred features."""
        weights = self.basis @ parameters.reshape(self.shape)
        weights[:, -1] -= (weights[:, :-1] * self.centre).sum(axis=1)
        return weights

    def derivatives(
        self, x: np.ndarray, y: np.ndarray, parameters: np.ndarray
    ) -> np.ndarray:
        """Return the summed log-loss, its gradient and its Hessian as one flat array."""
        logits = self.basis @ parameters.reshape(self.shape) @ x.T
        row_indices = np.arange(len(x))
        logits -= logits.max(axis=0)
        probabilities = np.exp(logits)
        sum_exp = probabilities.sum(axis=0)
        probabilities /= sum_exp
        expected = self.basis.T @ probabilities
        hessian = np.zeros(self.shape * 2)
        for a, b in zip(*np.triu_indices(self.shape[0])):
            curvature = (
                self.basis[:, a] * self.basis[:, b]
            ) @ probabilities - expected[a] * expected[b]
            hessian[a, :, b] = hessian[b, :, a] = (x.T * curvature) @ x
        loss = (np.log(sum_exp) - logits[y, row_indices]).sum()
        gradient = (expected - self.basis[y].T) @ x
        return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])


class _DescentState:
    """Solver state for one problem. If a step raises the objective, it backtracks by a factor that halves on each retry.

    A warm start that is worse than zero weights is discarded instead, since it may not be a descent direction.
    """

    def __init__(
        self, problem: Problem, num_rows: float, start: np.ndarray, penalty: float = 1.0
    ):
        self.penalty = np.tile(
            [penalty] * len(problem.features) + [0.0], problem.shape[0]
        )
        self.accepted = np.zeros(problem.size)
        self.objective = num_rows * math.log(len(problem.classes))
        self.hessian = np.diag(self.penalty)
        self.point = start
        self.done = not (num_rows and problem.size)
        self.kept_on_failure = 0.0

    def advance(self, derivatives: np.ndarray) -> None:
        num_params = len(self.point)
        objective = derivatives[0] + self.penalty @ self.point**2 / 2
        if (
            objective > self.objective * (1 + NOISE_TOLERANCE)
            and (self.point != self.accepted).any()
        ):
            self.point = (
                self.accepted + (self.point - self.accepted) * self.kept_on_failure
            )
            self.kept_on_failure /= 2
            return
        gradient = derivatives[1 : num_params + 1] + self.penalty * self.point
        self.hessian = derivatives[num_params + 1 :].reshape(
            num_params, num_params
        ) + np.diag(self.penalty)
        step = _solve(self.hessian, gradient)
        self.accepted, self.objective, self.point = (
            self.point,
            objective,
            self.point - step,
        )
        self.done = gradient @ step < TOLERANCE + 10 * NOISE_TOLERANCE * objective
        self.kept_on_failure = 0.5


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    scales = np.sqrt(np.maximum(matrix.diagonal(), 1e-12))
    return (
        np.linalg.lstsq(
            matrix / np.outer(scales, scales), vector / scales, rcond=1e-15
        )[0]
        / scales
    )


def _fit_locally(
    problem: Problem, batches: Sequence[tuple[np.ndarray, np.ndarray]], penalty: float
) -> _DescentState:
    """Fit on one task's rows. Single-class data, as in a table sorted by label, has no optimum and is skipped."""
    state = _DescentState(
        problem, sum(len(y) for _, y in batches), np.zeros(problem.size), penalty
    )
    classes = {label for _, y in batches for label in np.unique(y)}
    for _ in range(WARM_START_STEPS):
        if state.done or len(classes) < 2:
            break
        state.advance(sum(problem.derivatives(x, y, state.point) for x, y in batches))
    return state


def _centre_problems(
    blocks: MatrixBlocks, problems: Sequence[Problem]
) -> list[Problem]:
    """Mean-centre each problem's features so that those far from zero are not nearly collinear with the intercept.

    The intercept is not penalised, so the optimum is unchanged.
    """

    def sum_features(block: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [problem.examples(block)[0].sum(axis=0) for problem in problems]
        )

    end_offsets = np.cumsum([problem.shape[1] for problem in problems])
    totals = np.split(
        blocks.total(sum_features, int(end_offsets[-1])), end_offsets[:-1]
    )
    return [
        replace(problem, centre=total[:-1] / max(total[-1], 1))
        for problem, total in zip(problems, totals)
    ]


def _compute_warm_starts(
    blocks: MatrixBlocks, problems: Sequence[Problem], rows_per_task: int
) -> list[_DescentState]:
    """Initialise each problem at the Hessian-weighted mean of the per-task solutions.

    This only reduces the number of passes. The main optimisation still uses every row.
    """
    # Split the penalty across tasks, with a lower bound that keeps the weights finite on separable data.
    penalty = max(1 / (blocks.partitions or 1), MIN_LOCAL_PENALTY)

    def fit_partition(task_blocks: Iterator[np.ndarray]) -> np.ndarray:
        batches_by_problem = [[] for _ in problems]
        row_counts = [0] * len(problems)
        for block in task_blocks:
            for i, problem in enumerate(problems):
                x, y = problem.examples(block)
                if row_counts[i] < rows_per_task:
                    batches_by_problem[i].append((x, y))
                row_counts[i] += len(y)
        partial_sums = []
        for problem, batches, num_rows in zip(problems, batches_by_problem, row_counts):
            state = _fit_locally(problem, batches, penalty)
            partial_sums += [
                [num_rows],
                state.hessian @ state.point,
                state.hessian.ravel(),
            ]
        return np.concatenate(partial_sums)

    states = []
    for problem, totals in zip(
        problems, _aggregate_per_problem(blocks.total_by_task, fit_partition, problems)
    ):
        weighted_params = totals[1 : problem.size + 1]
        hessian = totals[problem.size + 1 :]
        states.append(
            _DescentState(
                problem,
                totals[0],
                _solve(hessian.reshape(problem.size, problem.size), weighted_params),
            )
        )
    return states


def _aggregate_per_problem(
    aggregate, summarize, problems: Sequence[Problem]
) -> list[np.ndarray]:
    """Aggregate a scalar, a vector and a matrix for each problem in a single pass."""
    end_offsets = np.cumsum(
        [1 + problem.size + problem.size**2 for problem in problems]
    )
    return np.split(aggregate(summarize, int(end_offsets[-1])), end_offsets[:-1])


def minimize(
    blocks: MatrixBlocks,
    problems: Sequence[Problem],
    warm_start_rows: int = WARM_START_ROWS,
) -> list[np.ndarray]:
    """Return the ``weights`` that minimise each problem's summed log-loss plus half the squared weights.

    Each task buffers about ``warm_start_rows`` rows to compute a warm start; 0 starts from zero
    weights. This affects the number of passes but not the optimum.
    """
    if not problems:
        return []
    problems = _centre_problems(blocks, problems)
    states = _compute_warm_starts(blocks, problems, warm_start_rows)
    for _ in range(MAX_PASSES):
        active_indices = [i for i, state in enumerate(states) if not state.done]
        if not active_indices:
            return [
                problem.weights(state.point) for problem, state in zip(problems, states)
            ]
        iterates = [(problems[i], states[i].point) for i in active_indices]

        def compute_derivatives(block: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    problem.derivatives(*problem.examples(block), parameters)
                    for problem, parameters in iterates
                ]
            )

        for i, totals in zip(
            active_indices,
            _aggregate_per_problem(
                blocks.total, compute_derivatives, [problems[i] for i in active_indices]
            ),
        ):
            states[i].advance(totals)
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )
