"""Plain single-machine versions of the computations, written for clarity, to check results against."""

import numpy as np
import pandas as pd


def mask_invalid_values(
    table: pd.DataFrame, columns, sentinel: float = np.nan
) -> pd.DataFrame:
    numbers = table[list(columns)].astype(float)
    return numbers.where(np.isfinite(numbers) & (numbers != sentinel))


def fill_with_median(numbers: pd.DataFrame, learn=slice(None)) -> pd.DataFrame:
    return numbers.fillna(numbers[learn].median()).fillna(0)


def min_max_scale(numbers: pd.DataFrame, learn=slice(None)) -> pd.DataFrame:
    low = numbers[learn].min()
    high = numbers[learn].max()
    return (numbers - low) / (high - low).replace(0, 1)


def outside(numbers, learn=slice(None)):
    """Whether each value lies over 1.5 interquartile ranges outside the quartiles of the learned rows."""
    q1 = numbers[learn].quantile(0.25)
    q3 = numbers[learn].quantile(0.75)
    return (numbers < q1 - 1.5 * (q3 - q1)) | (numbers > q3 + 1.5 * (q3 - q1))


class ReferenceLogisticRegression:
    """Logistic regression by damped Newton steps on all class weights at once."""

    def __init__(self, x, y, multinomial: bool = False):
        self.classes, codes = np.unique(np.asarray(y), return_inverse=True)
        self.x, self.truth = self._design(x), np.eye(len(self.classes))[codes]
        free = range(0 if multinomial else 1, len(self.classes))
        penalty = np.tile([1.0] * (self.x.shape[1] - 1) + [0.0], len(free))
        self.weights = np.zeros((len(self.classes), self.x.shape[1]))
        for _ in range(200):
            p = self._chances(self.x, self.weights)
            gradient = ((p - self.truth).T @ self.x)[
                free
            ].ravel() + penalty * self.weights[free].ravel()
            blocks = [
                [(self.x.T * (p[:, a] * ((a == b) - p[:, b]))) @ self.x for b in free]
                for a in free
            ]
            step = np.zeros_like(self.weights)
            step[free] = np.linalg.solve(
                np.block(blocks) + np.diag(penalty + 1e-8), gradient
            ).reshape(len(free), -1)
            if gradient @ step[free].ravel() < 1e-8:
                break
            while self.objective(self.weights - step) > self.objective(self.weights):
                step /= 2
            self.weights = self.weights - step

    @staticmethod
    def _design(x) -> np.ndarray:
        return np.column_stack([np.asarray(x, float), np.ones(len(x))])

    @staticmethod
    def _chances(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scores = design @ weights.T
        return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))

    def objective(self, weights: np.ndarray) -> float:
        scores = self.x @ weights.T
        losses = np.logaddexp.reduce(scores, axis=1) - (scores * self.truth).sum(axis=1)
        return losses.sum() + (weights[:, :-1] ** 2).sum() / 2

    def probability(self, x) -> np.ndarray:
        return self._chances(self._design(x), self.weights)[:, -1]

    def predict(self, x) -> np.ndarray:
        return self.classes[(self._design(x) @ self.weights.T).argmax(axis=1)]


def scores(truth, predicted) -> dict[str, float]:
    truth = np.asarray(truth) == 1
    predicted = np.asarray(predicted) == 1
    hits = (truth & predicted).sum()
    return {
        "f1": 2 * hits / max(truth.sum() + predicted.sum(), 1),
        "accuracy": (truth == predicted).mean(),
        "precision": hits / max(predicted.sum(), 1),
        "recall": hits / max(truth.sum(), 1),
    }


def held_out_scores(x, y, train, test) -> dict[str, float]:
    return scores(
        y[test], ReferenceLogisticRegression(x[train], y[train]).predict(x[test])
    )


def find_nearest_neighbours(queries, points, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of and distances to each query's k nearest points, ties to the earlier point."""
    points, found = np.ascontiguousarray(points), []
    for query in np.asarray(queries):
        distances = np.sqrt(((points - query) ** 2).sum(axis=1))
        order = np.argsort(distances, kind="stable")[:k].copy()
        found.append((order, distances[order]))
    return tuple(np.array(part) for part in zip(*found))


def components(x, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows' projections onto the first k principal components, and those components' shares."""
    centred = np.asarray(x) - np.asarray(x).mean(axis=0)
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    signs = np.sign(axes[np.arange(k), np.abs(axes[:k]).argmax(axis=1)])
    return centred @ axes[:k].T * signs, (singular**2 / (singular**2).sum())[:k]


def box_cox(x: np.ndarray, exponent: float) -> np.ndarray:
    return np.log(x) if exponent == 0 else (x**exponent - 1) / exponent


def yeo_johnson(x: np.ndarray, exponent: float) -> np.ndarray:
    return np.where(
        x >= 0, box_cox(1 + np.abs(x), exponent), -box_cox(1 + np.abs(x), 2 - exponent)
    )


def find_best_exponent(x: np.ndarray, transform) -> float:
    """The maximum-likelihood exponent in [-5, 5], by ternary search."""
    logs = np.log(x) if transform is box_cox else np.sign(x) * np.log1p(np.abs(x))

    def likelihood(exponent: float) -> float:
        return (exponent - 1) * logs.mean() - np.log(transform(x, exponent).var()) / 2

    low, high = -5.0, 5.0
    while high - low > 1e-7:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high) if likelihood(left) < likelihood(right) else (low, right)
        )
    return low


def compute_vif(numbers: pd.DataFrame) -> pd.Series:
    """Each column's variance inflation from its own least-squares fit, largest first."""

    def of(column: pd.Series) -> float:
        others = numbers.drop(columns=column.name)
        return (column**2).sum() / (
            (column - others @ np.linalg.lstsq(others, column)[0]) ** 2
        ).sum()

    return numbers.apply(of).sort_values(ascending=False)
