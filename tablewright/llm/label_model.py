"""Weak supervision from labeler votes, without ground-truth labels (data programming; Ratner et al., 2016).

Both estimators take one row per distinct pattern, weighted by its candidate count, so their input does not
grow with the corpus.
"""

import numpy as np

# Prior labeler reliability and its weight in pseudo-votes. Clipping ensures no labeler is fully trusted or inverted.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.6, 0.98)
# The probability that a candidate is positive when every labeler abstains.
BASE_RATE = 0.3
MAX_ITERATIONS = 500
TOLERANCE = 1e-9


def logit(probability):
    """Convert a probability to log odds."""
    return np.log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a probability."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, trusted: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """By expectation-maximisation, how often each labeler is right when it votes, and each pattern's soft label.

    A labeler that mostly votes alone sinks towards the base rate for lack of agreement, right or not. Those
    marked as ``trusted`` therefore stay at the prior or above.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    lower_bound = np.where(trusted, PRIOR_RELIABILITY, RELIABILITY_RANGE[0])
    upper_bound = RELIABILITY_RANGE[1]
    for _ in range(MAX_ITERATIONS):
        posterior = sigmoid(logit(BASE_RATE) + votes @ logit(reliability))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracy = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliability
        reliability = np.clip(accuracy, lower_bound, upper_bound)
        if np.abs(reliability - previous).max() < TOLERANCE:
            break
    return reliability, posterior


def fit_soft_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels by Newton's method, with a unit L2 penalty towards ``prior``."""
    weights = prior.copy()
    for _ in range(MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
