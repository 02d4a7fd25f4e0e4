"""Train a span classifier from labeler votes, without hand-labeled data.

Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's accuracy from the
agreement between labelers. The posteriors then serve as soft labels for a logistic regression, as
in Ratner et al. (2016), "Data Programming". Both steps need only the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
# Assume labelers are better than chance but imperfect, and that both classes can occur.
RELIABILITY_RANGE = (0.6, 0.98)
PREVALENCE_RANGE = (0.3, 0.5)
RIDGE_PENALTY = 1.0
MAX_STEPS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model: a span's log-odds are its kind's offset plus a weight per labeler vote.

    ``vote_weights`` has a row per labeler, and columns for the votes -1, 0 and 1.
    """

    reliabilities: np.ndarray
    kind_offsets: np.ndarray
    vote_weights: np.ndarray


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_posterior(
    votes: np.ndarray, reliabilities: np.ndarray, prevalence: float
) -> np.ndarray:
    """Return the posterior probability of PII for each vote pattern."""
    return _sigmoid(_logit(prevalence) + votes @ _logit(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy, excluding abstentions, and the prevalence of true PII."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    prevalence = 0.5
    for _ in range(MAX_STEPS):
        posterior = _compute_posterior(votes, reliabilities, prevalence)
        num_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (num_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*RELIABILITY_RANGE)
        raw_prevalence = (counts @ posterior + PRIOR_VOTES / 2) / (
            counts.sum() + PRIOR_VOTES
        )
        prevalence = float(np.clip(raw_prevalence, *PREVALENCE_RANGE))
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities, prevalence


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit with damped Newton steps. A ridge penalty keeps weights without evidence at ``prior``."""
    weights = prior
    for _ in range(MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (counts * (predicted - labels)) @ features + RIDGE_PENALTY * (
            weights - prior
        )
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def fit_classifier(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit on vote patterns: rows of ``kinds`` (one-hot) and ``votes``, weighted by ``counts``.

    A labeler's accuracy can vary by kind, so each kind's soft labels use its own reliability
    estimates. The classifier pools all kinds, so rare kinds benefit from the common ones.
    """
    labels = np.zeros(len(counts))
    for kind_mask in kinds.T.astype(bool):
        reliabilities, prevalence = estimate_reliabilities(
            votes[kind_mask], counts[kind_mask]
        )
        labels[kind_mask] = _compute_posterior(
            votes[kind_mask], reliabilities, prevalence
        )

    reliabilities, prevalence = estimate_reliabilities(votes, counts)
    logits = _logit(reliabilities)
    prior = np.concatenate(
        [-logits, logits, np.full(kinds.shape[1], _logit(prevalence))]
    )
    weights = _fit_logistic_regression(
        np.hstack([votes < 0, votes > 0, kinds]), labels, counts, prior
    )
    neg_weights, pos_weights, offsets = np.split(
        weights, [len(logits), 2 * len(logits)]
    )
    return SpanClassifier(
        reliabilities, offsets, np.column_stack([neg_weights, 0 * logits, pos_weights])
    )
