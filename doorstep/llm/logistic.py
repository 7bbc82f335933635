"""Sparse logistic regression on binary bag-of-words features, for samples that fit in memory."""

import math
from dataclasses import dataclass

import numpy as np

# Chi-squared score at which a feature's L1 penalty is 1. Higher scores rarely occur by chance.
NOISE_LEVEL = 20
L2_PENALTY = 0.01
NUM_ITERATIONS = 25

# A feature gets a nonzero prior only if its positive rows outnumber its negative rows by this many
# standard deviations.
MIN_LOG_ODDS_GAP = 2.3
# The weight of such a feature is regularized towards this fraction of its log odds ratio.
PRIOR_SCALE = 0.5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A ``height`` by ``width`` COO matrix with a 1 at each (``rows[i]``, ``features[i]``)."""

    rows: np.ndarray
    features: np.ndarray
    height: int
    width: int


@dataclass(frozen=True)
class LinearModel:
    """Weights for sparse features and dense numeric inputs, plus a bias term."""

    weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(
        self, presence: SparseBinaryMatrix, inputs: np.ndarray
    ) -> np.ndarray:
        sparse_logits = np.bincount(
            presence.rows, self.weights[presence.features], presence.height
        )
        return sigmoid(sparse_logits + inputs @ self.input_weights + self.bias)


def fit_logistic(
    presence: SparseBinaryMatrix,
    inputs: np.ndarray,
    labels: np.ndarray,
    strengths: np.ndarray,
) -> LinearModel:
    """Fit logistic regression on 0/1 labels by coordinate descent, skipping rows labeled NaN.

    ``strengths`` holds each feature's chi-squared score against the label, or 0 to exclude it.
    Weaker features get larger L1 penalties. Most word weights are therefore zero, so long texts do
    not accumulate noise, while predictive words are barely shrunk. Penalties apply to the deviation
    from ``_prior_weight``.
    """
    labeled_rows = np.flatnonzero(~np.isnan(labels))
    selected = np.flatnonzero(strengths)
    selected = selected[np.argsort(-strengths[selected], kind="stable")]
    l1_penalties = (NOISE_LEVEL / strengths[selected]) ** 2
    rows_by_feature = _get_rows_by_feature(presence, selected, ~np.isnan(labels))
    columns = [
        (labeled_rows, values, 0)
        for values in (np.ones(len(labeled_rows)), *inputs[labeled_rows].T)
    ]
    columns += [
        (rows, np.ones(len(rows)), l1)
        for rows, l1 in zip(rows_by_feature, l1_penalties)
    ]

    feature_weights = np.zeros(presence.width)
    base_log_odds = _log_odds(labels[labeled_rows])
    weights = np.zeros(len(columns))
    logits = np.zeros(len(labels))
    for feature, rows in zip(selected, rows_by_feature):
        feature_weights[feature] = _prior_weight(
            labels[rows], strengths[feature], base_log_odds
        )
        logits[rows] += feature_weights[feature]

    for _ in range(NUM_ITERATIONS):
        for column, (rows, values, penalty) in enumerate(columns):
            predicted = sigmoid(logits[rows])
            old_weight = weights[column]
            gradient = values @ (predicted - labels[rows]) + L2_PENALTY * old_weight
            hessian = values**2 @ (predicted * (1 - predicted)) + L2_PENALTY
            newton_weight = old_weight - gradient / hessian
            soft_thresholded = math.copysign(
                max(abs(newton_weight) - penalty / hessian, 0), newton_weight
            )
            # Clip the update: a full Newton step overshoots when predictions are near 0 or 1.
            weights[column] = min(max(soft_thresholded, old_weight - 1), old_weight + 1)
            logits[rows] += (weights[column] - old_weight) * values

    feature_offset = 1 + inputs.shape[1]
    feature_weights[selected] += weights[feature_offset:]
    return LinearModel(feature_weights, weights[1:feature_offset], weights[0])


def _prior_weight(
    labels: np.ndarray, chi_squared: float, base_log_odds: float
) -> float:
    """Return a feature's prior weight from its rows' ``labels``, or 0 unless strongly predictive.

    Toxic words tend to co-occur, so a few of them can explain a small sample and the fit would
    leave the rest at zero. Unseen text may contain only those remaining words.
    """
    excess_positives = 2 * labels.sum() - len(labels)
    is_predictive = (
        chi_squared > NOISE_LEVEL
        and excess_positives > MIN_LOG_ODDS_GAP * math.sqrt(len(labels))
    )
    return PRIOR_SCALE * (_log_odds(labels) - base_log_odds) if is_predictive else 0.0


def _log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))


def _get_rows_by_feature(
    presence: SparseBinaryMatrix, features: np.ndarray, row_mask: np.ndarray
) -> list[np.ndarray]:
    """Return the indices of the rows containing each feature, restricted to ``row_mask``."""
    feature_ranks = np.full(presence.width, -1, np.int32)
    feature_ranks[features] = np.arange(len(features))
    entries = np.flatnonzero(
        row_mask[presence.rows] & (feature_ranks[presence.features] >= 0)
    )
    entry_ranks = feature_ranks[presence.features[entries]]
    end_offsets = np.cumsum(np.bincount(entry_ranks, minlength=len(features)))
    return np.split(
        presence.rows[entries[np.argsort(entry_ranks, kind="stable")]], end_offsets
    )[:-1]
