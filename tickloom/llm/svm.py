"""Linear support vector machines for the classifiers' size-limited training samples."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Log-odds assigned to a margin of 1, the training target.
_LOG_ODDS_PER_MARGIN = 3.0


class TrainingExample(NamedTuple):
    """A non-zero sparse feature vector and its class label (`side`), either 1 or -1."""

    side: int
    features: np.ndarray
    values: np.ndarray


def fit(
    examples: Sequence[TrainingExample], n_features: int, cost: float, epochs: int
) -> np.ndarray:
    """Fit feature weights by dual coordinate descent on the hinge loss (Hsieh, 2008)."""
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(examples)
    squared_norms = [float(example.values @ example.values) for example in examples]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(examples)).tolist():
            label, features, values = examples[index]
            margin_violation = 1 - label * float(weights.take(features) @ values)
            step = min(
                max(margin_violation / squared_norms[index], -duals[index]),
                cost - duals[index],
            )
            if step:
                duals[index] += step
                weights[features] += step * label * values
    return weights


def margin_to_confidence(margin: float) -> float:
    """Map a margin to [0, 1] with a logistic function that is 0.5 at the decision boundary."""
    return 0.5 + 0.5 * math.tanh(_LOG_ODDS_PER_MARGIN * margin / 2)
