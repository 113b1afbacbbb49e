"""Sparse multinomial logistic regression, learned online."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Row = tuple[np.ndarray, np.ndarray]  # feature numbers and their values


class SparseRegression:
    """Trained by follow-the-regularised-leader with an elastic-net penalty.

    Every weight keeps its own learning rate; ``l1`` leaves weights without steady support
    at exactly zero. The last class' probabilities are those of a softmax over all classes,
    divided by a temperature that :meth:`calibrate` fits on rows not used for training.
    """

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 0.5, l2: float = 1.0):
        self.rate, self.l1, self.l2, self.temperature = rate, l1, l2, 1.0
        self.pull = np.zeros((features + 1, classes))  # the last feature is the intercept
        self.heat = np.zeros((features + 1, classes))

    def _weights(self, rows) -> np.ndarray:
        pull, heat = self.pull[rows], self.heat[rows]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(heat)) / self.rate + self.l2)

    @property
    def weights(self) -> np.ndarray:
        return self._weights(slice(None)).astype(np.float32)

    def fit(self, rows: Sequence[Row], labels: Sequence[int], epochs: int = 3, seed: int = 3) -> "SparseRegression":
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for k in rng.permutation(len(rows)):
                at = np.r_[rows[k][0], len(self.pull) - 1]
                x = np.r_[rows[k][1], 1.0]
                weights = self._weights(at)
                miss = softmax(x @ weights)
                miss[labels[k]] -= 1
                slope = x[:, None] * miss
                heat = self.heat[at]
                self.pull[at] += slope - (np.sqrt(heat + slope**2) - np.sqrt(heat)) / self.rate * weights
                self.heat[at] = heat + slope**2
        return self

    def margins(self, rows: Sequence[Row]) -> np.ndarray:
        """One row of class scores, before the softmax, for each input row."""
        weights = self.weights
        return np.array([x.astype(np.float32) @ weights[at] + weights[-1] for at, x in rows]).reshape(-1, weights.shape[1])

    def calibrate(self, rows: Sequence[Row], labels: Sequence[int]) -> "SparseRegression":
        """Choose the temperature that makes the labels of ``rows`` most likely."""
        if len(rows):
            margins, own = self.margins(rows), np.arange(len(rows))
            self.temperature = min(np.geomspace(0.05, 20, 121),
                                   key=lambda t: -np.log(softmax(margins / t)[own, labels] + 1e-12).sum())
        return self


def softmax(margins: np.ndarray) -> np.ndarray:
    raised = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)
