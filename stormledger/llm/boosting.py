"""Gradient-boosted regression trees for yes-or-no labels, on features in whole steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 16  # feature values are 0 to STEPS - 1


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: split feature and step by inner node, value by leaf."""

    feature: np.ndarray
    step: np.ndarray
    value: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, step, value in zip(self.feature, self.step, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (rows[every, feature[node]] > step[node])
            total += value[node - len(feature)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3,
              ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to the logistic loss; each level takes the split with the largest gain in every node."""
    (n, width), columns = rows.shape, rows.T.astype(np.int64, order="C")
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, 2 ** depth - 1), np.int64), np.zeros((trees, 2 ** depth - 1), np.int64),
                         np.zeros((trees, 2 ** depth)), float(np.log(share / (1 - share))))
    odds = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend, node = labels - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            local, nodes = node - (2 ** level - 1), 2 ** level
            gain, best = np.full(nodes, -np.inf), np.zeros((nodes, 2), np.int64)
            for f in range(width):
                key = local * STEPS + columns[f]
                g = np.bincount(key, slope, nodes * STEPS).reshape(nodes, STEPS).cumsum(1)
                h = np.bincount(key, bend, nodes * STEPS).reshape(nodes, STEPS).cumsum(1) + ridge
                total_g, total_h = g[:, -1:], h[:, -1:] + ridge
                gains = g ** 2 / h + (total_g - g) ** 2 / (total_h - h)
                step = gains.argmax(1)
                better = gains[np.arange(nodes), step] > gain
                gain[better] = gains[np.arange(nodes), step][better]
                best[better] = np.stack([np.full(nodes, f), step], 1)[better]
            at = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            model.feature[t, at], model.step[t, at] = best[:, 0], best[:, 1]
            node = 2 * node + 1 + (rows[np.arange(n), best[local, 0]] > best[local, 1])
        leaf = node - (2 ** depth - 1)
        model.value[t] = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, bend, 2 ** depth) + ridge)
        odds += model.value[t][leaf]
    return model
