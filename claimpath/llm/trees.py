"""Gradient-boosted trees for binary labels, on small in-memory training sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth: node ``k`` has children ``2k + 1`` and ``2k + 2``."""

    base: float
    features: np.ndarray        # tree x inner node
    limits: np.ndarray          # a row goes right if its value is above the limit
    leaves: np.ndarray          # tree x leaf

    def logits(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            while at[0] < len(features) if len(at) else False:
                at = 2 * at + 1 + (rows[every, features[at]] > limits[at])
            total += leaves[at - len(features)]
        return total


def boosted(rows: np.ndarray, labels: np.ndarray, trees: int = 100, depth: int = 4,
            rate: float = 0.3, ridge: float = 5.0, bins: int = 32) -> BoostedTrees:
    """Fits the trees by second-order boosting on quantile-binned features."""
    varied = np.flatnonzero((rows != rows[:1]).any(axis=0))
    rows = rows[:, varied] if len(varied) else rows[:, :1]
    count, width = rows.shape
    flags = ((rows == 0) | (rows == 1)).all(axis=0)
    marked = np.ascontiguousarray(rows[:, flags].T)
    wide = np.flatnonzero(~flags)
    cuts = [np.zeros(1) if flag else
            np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
            for flag, column in zip(flags, rows.T, strict=True)]
    binned = np.array([np.searchsorted(cuts[c], rows[:, c]) for c in wide]).reshape(-1, count)
    rate_yes = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(rate_yes / (1 - rate_yes)))
    logit = np.full(count, base)
    inner = (1 << depth) - 1
    chosen, limits, leaves = [], [], []

    def histogram(node: np.ndarray, nodes: int, values: np.ndarray) -> np.ndarray:
        """Sums of ``values`` by tree node, feature and bin."""
        sums = np.zeros((nodes, width, bins))
        apart = np.zeros((count, nodes), np.float32)
        apart[np.arange(count), node] = values
        sums[:, flags, 1] = (marked @ apart).T
        sums[:, flags, 0] = apart.sum(axis=0, dtype=float)[:, None] - sums[:, flags, 1]
        for column, own in zip(wide, binned, strict=True):
            sums[:, column] = np.bincount(node * bins + own, values, nodes * bins).reshape(nodes, bins)
        return sums

    for _ in range(trees):
        p = 1 / (1 + np.exp(-logit))
        slope, bend = labels - p, p * (1 - p)
        at = np.zeros(count, np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first = (1 << level) - 1
            g, h = (histogram(at - first, 1 << level, x) for x in (slope, bend))
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = (left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge)
                    - all_g ** 2 / (all_h + ridge))
            best = gain.reshape(len(gain), -1).argmax(axis=1)
            for k, b in enumerate(best):
                column, cut = divmod(int(b), bins)
                if cut < len(cuts[column]) and gain[k, column, cut] > 1e-6:
                    feature[first + k], limit[first + k] = column, cuts[column][cut]
            at = 2 * at + 1 + (rows[np.arange(count), feature[at]] > limit[at])
        own = at - inner
        leaf = rate * np.bincount(own, slope, inner + 1) / (np.bincount(own, bend, inner + 1) + ridge)
        logit += leaf[own]
        chosen.append(feature)
        limits.append(limit)
        leaves.append(leaf)
    names = varied if len(varied) else np.zeros(1, np.int64)
    return BoostedTrees(base, names[np.array(chosen)], np.array(limits), np.array(leaves))
