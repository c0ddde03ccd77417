"""Gradient-boosted trees for yes/no labels, small enough to read: every level of
a tree splits on one feature and threshold for all its nodes at once."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 24) -> dict:
    """Fit trees to the log-likelihood of ``labels`` (0 or 1)."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, features.T)], 1)
    start = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    score = np.full(len(labels), start)
    model: dict = {"start": start, "splits": [], "leaves": []}
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        leaf, splits = np.zeros(len(labels), np.int64), []
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = leaf * (len(e) + 1) + binned[:, f]
                g, h = (np.bincount(cell, w, (1 << level) * (len(e) + 1)).reshape(-1, len(e) + 1).cumsum(1) for w in (slope, bend))
                left = g[:, :-1] ** 2 / (h[:, :-1] + 1)
                right = (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)
                gain = (left + right).sum(0)
                best = max(best, (float(gain.max()), f, int(gain.argmax())))
            _, f, cut = best
            splits.append((f, float(edges[f][cut]) if len(edges[f]) else np.inf))
            leaf = leaf * 2 + (features[:, f] > splits[-1][1])
        value = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + 1)
        score += value[leaf]
        model["splits"].append(splits)
        model["leaves"].append(value)
    return model


def log_odds(model: dict, features: np.ndarray) -> np.ndarray:
    """The fitted log odds of label 1 for each row of ``features``."""
    score = np.full(len(features), model["start"])
    for splits, leaves in zip(model["splits"], model["leaves"]):
        leaf = np.zeros(len(features), np.int64)
        for f, limit in splits:
            leaf = leaf * 2 + (features[:, f] > limit)
        score += leaves[leaf]
    return score
