"""Small gradient-boosted trees over categorical features, fitted on counts and scored as a SQL expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Cell:
    """How many training rows share these feature values, and how many of them are positive."""

    features: tuple[int, ...]
    rows: float
    positive: float


@dataclass(frozen=True)
class Tree:
    """Two nested splits: feature <= cut at the root, then one split on each side; four leaf values."""

    root: tuple[int, int]
    below: tuple[int, int]
    above: tuple[int, int]
    leaves: tuple[float, float, float, float]

    def value(self, x: Sequence[int]) -> float:
        low = x[self.root[0]] <= self.root[1]
        feature, cut = self.below if low else self.above
        return self.leaves[(0 if low else 2) + (0 if x[feature] <= cut else 1)]


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Tree, ...]

    def probability(self, x: Sequence[int]) -> float:
        return 1 / (1 + math.exp(-self.base - sum(t.value(x) for t in self.trees)))

    def expression(self, features: Sequence[Column]) -> Column:
        """The same probability, as CASE expressions over columns."""
        total = F.lit(self.base)
        for t in self.trees:
            def side(split: tuple[int, int], low: float, high: float) -> Column:
                return F.when(features[split[0]] <= split[1], F.lit(low)).otherwise(F.lit(high))
            total = total + (F.when(features[t.root[0]] <= t.root[1], side(t.below, *t.leaves[:2]))
                             .otherwise(side(t.above, *t.leaves[2:])))
        return 1 / (1 + F.exp(-total))


def _best_split(cells: list[tuple[Cell, float, float]], smoothing: float) -> tuple[int, int, float, float, float]:
    """(feature, cut, gain, value below, value above) for the largest second-order gain."""
    def score(g: float, h: float) -> float:
        return g * g / (h + smoothing)

    total_g, total_h = sum(g for _, g, _ in cells), sum(h for _, _, h in cells)
    flat = total_g / (total_h + smoothing)
    best = (0, 1 << 30, 0.0, flat, flat)
    for f in range(len(cells[0][0].features) if cells else 0):
        for cut in sorted({c.features[f] for c, _, _ in cells})[:-1]:
            g = sum(x for c, x, _ in cells if c.features[f] <= cut)
            h = sum(x for c, _, x in cells if c.features[f] <= cut)
            gain = score(g, h) + score(total_g - g, total_h - h) - score(total_g, total_h)
            if gain > best[2] + 1e-12:
                best = (f, cut, gain, g / (h + smoothing), (total_g - g) / (total_h - h + smoothing))
    return best


def fit(cells: list[Cell], rounds: int = 12, rate: float = 0.5, smoothing: float = 1.0) -> BoostedTrees:
    """Boosted trees for the logistic loss. The cost depends on the number of distinct cells, not of rows."""
    rows, positive = sum(c.rows for c in cells), sum(c.positive for c in cells)
    base = math.log((positive + 0.5) / (rows - positive + 0.5))
    trees: list[Tree] = []
    margin = [base] * len(cells)
    for _ in range(rounds if cells else 0):
        p = [1 / (1 + math.exp(-m)) for m in margin]
        stats = [(c, c.positive - c.rows * q, c.rows * q * (1 - q)) for c, q in zip(cells, p, strict=True)]
        feature, cut, *_ = _best_split(stats, smoothing)
        low = _best_split([s for s in stats if s[0].features[feature] <= cut], smoothing)
        high = _best_split([s for s in stats if s[0].features[feature] > cut], smoothing)
        tree = Tree((feature, cut), low[:2], high[:2], tuple(rate * v for v in (*low[3:], *high[3:])))
        trees.append(tree)
        margin = [m + tree.value(c.features) for m, c in zip(margin, cells, strict=True)]
    return BoostedTrees(base, tuple(trees))


def threshold_for(model: BoostedTrees, held_out: list[Cell], precision: float) -> float:
    """The lowest score at which held-out rows scoring at least that much reach the wanted precision.

    Returns 1.1, which selects nothing, when no score reaches it or nothing was held out.
    """
    best, rows, positive = 1.1, 0.0, 0.0
    scored: dict[float, list[float]] = {}
    for c in held_out:
        s = scored.setdefault(round(model.probability(c.features), 9), [0.0, 0.0])
        s[0] += c.rows
        s[1] += c.positive
    for score in sorted(scored, reverse=True):
        rows, positive = rows + scored[score][0], positive + scored[score][1]
        if positive >= precision * rows:
            best = score
    return best - 1e-9


def threshold_keeping(model: BoostedTrees, held_out: list[Cell], share: float) -> float:
    """The highest score that at least the given share of the held-out positive rows reach; 1.1, which selects nothing, without any."""
    left = share * sum(c.positive for c in held_out)
    best = 1.1
    for score, positive in sorted(((model.probability(c.features), c.positive) for c in held_out if c.positive), reverse=True):
        if left <= 0:
            break
        best, left = score, left - positive
    return best - 1e-9
