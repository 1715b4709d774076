"""Gradient-boosted trees over small whole-number features, trained from counts.

Rows with equal features are one row with its counts, so training data stays small however many
examples there are. A trained model is a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# (features, positive examples, all examples)
Counted = tuple[tuple[int, ...], float, float]

ROUNDS = 30
RATE = 0.3
SMOOTHING = 1.0


@dataclass(frozen=True)
class Stump:
    """A split (feature, value): smaller or equal goes left. Both sides are splits or numbers."""

    feature: int
    value: int
    left: Stump | float
    right: Stump | float


@dataclass(frozen=True)
class BoostedTrees:
    start: float
    trees: tuple[Stump | float, ...]

    def probability(self, features: tuple[int, ...]) -> float:
        total = self.start
        for tree in self.trees:
            while isinstance(tree, Stump):
                tree = tree.left if features[tree.feature] <= tree.value else tree.right
            total += tree
        return 1 / (1 + math.exp(-total))

    def column(self, feature: Callable[[int], Column]) -> Column:
        """The probability as an expression; ``feature`` gives the column of each feature."""

        def value(tree: Stump | float) -> Column:
            if not isinstance(tree, Stump):
                return F.lit(float(tree))
            return F.when(feature(tree.feature) <= tree.value, value(tree.left)).otherwise(value(tree.right))

        total = F.lit(float(self.start))
        for tree in self.trees:
            total = total + value(tree)
        return 1 / (1 + F.exp(-total))


def _grow(rows: list[tuple[tuple[int, ...], float, float]], depth: int) -> Stump | float:
    """The tree that best follows the rows' gradients; each row has features, gradient, curvature."""

    def gain(part: list) -> float:
        return sum(r[1] for r in part) ** 2 / (sum(r[2] for r in part) + SMOOTHING)

    best = (1e-6, None)
    for feature in range(len(rows[0][0])) if depth else ():
        for value in sorted({r[0][feature] for r in rows})[:-1]:
            left = [r for r in rows if r[0][feature] <= value]
            right = [r for r in rows if r[0][feature] > value]
            best = max(best, (gain(left) + gain(right) - gain(rows), (feature, value)), key=lambda x: x[0])
    if best[1] is None:
        return RATE * sum(r[1] for r in rows) / (sum(r[2] for r in rows) + SMOOTHING)
    feature, value = best[1]
    return Stump(feature, value, _grow([r for r in rows if r[0][feature] <= value], depth - 1), _grow([r for r in rows if r[0][feature] > value], depth - 1))


def boost(rows: list[Counted], rounds: int = ROUNDS, depth: int = 2) -> BoostedTrees:
    """Fit trees to the share of positive examples by logistic loss; without rows, never positive."""
    positive, total = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not positive:
        return BoostedTrees(-20.0, ())
    start = math.log((positive + 0.5) / (total - positive + 0.5))
    scores, trees = [start] * len(rows), []
    for _ in range(rounds):
        chances = [1 / (1 + math.exp(-s)) for s in scores]
        tree = _grow([(f, p - n * c, n * c * (1 - c)) for (f, p, n), c in zip(rows, chances)], depth)
        trees.append(tree)
        one = BoostedTrees(0.0, (tree,))
        scores = [s + math.log(q / (1 - q)) for s, q in zip(scores, (one.probability(f) for f, _, _ in rows))]
    return BoostedTrees(start, tuple(trees))
