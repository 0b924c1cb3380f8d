"""Gradient boosting hyperparameters and random search configuration."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

MAX_DEPTH = 10
MAX_BINS = 255

# Default hyperparameter search space.
DEFAULT_GRID = {
    "n_trees": (50, 100, 150),
    "max_depth": (3, 4, 5),
    "min_leaf_rows": (3, 5, 7),
    "learning_rate": (0.01, 0.05, 0.1),
    "row_sampling": (0.6, 0.8, 1.0),
    "column_sampling": (0.6, 0.8, 1.0),
    "l1_penalty": (0.0, 0.1, 0.5, 1.0),
    "l2_penalty": (1.0, 1.5, 2.0, 3.0),
}


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for one boosted model. The loss is always squared error.

    Attributes:
        row_sampling: fraction of the examples sampled for each tree.
        column_sampling: fraction of the features sampled for each tree.
        l1_penalty: L1 regularisation, subtracted from the magnitude of a leaf's gradient sum.
        l2_penalty: L2 regularisation, added to a leaf's row count.
        bins: number of quantile bins per feature.
        overlap: start a tree on every pass over the data without waiting for the previous one.
            This needs one pass per tree instead of one per level. Upper splits use residuals that
            are stale by a few trees; the final splits and all leaf values use current residuals.
        patience: stop early after this many consecutive trees without a lower validation error.
    """

    n_trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 1
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    bins: int = 32
    overlap: bool = True
    seed: int = 42
    patience: int | None = None

    def __post_init__(self) -> None:
        is_valid = {
            "n_trees": self.n_trees >= 1,
            "max_depth": 1 <= self.max_depth <= MAX_DEPTH,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "learning_rate": self.learning_rate > 0,
            "row_sampling": 0 < self.row_sampling <= 1,
            "column_sampling": 0 < self.column_sampling <= 1,
            "l1_penalty": self.l1_penalty >= 0,
            "l2_penalty": self.l2_penalty >= 0,
            "bins": 2 <= self.bins <= MAX_BINS,
            "seed": self.seed >= 0,
            "patience": self.patience is None or self.patience >= 1,
        }
        invalid = {
            name: getattr(self, name) for name, valid in is_valid.items() if not valid
        }
        if invalid:
            raise ValueError(f"Settings out of range: {invalid}")


@dataclass(frozen=True)
class RandomSearch:
    """Random search over ``n_candidates`` grid points, each overriding the ``base`` settings."""

    grid: Mapping[str, Sequence[float]] = field(default_factory=DEFAULT_GRID.copy)
    n_candidates: int = 10
    n_folds: int = 3
    seed: int = 42
    base: BoostSettings = BoostSettings()

    def __post_init__(self) -> None:
        unknown = sorted(set(self.grid) - set(DEFAULT_GRID))
        if unknown:
            raise ValueError(f"Cannot tune {unknown}; choose from {list(DEFAULT_GRID)}")
        if self.n_candidates < 1 or not all(self.grid.values()):
            raise ValueError(
                "A search needs a candidate, and a value for each setting of its grid"
            )

    @property
    def axes(self) -> dict[str, list[float]]:
        """The grid with each hyperparameter's values deduplicated."""
        return {name: list(dict.fromkeys(values)) for name, values in self.grid.items()}

    @property
    def size(self) -> int:
        """The number of distinct hyperparameter combinations in the grid."""
        return math.prod(map(len, self.axes.values()))

    def candidates(self) -> list[BoostSettings]:
        """Sample up to ``n_candidates`` distinct combinations without materialising the grid."""
        indices = random.Random(self.seed).sample(
            range(self.size), min(self.n_candidates, self.size)
        )
        return [self._point(index) for index in indices]

    def _point(self, index: int) -> BoostSettings:
        params = {}
        for name, values in self.axes.items():
            index, position = divmod(index, len(values))
            params[name] = values[position]
        return replace(self.base, **params)
