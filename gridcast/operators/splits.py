"""Chronological train/test splits and expanding-window cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.settings import Holdout, years_before

TRAIN, TEST = "train", "test"
FIT, VALIDATE = "fit", "validate"


def train_rows(examples: DataFrame, holdout: Holdout) -> DataFrame:
    """Return the examples whose ``origin`` is in the training period."""
    return examples.filter(F.col("origin").between(*holdout.train_bounds))


def held_out_rows(examples: DataFrame, holdout: Holdout) -> DataFrame:
    """Return the examples whose ``origin`` is in the test period."""
    return examples.filter(F.col("origin").between(*holdout.test_bounds))


def with_split(examples: DataFrame, holdout: Holdout) -> DataFrame:
    """Label examples ``train`` or ``test`` by ``origin``, dropping those outside both periods."""
    is_train = F.col("origin").between(*holdout.train_bounds)
    is_test = F.col("origin").between(*holdout.test_bounds)
    split = F.when(is_train, TRAIN).otherwise(TEST)
    return examples.filter(is_train | is_test).withColumn("split", split)


def with_history_window(
    date_windows: DataFrame, holdout: Holdout, years: int
) -> DataFrame:
    """Set the date range to cover the test period and the preceding ``years`` years."""
    start = years_before(holdout.test_start, years)
    return date_windows.withColumns(
        {"start_date": F.lit(start), "end_date": F.lit(holdout.test_end)}
    )


@dataclass(frozen=True)
class Fold:
    """A fold with inclusive validation bounds (epoch seconds) that trains on all earlier origins."""

    number: int
    first_validated: int
    last_validated: int

    @property
    def role(self) -> Column:
        """Return ``fit`` or ``validate`` based on the origin, or null if it is outside the fold."""
        origin = F.unix_seconds("origin")
        return F.when(origin < self.first_validated, FIT).when(
            origin <= self.last_validated, VALIDATE
        )

    def rows(self, examples: DataFrame) -> DataFrame:
        """Return the examples in this fold, with a ``role`` column."""
        in_fold = F.col("origin") <= F.timestamp_seconds(F.lit(self.last_validated))
        return examples.filter(in_fold).withColumn("role", self.role)


def expanding_folds(train_df: DataFrame, n_folds: int = 3) -> list[Fold]:
    """Split distinct origins into ``n_folds + 1`` equal segments and validate on all but the first.

    The remainder goes to the first segment, and no folds are returned if there are too few
    origins. Examples with the same origin stay together to prevent look-ahead leakage across
    series. Only distinct origins are collected to the driver, so their number is bounded by the
    training period regardless of the number of series.
    """
    if n_folds < 1:
        raise ValueError("n_folds must be at least 1")
    origins = sorted(
        row[0] for row in train_df.select(F.unix_seconds("origin")).distinct().collect()
    )
    fold_size = len(origins) // (n_folds + 1)
    if fold_size == 0:
        return []
    starts = range(len(origins) - n_folds * fold_size, len(origins), fold_size)
    return [
        Fold(n, origins[start], origins[start + fold_size - 1])
        for n, start in enumerate(starts)
    ]


def with_folds(train_df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each example into one row per ``fold`` that includes it, with its ``role``."""
    role_by_fold = F.create_map(
        *(expr for fold in folds for expr in (F.lit(fold.number), fold.role))
    )
    assignments = F.explode(role_by_fold.cast("map<int, string>")).alias("fold", "role")
    return train_df.select("*", assignments).filter(F.col("role").isNotNull())
