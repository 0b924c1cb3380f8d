"""Exact Shapley values for boosted trees, giving each feature's contribution to each forecast.

As in TreeSHAP (Lundberg et al., 2020), splits on features outside a coalition follow both branches,
weighted by training row counts. A leaf's contribution to the coalition's value is then a product
with one factor per feature on its path. The Shapley value of this game is the integral of a
low-degree polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.models.arrays import from_matrix, to_matrix, to_double_array
from gridcast.models.forecaster import BoostedForecaster
from gridcast.models.trees import Booster, Trees, encode
from gridcast.operators.frames import parallelism, require_columns
from gridcast.settings import MARKET

_MODELS_PER_TASK = 6


def explain(
    forecaster: BoostedForecaster, examples: DataFrame, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return ``value`` and SHAP ``contribution`` per example, ``horizon`` and ``feature``.

    The contributions plus ``base_value`` (the model's mean forecast) sum to ``yhat``. All three
    are null for a horizon without a model.
    """
    require_columns(examples, forecaster.features, "the features to explain")
    boosters = forecaster.boosters
    width = 2 + len(forecaster.features)

    @F.arrow_udf("array<double>")
    def explain_batch(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors)
        group_ids = groups.to_numpy()
        results = np.full((len(values), _MODELS_PER_TASK, width), np.nan)
        for model_idx, booster in enumerate(boosters):
            group_id, idx_in_group = divmod(model_idx, _MODELS_PER_TASK)
            if booster and (mask := group_ids == group_id).any():
                result = results[:, idx_in_group]
                result[mask, 0] = booster.predict(values[mask])
                result[mask, 1], result[mask, 2:] = shapley_values(
                    booster, values[mask]
                )
        return from_matrix(results.reshape(len(values), -1))

    # Preparing a model's paths costs as much as explaining a few hundred rows, so each task
    # handles only one group of models. Every example is shuffled once per group.
    horizons = list(forecaster.horizons)
    starts = range(0, len(boosters), _MODELS_PER_TASK)
    horizon_groups = [
        F.lit(horizons[start : start + _MODELS_PER_TASK]) for start in starts
    ]
    n_buckets = max(1, 2 * parallelism(examples.sparkSession) // len(horizon_groups))
    partition_id = F.pmod(F.hash(*keys, "origin"), F.lit(n_buckets)) * len(
        horizon_groups
    ) + F.col("team")
    groups = F.posexplode(F.array(*horizon_groups)).alias("team", "horizons")
    features = F.posexplode(F.lit(list(forecaster.features))).alias(
        "position", "feature"
    )
    result = F.col("result")
    position = F.col("position")
    offset = F.col("member") * width
    return (
        examples.select(
            *keys,
            "origin",
            to_double_array(forecaster.features).alias("values"),
            groups,
        )
        .repartitionById(n_buckets * len(horizon_groups), partition_id)
        .withColumn("result", explain_batch.asNondeterministic()("team", "values"))
        .select("*", F.posexplode("horizons").alias("member", "horizon"))
        .select("*", features)
        .select(
            *keys,
            "origin",
            "horizon",
            "feature",
            F.col("values")[position].alias("value"),
            result[offset + position + 2].alias("contribution"),
            result[offset + 1].alias("base_value"),
            result[offset].alias("yhat"),
        )
    )


def shapley_values(booster: Booster, values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the model's expected value and the ``[row, feature]`` contributions relative to it."""
    trees = booster.trees
    codes = encode(values, booster.edges)
    expected_value = booster.base
    contributions = np.zeros(codes.shape)
    steps = np.arange(trees.depth)
    for tree, root in enumerate(trees.roots):
        leaves = np.flatnonzero((trees.gain[tree] == 0) & (trees.rows[tree] > 0))
        parent, is_right, slot, cover_fraction = _trace_leaf_paths(trees, tree, leaves)
        expected_value += trees.value[tree, leaves] @ cover_fraction.prod(axis=1)

        goes_right = trees.goes_right(
            codes, root + np.arange(trees.width // 2)[:, None]
        )
        off_path = (goes_right[parent] != is_right[..., None]) & (parent >= 0)[
            ..., None
        ]
        bitmask = np.bitwise_or.reduce(
            off_path * (1 << slot).astype(np.uint16)[..., None], axis=1
        )
        effects = trees.value[tree, leaves, None, None] * _shapley_weights(
            cover_fraction
        )
        offsets = (
            np.arange(len(leaves))[:, None] * len(steps) + steps
        ) * effects.shape[2]
        step_effects = effects.take(offsets[..., None] + bitmask[:, None, :])
        feature_mask = (
            trees.feature[tree, parent].ravel() == np.arange(len(codes))[:, None]
        )
        contributions += feature_mask.astype(float) @ step_effects.reshape(
            -1, len(values)
        )
    return expected_value, contributions.T


def _trace_leaf_paths(
    trees: Trees, tree: int, leaves: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return leaf-to-root paths as ``[leaf, step]`` arrays; ``parent`` is negative past the root.

    Steps that split on the same feature share the ``slot`` of the first such step. A slot's
    ``cover_fraction`` is the fraction of training rows that follow the path at all of its steps.
    """
    child = ((leaves[:, None] + 1) >> np.arange(trees.depth)) - 1
    parent = (child - 1) // 2
    feature = np.where(parent >= 0, trees.feature[tree, parent], -1)
    slot = (feature[:, :, None] == feature[:, None, :]).argmax(axis=2)
    branch_fraction = trees.rows[tree, child] / np.maximum(trees.rows[tree, parent], 1)
    branch_fraction[parent < 0] = 1
    cover_fraction = np.ones(child.shape)
    np.multiply.at(
        cover_fraction, (np.arange(len(leaves))[:, None], slot), branch_fraction
    )
    return parent, child % 2 == 0, slot, cover_fraction


def _shapley_weights(cover_fraction: np.ndarray) -> np.ndarray:
    """Compute ``[leaf, slot, bitmask]`` Shapley weights; set bits mark a row's off-path slots."""
    depth = cover_fraction.shape[1]
    on_path = 1 - ((np.arange(2**depth) >> np.arange(depth)[:, None]) & 1)
    difference = on_path - cover_fraction[..., None]
    integral = 0
    for point, weight in zip(*np.polynomial.legendre.leggauss(depth // 2 + 1)):
        factors = cover_fraction[..., None] + difference * (point + 1) / 2
        integral = integral + weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    return difference * integral
