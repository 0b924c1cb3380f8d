"""Histogram-based gradient boosting for multiple labels with shared hyperparameters.

Each :class:`BinnedBlock` produces histograms and error sums that are additive across blocks.
:class:`TreeGrower` selects splits from these aggregates alone, so Spark can partition the rows
arbitrarily. Splits use the regularised gain of Chen and Guestrin (2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridcast.models.counting import BinnedColumns, build_slot_lookup
from gridcast.models.settings import BoostSettings
from gridcast.models.trees import (
    EDGE_BITS,
    MISSING_BIN,
    Booster,
    Trees,
    edge_quantiles,
    encode,
)

# Gradients are quantised in steps of roughly this fraction of the label's standard deviation.
# This makes their sums exact, so row and block order cannot affect ties between splits.
_RESOLUTION = 2.0**-14
_MIN_RELATIVE_GAIN = 1e-9
_NODES_PER_SEARCH = 24
_WEIGHTS_PER_COUNT = 32_768
# Deepest level for joint histograms; deeper levels produce too many distinct routes.
_JOINT_LEVEL = 4
# The equivalent limit when a route also encodes which trees did not sample the row.
_SAMPLED_JOINT_LEVEL = 2
_ROUTE_COST = 8
_MIN_ROWS_FOR_ROUTES = 30_000


class InitialState(NamedTuple):
    """Bin edges for each feature, and the base score and quantisation unit for each label."""

    edges: np.ndarray
    base: np.ndarray
    unit: np.ndarray

    @classmethod
    def from_moments(
        cls, edges: np.ndarray, mean: np.ndarray, stddev: np.ndarray
    ) -> InitialState:
        """Use each label's mean as its base score, quantised with a power-of-two unit."""
        scale = np.exp2(np.ceil(np.log2(np.where(stddev > 0, stddev, _RESOLUTION))))
        unit = scale * _RESOLUTION
        return cls(edges, np.rint(np.nan_to_num(mean) / unit) * unit, unit)

    @classmethod
    def from_rows(
        cls, values: np.ndarray, labels: np.ndarray, bins: int
    ) -> InitialState:
        """Compute the initial state from in-memory rows. All-missing features get NaN edges."""
        sorted_values = np.sort(
            np.vstack([values, np.full(values.shape[1], np.nan)]), axis=0
        )
        n_non_null = (~np.isnan(values)).sum(axis=0)
        ranks = np.ceil(np.outer(edge_quantiles(bins), n_non_null)).astype(int) - 1
        mantissa, exponent = np.frexp(
            np.take_along_axis(sorted_values, ranks, axis=0).T
        )
        edges = np.ldexp(np.ceil(np.ldexp(mantissa, EDGE_BITS)), exponent - EDGE_BITS)
        count = np.maximum((~np.isnan(labels)).sum(axis=0), 1)
        mean = np.nansum(labels, axis=0) / count
        return cls.from_moments(
            edges, mean, np.sqrt(np.nansum((labels - mean) ** 2, 0) / count)
        )

    def of_labels(self, labels: list[int]) -> InitialState:
        return InitialState(self.edges, self.base[labels], self.unit[labels])


@dataclass
class BinnedBlock:
    """Binned rows with ``[label, row]`` residuals, which are NaN where a label is missing."""

    codes: np.ndarray
    residual: np.ndarray
    row_hash: np.ndarray
    held_out: np.ndarray

    @classmethod
    def of(
        cls,
        start: InitialState,
        values: np.ndarray,
        labels: np.ndarray,
        row_hash: np.ndarray,
        held_out: np.ndarray,
    ) -> BinnedBlock:
        """Bin ``[row, feature]`` values and subtract base scores from ``[row, label]`` labels."""
        residual = np.ascontiguousarray((labels - start.base).T)
        return cls(
            encode(values, start.edges), residual, row_hash.astype(np.uint64), held_out
        )

    @classmethod
    def to_fit(cls, blocks: Sequence[BinnedBlock]) -> BinnedBlock:
        """Concatenate the blocks' training rows into one block, excluding held-out rows."""
        parts = []
        for block in blocks:
            rows = _training_row_selector(block.held_out)
            parts.append([array[..., rows] for array in vars(block).values()])
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))

    def histograms(self, growers: Sequence[TreeGrower]) -> list[np.ndarray]:
        """Compute each grower's :meth:`histogram` from this block's residuals."""
        shallow = [grower for grower in growers if grower.level <= _JOINT_LEVEL]
        shallowest = [
            grower for grower in growers if grower.level <= _SAMPLED_JOINT_LEVEL
        ]
        joint = {}
        if self._gains_from_joint_count(shallow):
            joint = dict(zip(shallow, self._joint_histograms(shallow, take_off=True)))
        elif (
            len(shallowest) > _SAMPLED_JOINT_LEVEL
            and len(self.row_hash) >= _MIN_ROWS_FOR_ROUTES
        ):
            joint = dict(
                zip(shallowest, self._joint_histograms(shallowest, take_off=False))
            )
        return [
            joint[grower] if grower in joint else self.histogram(grower)
            for grower in growers
        ]

    def histogram(self, grower: TreeGrower) -> np.ndarray:
        """Return integer gradient sums and row counts by feature, active node and bin."""
        codes, row_nodes, weights, count_unit = self._drawn(grower)
        columns = BinnedColumns(codes, grower.settings.bins + 1)
        totals = np.empty((len(codes), len(grower.nodes), columns.cells))
        n_labels = max(1, _WEIGHTS_PER_COUNT // max(1, codes.shape[1]))
        for start in range(0, len(weights), n_labels):
            labels = slice(start, start + n_labels)
            idx = np.flatnonzero(
                grower.nodes // grower.trees.width // n_labels * n_labels == start
            )
            slots = build_slot_lookup(grower.nodes[idx], grower.trees.gain.size).take(
                row_nodes[labels]
            )
            totals[:, idx] = columns.sums(slots, weights[labels], len(idx))
        return downcast_integers(_decode_weight_sums(totals, count_unit))

    def _gains_from_joint_count(self, growers: Sequence[TreeGrower]) -> bool:
        """Check whether joint histograms save more than a full scan and route aggregation cost."""
        n_features, n_rows = self.codes.shape
        savings = sum(
            len(g.features) * (2 * g.settings.row_sampling - 1) for g in growers
        )
        return savings > n_features * (
            1 + _ROUTE_COST * 2 ** len(growers) / math.sqrt(n_rows + 1)
        )

    def _joint_histograms(
        self, growers: Sequence[TreeGrower], *, take_off: bool
    ) -> list[np.ndarray]:
        """Build histograms for multiple trees in one shared scan of the rows.

        A row's *route* is a composite key of its node in every tree. Successive trees are similar,
        so there are few distinct routes, and each node aggregates the routes that contain it.
        Unsampled rows are assigned to a sentinel node or, with ``take_off``, aggregated separately
        and subtracted.
        """
        columns = BinnedColumns(self.codes, growers[0].settings.bins + 1)
        row_nodes = [g.trees.reached(self.codes, g.level) for g in growers]
        widths = [2 ** (g.level + 1) - take_off for g in growers]
        unsampled_masks = [~g.draws(self.row_hash) for g in growers]
        if not take_off:
            for nodes, rows, width in zip(row_nodes, unsampled_masks, widths):
                nodes |= rows * np.uint8(width - 1)
        unsampled_idx = [np.flatnonzero(rows & take_off) for rows in unsampled_masks]
        unsampled_cols = [
            columns.part(rows, g.features) for g, rows in zip(growers, unsampled_idx)
        ]
        totals = [
            np.empty((len(g.features), len(g.nodes), columns.cells)) for g in growers
        ]
        for label, (residual, unit) in enumerate(zip(self.residual, growers[0].unit)):
            weights, count_unit = _encode_weights(residual, unit)
            weights[self.held_out] = 0
            route_keys = np.zeros(len(weights), np.min_scalar_type(math.prod(widths)))
            for nodes, width in zip(row_nodes, widths):
                route_keys *= width
                route_keys += nodes[label]
            routes, route_sums = columns.sums_by_key(route_keys, weights)
            for tree, route_nodes in enumerate(np.unravel_index(routes, widths)):
                grower, rows = growers[tree], unsampled_idx[tree]
                idx = np.flatnonzero(grower.nodes // grower.trees.width == label)
                nodes = grower.nodes[idx] % grower.trees.width
                sums = ((nodes[:, None] == route_nodes).astype(float) @ route_sums)[
                    grower.features
                ]
                slots = build_slot_lookup(nodes, widths[tree]).take(
                    row_nodes[tree][label].take(rows)
                )
                sums -= unsampled_cols[tree].sums(slots, weights.take(rows), len(idx))
                totals[tree][:, idx] = sums
        return [
            downcast_integers(_decode_weight_sums(total, count_unit))
            for total in totals
        ]

    def running_sums(self, grower: TreeGrower) -> Iterator[np.ndarray]:
        """Yield cumulative sums for :meth:`TreeGrower.search` without storing a full histogram.

        Assumes that this block contains all the rows.
        """
        codes, row_nodes, weights, count_unit = self._drawn(grower)
        n_features, n_rows = codes.shape
        slots = (
            build_slot_lookup(grower.nodes, grower.trees.gain.size)
            .take(row_nodes)
            .ravel()
        )
        order = np.argsort(slots, kind="stable")
        slots = slots[order].astype(np.intp)
        weights = weights.take(order)
        rows = order % n_rows
        row_codes = np.ascontiguousarray(codes.T, np.intp)
        for start in range(0, len(grower.nodes), _NODES_PER_SEARCH):
            n_nodes = min(_NODES_PER_SEARCH, len(grower.nodes) - start)
            shape = (grower.settings.bins + 1, n_nodes, n_features)
            batch = slice(*np.searchsorted(slots, [start, start + n_nodes]))
            cell = (row_codes * (n_nodes * n_features) + np.arange(n_features)).take(
                rows[batch], axis=0
            )
            cell += (slots[batch, None] - start) * n_features
            totals = np.bincount(
                cell.ravel(), weights[batch].repeat(n_features), math.prod(shape)
            )
            yield _decode_weight_sums(
                _cumsum_in_place(totals.reshape(shape)), count_unit
            )

    def _drawn(
        self, grower: TreeGrower
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Return the sample's bin codes, ``[label, row]`` nodes and weights, and count unit.

        See :func:`_encode_weights` for the weight encoding.
        """
        rows = np.flatnonzero(grower.draws(self.row_hash) & ~self.held_out)
        codes = self.codes.take(rows, axis=1)
        weights, count_unit = _encode_weights(
            self.residual.take(rows, axis=1), grower.unit[:, None]
        )
        return (
            codes[grower.features],
            grower.trees.descend(codes, grower.level),
            weights,
            count_unit,
        )

    def errors(self) -> np.ndarray:
        """Return each label's training count and SSE, and validation count and absolute error."""
        errors = np.empty((4, len(self.residual)))
        train_rows = _training_row_selector(self.held_out)
        valid_rows = (
            slice(train_rows.stop, None)
            if isinstance(train_rows, slice)
            else self.held_out
        )
        for residual, label_errors in zip(self.residual, errors.T):
            train, valid = (
                _drop_nans(residual[rows]) for rows in (train_rows, valid_rows)
            )
            label_errors[:] = len(train), train @ train, len(valid), np.abs(valid).sum()
        return errors


class TreeGrower:
    """Grows one tree per label, level by level, from the histograms of its active ``nodes``."""

    def __init__(
        self, settings: BoostSettings, start: InitialState, tree_idx: int
    ) -> None:
        seed = np.random.SeedSequence([settings.seed, tree_idx])
        shuffled = np.random.default_rng(seed).permutation(len(start.edges))
        self.features = np.sort(
            shuffled[: max(1, round(settings.column_sampling * len(shuffled)))]
        )
        self.settings, self.unit = settings, start.unit
        self.trees = Trees.stumps(len(start.base), settings.max_depth)
        self.level, self.nodes = 0, self.trees.roots
        self._multiplier = seed.generate_state(1, np.uint64) | 1

    @property
    def is_finished(self) -> bool:
        return self.level == self.trees.depth

    def draws(self, row_hash: np.ndarray) -> np.ndarray:
        """Return the row sampling mask, which is hash-based and independent of partitioning."""
        return row_hash * self._multiplier / 2.0**64 <= self.settings.row_sampling

    def best_splits(self, histogram: np.ndarray) -> np.ndarray:
        """Find the best split for each active node from the fully aggregated histogram.

        The result has one column per node, as expected by :meth:`split`.
        """
        starts = range(0, len(self.nodes), _NODES_PER_SEARCH)
        batches = (
            histogram[:, :, start : start + _NODES_PER_SEARCH] for start in starts
        )
        by_bin = (
            batch.transpose(3, 0, 2, 1).astype(float, order="C") for batch in batches
        )
        return self.search(_cumsum_in_place(batch).swapaxes(0, 1) for batch in by_bin)

    def search(self, cumulative_sums: Iterable[np.ndarray]) -> np.ndarray:
        """Compute :meth:`best_splits` from cumulative gradient sums and counts over the bins.

        Each input array has shape ``[2, bin, node, feature]`` and covers a batch of active nodes.
        """
        results, offset = [], 0
        for sums in cumulative_sums:
            idx = np.arange(sums.shape[2])
            feature, threshold = self._best_cuts(sums, self.nodes[offset + idx])
            results.append((feature, threshold, sums[:, :, idx, feature]))
            offset += len(idx)
        if not results:
            return np.empty((8, 0))
        return self._described(
            *(np.concatenate(parts, axis=-1) for parts in zip(*results))
        )

    def split(self, splits: np.ndarray) -> None:
        """Apply the splits from :meth:`best_splits` that have positive gain.

        With ``overlap``, residuals change between levels, so all leaves stay active. Otherwise,
        a node with no valid split cannot gain one later and is finalised.
        """
        trees, has_gain = self.trees, splits[0] > 0
        self._set_leaves(self.nodes, splits[-2:])
        parents = self.nodes[has_gain]
        splits = splits[:, has_gain]
        for array, values in zip(
            (trees.gain, trees.feature, trees.cut, trees.missing_right), splits
        ):
            array.put(parents, values.astype(array.dtype))
        left = splits[-4:-2]
        total = splits[-2:]
        left_child = parents + parents % trees.width + 1
        children = np.concatenate([left_child, left_child + 1])
        self._set_leaves(children, np.hstack([left, total - left]))
        self.level += 1
        if self.settings.overlap:
            self.nodes = np.concatenate([children, self.nodes[~has_gain]])
        else:
            self.nodes = children[
                trees.rows.take(children) >= 2 * self.settings.min_leaf_rows
            ]

    def _described(
        self, feature: np.ndarray, threshold: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Build each active node's split from the cumulative sums of its selected feature."""
        nodes, total = self.nodes, sums[:, -1]
        below = sums[:, threshold, np.arange(len(nodes))] - sums[:, MISSING_BIN]
        right_score = self._split_score(below, total, nodes)
        left_score = self._split_score(below + sums[:, MISSING_BIN], total, nodes)
        # On a tie, send missing values to the child with more rows.
        missing_right = np.where(
            right_score == left_score, 2 * below[1] < total[1], right_score > left_score
        )
        score = np.maximum(left_score, right_score)
        gain = score - self._score(total, nodes)
        gain *= (gain > _MIN_RELATIVE_GAIN * score) * self._unit_of(nodes) ** 2
        left = below + sums[:, MISSING_BIN] * ~missing_right
        return np.vstack(
            [gain, self.features[feature], threshold, missing_right, left, total]
        )

    def _unit_of(self, nodes: np.ndarray) -> np.ndarray:
        return self.unit[nodes // self.trees.width]

    def _best_cuts(
        self, sums: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each node's best feature and threshold, trying missing values on both sides.

        Each node and feature has a column of cumulative sums that starts with the missing bin.
        If that bin is non-empty, the column is rescored without it to send missing values right.
        """
        n_features = sums.shape[3]
        columns = sums.reshape(2, self.settings.bins + 1, -1)
        col_nodes = nodes.repeat(n_features)
        scores = self._cut_scores(columns[:, 1:], columns[:, -1:], col_nodes)
        best = scores.max(axis=0)
        cols_with_missing = np.flatnonzero(columns[1, MISSING_BIN])
        if len(cols_with_missing):
            adjusted_sums = columns.take(cols_with_missing, axis=2)
            total = adjusted_sums[:, -1:].copy()
            adjusted_sums[:, 1:] -= adjusted_sums[:, :1].copy()
            right_scores = self._cut_scores(
                adjusted_sums[:, 1:], total, col_nodes[cols_with_missing]
            )
            best_right = right_scores.max(axis=0)
            improved = np.flatnonzero(best_right > best[cols_with_missing])
            best[cols_with_missing[improved]] = best_right[improved]
        feature = best.reshape(-1, n_features).argmax(axis=1)
        column = np.arange(len(nodes)) * n_features + feature
        bin_scores = scores[:, column]
        if len(cols_with_missing):
            right_idx = np.full(len(best), -1)
            right_idx[cols_with_missing[improved]] = improved
            bin_scores = np.where(
                right_idx[column] < 0, bin_scores, right_scores[:, right_idx[column]]
            )
        return feature, 1 + bin_scores.argmax(axis=0)

    def _cut_scores(
        self, left: np.ndarray, total: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`_split_score`, but a split with an empty child may get the parent's score."""
        if self.settings.min_leaf_rows > 1 or self.settings.l1_penalty:
            return self._split_score(left, total, nodes)
        penalty = max(self.settings.l2_penalty, _RESOLUTION**2)
        score, count = total - left
        score *= score
        count += penalty
        score /= count
        np.add(left[1], penalty, out=count)
        score += np.divide(np.square(left[0]), count, out=count)
        return score

    def _split_score(
        self, left: np.ndarray, total: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        right = total - left
        score = self._score(left, nodes)
        score += self._score(right, nodes)
        score *= np.minimum(left[1], right[1]) >= self.settings.min_leaf_rows
        return score

    def _score(self, sums: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        score = np.square(self._shrunk(sums[0], nodes))
        score /= sums[1] + max(self.settings.l2_penalty, _RESOLUTION**2)
        return score

    def _shrunk(self, gradient: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        if not self.settings.l1_penalty:
            return gradient
        penalty = self.settings.l1_penalty / self._unit_of(nodes)
        return gradient - np.minimum(np.maximum(gradient, -penalty), penalty)

    def _set_leaves(self, nodes: np.ndarray, sums: np.ndarray) -> None:
        step = self._shrunk(sums[0], nodes) / np.maximum(
            sums[1] + self.settings.l2_penalty, 1
        )
        self.trees.value.put(
            nodes, self.settings.learning_rate * step * self._unit_of(nodes)
        )
        self.trees.rows.put(nodes, sums[1])


class FitResult(NamedTuple):
    """A label's fitted model (``None`` without training rows) and its metrics after each tree."""

    n_rows: int
    fit_mse: list[float]
    valid_mae: list[float]
    booster: Booster | None


@dataclass
class BoostingProgress:
    """Training state for a group of labels: trees and per-round :meth:`BinnedBlock.errors`."""

    settings: BoostSettings
    start: InitialState
    trees: list[Trees] = field(default_factory=list)
    errors: list[np.ndarray] = field(default_factory=list)
    growing: list[TreeGrower] = field(default_factory=list)

    @property
    def is_finished(self) -> bool:
        all_stopped = all(map(self._stalled_after, range(len(self.start.base))))
        return all_stopped or len(self.errors) == self.settings.n_trees

    def next_pass(self) -> list[TreeGrower]:
        """Return the growers that need histograms, oldest first, starting a new one if allowed.

        Labels that have stopped early are removed from each grower's active nodes.
        """
        n_started = len(self.trees) + len(self.growing)
        if n_started < self.settings.n_trees and (
            self.settings.overlap or not self.growing
        ):
            self.growing.append(TreeGrower(self.settings, self.start, n_started))
        if stopped := list(filter(self._stalled_after, range(len(self.start.base)))):
            for grower in self.growing:
                grower.nodes = grower.nodes[
                    ~np.isin(grower.nodes // grower.trees.width, stopped)
                ]
        return self.growing

    def split(self, splits: Sequence[np.ndarray]) -> Trees | None:
        """Add a level to each growing tree, and return the oldest if it is now complete."""
        for grower, grower_splits in zip(self.growing, splits):
            grower.split(grower_splits)
        if self.growing and self.growing[0].is_finished:
            self.trees.append(self.growing.pop(0).trees)
            return self.trees[-1]
        return None

    def finish_on(self, block: BinnedBlock) -> list[FitResult]:
        """Grow all remaining trees on the rows of a single series."""
        while not self.is_finished:
            splits = [
                grower.search(block.running_sums(grower)) for grower in self.next_pass()
            ]
            if trees := self.split(splits):
                block.residual -= trees.predict(block.codes)
                self.errors.append(block.errors())
        return self.results()

    def results(self) -> list[FitResult]:
        """Return each label's model, truncated to its best iteration if early stopping is on."""
        return [self._result(label) for label in range(len(self.start.base))]

    def _result(self, label: int) -> FitResult:
        errors = np.array(self.errors)[: self._stalled_after(label), :, label]
        n_train, _, n_valid, _ = errors[0]
        if not n_train:
            return FitResult(0, [], [], None)
        valid_mae = (errors[:, 3] / n_valid).tolist() if n_valid else []
        n_trees = (
            1 + np.argmin(valid_mae)
            if self.settings.patience and n_valid
            else len(errors)
        )
        tree_fields = zip(*(vars(trees).values() for trees in self.trees[:n_trees]))
        trees = Trees(
            *(np.stack([array[label] for array in arrays]) for arrays in tree_fields)
        )
        booster = Booster(self.start.edges, self.start.base[label], trees)
        return FitResult(
            int(n_train), (errors[:, 1] / n_train).tolist(), valid_mae, booster
        )

    def _stalled_after(self, label: int) -> int | None:
        """Return the tree count at which the label triggered early stopping, or ``None``."""
        if not (self.settings.patience and self.errors and self.errors[0][2, label]):
            return None
        best_iteration = 0
        valid_mae = [errors[3, label] / errors[2, label] for errors in self.errors]
        for iteration, error in enumerate(valid_mae):
            best_iteration = (
                iteration if error < valid_mae[best_iteration] else best_iteration
            )
            if iteration - best_iteration == self.settings.patience:
                return iteration + 1
        return None


def downcast_integers(sums: np.ndarray) -> np.ndarray:
    """Cast integer-valued sums to int32, or to int64 if they would overflow."""
    fits_int32 = -(2**31) <= sums.min(initial=0) and sums.max(initial=0) < 2**31
    return sums.astype(np.int32 if fits_int32 else np.int64, copy=False)


def _training_row_selector(held_out: np.ndarray) -> slice | np.ndarray:
    """Return an indexer for the training rows, using a zero-copy slice if they come first."""
    prefix = slice(len(held_out) - np.count_nonzero(held_out))
    return np.flatnonzero(~held_out) if held_out[prefix].any() else prefix


def _drop_nans(values: np.ndarray) -> np.ndarray:
    return values[~np.isnan(values)]


def _encode_weights(residual: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, float]:
    """Encode ``[..., row]`` residuals as weights and return them with the count unit.

    Each weight is an integer gradient plus the fractional count unit, so a single sum yields both
    the gradient total and the row count.
    """
    weights = residual * (1 / unit)
    count_unit = 2.0 ** -residual.shape[-1].bit_length()
    np.rint(weights, out=weights)
    weights += count_unit
    weights[np.isnan(weights)] = 0
    return weights, count_unit


def _cumsum_in_place(bin_sums: np.ndarray) -> np.ndarray:
    """Accumulate along axis 0 in place, adding whole slices rather than scalars like ``cumsum``."""
    for previous, current in pairwise(bin_sums):
        current += previous
    return bin_sums


def _decode_weight_sums(totals: np.ndarray, count_unit: float) -> np.ndarray:
    """Decode weight sums into gradient sums and row counts, stacked along a new first axis."""
    gradient, count = sums = np.empty((2, *totals.shape))
    np.floor(totals, out=gradient)
    np.subtract(totals, gradient, out=count)
    count *= 1 / count_unit
    return sums
