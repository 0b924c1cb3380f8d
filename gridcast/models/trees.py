"""Regression trees over binned features, stored as arrays for vectorized evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gridcast.models.arrays import serialize_arrays, deserialize_arrays
from gridcast.models.settings import MAX_BINS

MISSING_BIN = 0
# A bin edge is a quantile of its feature, rounded up to this many significant bits.
EDGE_BITS = 16

_ROWS_PER_PASS = 4096
_ROWS_PER_COMPARISON = 16_384
_MIN_ROWS_FOR_BITSETS = 12_000
_UPPER_LEVELS = 6
_COMPARISONS_PER_PASS = 1 << 19


def edge_quantiles(n_bins: int) -> np.ndarray:
    """Return the quantile levels of a feature's bin edges."""
    return np.arange(1, n_bins) / n_bins


def encode(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin a ``[row, feature]`` matrix into 1-based ``[feature, row]`` codes; NaN is MISSING_BIN."""
    codes = np.empty(values.T.shape, np.uint8)
    for feature, column in enumerate(values.T):
        bins = 1 + np.searchsorted(edges[feature], column)
        codes[feature] = np.where(np.isnan(column), MISSING_BIN, bins)
    return codes


@dataclass
class Trees:
    """A batch of trees with the same maximum depth. Each array is indexed by ``[tree, node]``.

    The children of node ``i`` are ``2i + 1`` and ``2i + 2``, and a node without gain is a leaf.
    Unless stated otherwise, a node is identified by its index in the flattened arrays.
    """

    feature: np.ndarray
    cut: np.ndarray
    missing_right: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @classmethod
    def stumps(cls, n_trees: int, depth: int) -> Trees:
        """Allocate unsplit trees with capacity for ``depth`` levels of splits."""
        shape = (n_trees, 2 ** (depth + 1) - 1)
        always_left_cuts = np.full(shape, MAX_BINS, np.uint8)
        splits = np.zeros(shape, np.int32), always_left_cuts, np.zeros(shape, bool)
        return cls(*splits, np.zeros(shape), np.zeros(shape), np.zeros(shape))

    @property
    def width(self) -> int:
        """Number of nodes allocated per tree."""
        return self.gain.shape[1]

    @property
    def depth(self) -> int:
        return self.width.bit_length() - 1

    @property
    def roots(self) -> np.ndarray:
        """Index of each tree's root in the flattened arrays."""
        return np.arange(len(self.gain)) * self.width

    def goes_right(self, codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return whether each ``[..., row]`` node routes its row to the right child."""
        n_rows = codes.shape[1]
        code = codes.take(
            (self.feature.astype(np.intp) * n_rows).take(nodes) + np.arange(n_rows)
        )
        return (code > self.cut.take(nodes)) | (
            (code == MISSING_BIN) & self.missing_right.take(nodes)
        )

    def descend(
        self, codes: np.ndarray, levels: int, nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the ``[tree, row]`` nodes reached after traversing ``levels`` levels.

        Traversal starts at ``nodes``, or at the roots by default, and stops early at a leaf.
        """
        if nodes is None:
            upper_levels = min(levels, _UPPER_LEVELS)
            nodes = self.roots[:, None] + self.reached(codes, upper_levels)
            levels = levels - upper_levels
        left_child_offset = np.where(self.gain > 0, np.arange(self.width) + 1, 0)
        for _ in range(levels):
            nodes = (
                nodes + left_child_offset.take(nodes) + self.goes_right(codes, nodes)
            )
        return nodes

    def reached(self, codes: np.ndarray, levels: int) -> np.ndarray:
        """Traverse from the roots like :meth:`descend`, but return per-tree node indices."""
        if levels > _UPPER_LEVELS:
            return self.descend(codes, levels) - self.roots[:, None]
        if levels and codes.shape[1] >= _MIN_ROWS_FOR_BITSETS:
            return self._by_bit_sets(codes, levels)
        nodes = np.empty((len(self.gain), codes.shape[1]), np.uint8)
        for first_row in range(0, codes.shape[1], _ROWS_PER_COMPARISON):
            row_slice = slice(first_row, first_row + _ROWS_PER_COMPARISON)
            n_trees = 1 + _COMPARISONS_PER_PASS // (
                1 + codes[:, row_slice].shape[1] * 2**levels
            )
            for first_tree in range(0, len(nodes), n_trees):
                tree_slice = slice(first_tree, first_tree + n_trees)
                nodes[tree_slice, row_slice] = self._below_roots(
                    codes[:, row_slice], levels, tree_slice
                )
        return nodes

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return each tree's predictions as a ``[tree, row]`` array."""
        outputs = np.empty((len(self.gain), codes.shape[1]))
        for values, nodes, output in zip(
            self.value, self.reached(codes, self.depth), outputs
        ):
            values.take(nodes, out=output, mode="clip")
        return outputs

    def _by_bit_sets(self, codes: np.ndarray, levels: int) -> np.ndarray:
        """Compute :meth:`reached` for large inputs, tracking each node's rows in a bitset."""
        right_bitsets, split_ids = self._sent_right(codes, 2**levels - 1)
        membership = np.full((len(split_ids), 1, right_bitsets.shape[1]), 255, np.uint8)
        branch_bits = []
        end_nodes = np.zeros((len(split_ids), 1), np.intp)
        for level in range(levels):
            right = right_bitsets[split_ids[:, 2**level - 1 : 2 ** (level + 1) - 1]]
            right &= membership
            branch_bits.append(np.bitwise_or.reduce(right, axis=1))
            if level + 1 < levels:
                membership = np.stack([membership ^ right, right], 2).reshape(
                    len(split_ids), 2 << level, -1
                )
            end_nodes = end_nodes.repeat(2, axis=1)
            is_split = np.take_along_axis(self.gain, end_nodes, axis=1) > 0
            end_nodes += is_split * (end_nodes + 1 + np.arange(2 << level) % 2)

        nodes = np.zeros((len(split_ids), codes.shape[1]), np.uint8)
        for tree, path in enumerate(nodes):
            for level_bits in branch_bits:
                path += path
                path += np.unpackbits(level_bits[tree], count=len(path))
            path += 2**levels - 1
            # Rows that reached a leaf early were routed further left, so map them back to it.
            for end_node, first_index in zip(
                *np.unique(end_nodes[tree], return_index=True)
            ):
                if offset := 2**levels - 1 + int(first_index) - int(end_node):
                    path -= (path == int(end_node) + offset).view(np.uint8) * np.uint8(
                        offset
                    )
        return nodes

    def _sent_right(
        self, codes: np.ndarray, n_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitset of right-routed rows per distinct split, and each upper node's split ID."""
        cuts = (
            self.feature[:, :n_nodes].astype(np.intp) * (MAX_BINS + 1)
            + self.cut[:, :n_nodes]
        )
        rules = np.where(
            self.gain[:, :n_nodes] > 0, 2 * cuts + self.missing_right[:, :n_nodes], -1
        )
        unique_rules, split_ids = np.unique(rules, return_inverse=True)
        bitsets = np.zeros((len(unique_rules), -(-codes.shape[1] // 8)), np.uint8)
        missing_bitsets = {}
        for bitset, rule in zip(bitsets, unique_rules.tolist()):
            if rule >= 0:
                feature, cut = divmod(rule // 2, MAX_BINS + 1)
                bitset[:] = np.packbits(codes[feature] > cut)
                if rule % 2:
                    if feature not in missing_bitsets:
                        missing_bitsets[feature] = np.packbits(
                            codes[feature] == MISSING_BIN
                        )
                    bitset |= missing_bitsets[feature]
        return bitsets, split_ids.reshape(rules.shape)

    def _below_roots(
        self, codes: np.ndarray, levels: int, tree_slice: slice
    ) -> np.ndarray:
        """Return the node that each row reaches in each tree, evaluating the splits bottom-up.

        With few nodes, a vectorized byte comparison at every node is much faster than looking up
        the split for each row.
        """
        reached = np.arange(2**levels - 1, 2 ** (levels + 1) - 1, dtype=np.uint8)[
            None, :, None
        ]
        for level in reversed(range(levels)):
            level_nodes = tree_slice, slice(2**level - 1, 2 ** (level + 1) - 1)
            # Subtracting 1 from a uint8 wraps MISSING_BIN around to the largest code.
            shift = self.missing_right[level_nodes].astype(np.uint8)
            code = codes[self.feature[level_nodes]]
            code -= shift[..., None]
            left, right = reached[:, ::2], reached[:, 1::2]
            reached = (code > (self.cut[level_nodes] - shift)[..., None]).view(np.uint8)
            reached *= right - left
            reached += left
            tree, leaf = np.nonzero(self.gain[level_nodes] <= 0)
            reached[tree, leaf] = (2**level - 1 + leaf[:, None]).astype(np.uint8)
        return reached[:, 0]


@dataclass
class Booster:
    """A fitted model that predicts a base value plus the sum of its trees' outputs."""

    edges: np.ndarray
    base: float
    trees: Trees

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict from a ``[row, feature]`` matrix."""
        return self.predict_encoded(encode(values, self.edges))

    def predict_encoded(self, codes: np.ndarray) -> np.ndarray:
        """Predict from already binned rows, in batches that fit in the CPU cache."""
        batches = np.array_split(codes, 1 + codes.shape[1] // _ROWS_PER_PASS, axis=1)
        outputs = [
            self.trees.predict(np.ascontiguousarray(batch)).sum(axis=0)
            for batch in batches
        ]
        return self.base + np.concatenate(outputs)

    def gain_by_feature(self) -> np.ndarray:
        """Return the total split gain of each feature."""
        return np.bincount(
            self.trees.feature.ravel(), self.trees.gain.ravel(), len(self.edges)
        )

    def to_bytes(self) -> bytes:
        return serialize_arrays(
            {"edges": self.edges, "base": self.base, **vars(self.trees)}
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Booster:
        arrays = deserialize_arrays(data)
        return cls(arrays.pop("edges"), float(arrays.pop("base")), Trees(**arrays))


def predict_all(boosters: Sequence[Booster | None], values: np.ndarray) -> np.ndarray:
    """Return ``[row, model]`` predictions, with NaN for missing models.

    The input is binned only once per distinct set of bin edges.
    """
    predictions = np.full((len(values), len(boosters)), np.nan)
    codes_by_edges = {}
    for column, booster in zip(predictions.T, boosters):
        if booster:
            if (edges := booster.edges.tobytes()) not in codes_by_edges:
                codes_by_edges[edges] = encode(values, booster.edges)
            column[:] = booster.predict_encoded(codes_by_edges[edges])
    return predictions
