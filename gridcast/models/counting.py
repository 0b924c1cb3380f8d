"""Aggregation of row weights by feature bin within a single task."""

from __future__ import annotations

import numpy as np

# Minimum rows per joint histogram cell for aggregating two features in one pass to be faster.
_ROWS_PER_PAIR_CELL = 0.4
_MIN_SHARE_FOR_PAIRING = 0.7
_SMALL_KEY_COUNT = 24


class BinnedColumns:
    """A ``[feature, row]`` matrix of bin codes in the range ``[0, cells)``."""

    def __init__(self, codes: np.ndarray, cells: int) -> None:
        self.codes, self.cells = codes, cells
        self._pairs: np.ndarray | None = None

    def part(
        self, rows: np.ndarray, features: np.ndarray | slice = slice(None)
    ) -> BinnedColumns:
        return BinnedColumns(self.codes[features].take(rows, axis=1), self.cells)

    def sums(self, slots: np.ndarray, weights: np.ndarray, n_slots: int) -> np.ndarray:
        """Sum ``[..., row]`` weights by ``[feature, slot, bin]``, ignoring slot ``n_slots``."""
        n_bins, ones = self.cells, np.ones(self.cells)
        if not (weights.size and n_slots):
            return np.zeros((len(self.codes), n_slots, n_bins))
        use_pairs = weights.size >= n_slots * self._rows_worth_pairing
        columns, stride = (
            (self._paired(), n_bins**2) if use_pairs else (self.codes, n_bins)
        )
        n_cells = (n_slots + 1) * stride
        weights = weights.ravel()
        offsets = slots.astype(np.min_scalar_type(n_cells)) * stride
        histograms = np.empty((len(columns), 1 + use_pairs, n_slots + 1, n_bins))
        for column, sums in zip(columns, histograms):
            joint = np.bincount((offsets + column).ravel(), weights, n_cells)
            if use_pairs:
                np.matmul(joint.reshape(-1, n_bins), ones, out=sums[0].ravel())
                np.matmul(ones, joint.reshape(-1, n_bins, n_bins), out=sums[1])
            else:
                sums[0] = joint.reshape(-1, n_bins)
        return histograms.reshape(-1, n_slots + 1, n_bins)[: len(self.codes), :-1]

    def sums_by_key(
        self, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group by small integer keys, returning the distinct keys and their :meth:`sums`.

        When many rare keys cover few rows in total, they are aggregated separately so that the
        common keys can still use feature pairing.
        """
        keys = keys.astype(np.intp)
        counts = np.bincount(keys)
        distinct = np.flatnonzero(counts)
        is_common = counts[distinct] >= self._rows_worth_pairing
        common = distinct[is_common]
        rare = distinct[~is_common]
        can_pair_all = (
            len(keys) >= len(distinct) * self._rows_worth_pairing
            and len(rare) <= _SMALL_KEY_COUNT
        )
        if can_pair_all or counts[common].sum() < _MIN_SHARE_FOR_PAIRING * len(keys):
            return distinct, self.sums(
                build_slot_lookup(distinct, len(counts)).take(keys),
                weights,
                len(distinct),
            )
        slots = build_slot_lookup(common, len(counts)).take(keys)
        rare_rows = np.flatnonzero(slots == len(common))
        rare_slots = build_slot_lookup(rare, len(counts)).take(keys.take(rare_rows))
        sums = (
            self.sums(slots, weights, len(common)),
            self.part(rare_rows).sums(rare_slots, weights.take(rare_rows), len(rare)),
        )
        return np.concatenate([common, rare]), np.concatenate(sums, axis=1)

    @property
    def _rows_worth_pairing(self) -> float:
        return _ROWS_PER_PAIR_CELL * self.cells**2

    def _paired(self) -> np.ndarray:
        if self._pairs is None:
            second = self.codes.take(
                np.arange(1, len(self.codes) + 1, 2), axis=0, mode="clip"
            )
            self._pairs = self.codes[::2] * np.uint16(self.cells) + second
        return self._pairs


def build_slot_lookup(keys: np.ndarray, size: int) -> np.ndarray:
    """Map each integer below ``size`` to its index in ``keys``, or to ``len(keys)`` if absent."""
    slots = np.full(size, len(keys), np.min_scalar_type(len(keys)))
    slots[keys] = np.arange(len(keys))
    return slots
