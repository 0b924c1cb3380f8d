"""Randomly projected and shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_COORDINATE_BITS = 8
_MAX_SHIFT = 0.2


@dataclass(frozen=True)
class ShiftedHilbertCurves:
    """Multiple Hilbert orderings of unit vectors, each with its own projection and grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> ShiftedHilbertCurves:
        """Draw random orthogonal axes for each curve, scaled by the sample's standard deviation."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        directions = np.linalg.qr(
            rng.normal(size=(num_curves, dim, min(num_axes, dim)))
        )[0]
        std = np.maximum((sample @ directions).std(axis=1, keepdims=True), 1e-9)
        shifts = rng.uniform(0, _MAX_SHIFT, std.shape)
        return cls(sample.mean(axis=0), directions / std, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return byte keys that sort in Hilbert order, indexed by curve and vector."""
        # Approximate the normal CDF so that vectors are spread about evenly across grid cells.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * (vectors - self.centre) @ self.projections
        )
        cells = (
            (quantiles + self.shifts) / (1 + _MAX_SHIFT) * (1 << _COORDINATE_BITS)
        ).astype(np.uint8)
        return hilbert_keys(cells.reshape(-1, cells.shape[2])).reshape(cells.shape)


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the big-endian Hilbert index of each row of 8-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    bit_masks = [1 << bit for bit in range(_COORDINATE_BITS - 1, 0, -1)]
    for bit_mask in bit_masks:
        low_mask = np.uint8(bit_mask - 1)
        for axis in axes:
            is_set = (axis & bit_mask) != 0
            swap_bits = (axes[0] ^ axis) & low_mask * ~is_set
            axes[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    parity = [
        np.uint8(bit_mask - 1) * ((axes[-1] & bit_mask) != 0) for bit_mask in bit_masks
    ]
    axes ^= np.bitwise_xor.reduce(parity)
    bits = np.unpackbits(axes.T[:, None], axis=1)
    return np.packbits(bits.reshape(len(cells), _COORDINATE_BITS * len(axes)), axis=1)
