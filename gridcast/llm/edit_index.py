"""Approximate string matching with a pigeonhole filter and exact edit-distance verification.

Each pattern is split into pieces (Wu and Manber, 1992). An edit changes at most one piece, so a
match with ``k`` edits contains all but ``k`` pieces verbatim, wherever the edits fall. Each intact
piece implies a start offset for the match, and these offsets differ by at most ``k`` bytes. Only
those candidate positions need to be verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from gridcast.llm.batches import lengths_to_offsets, ranges, find_run_starts

# Each piece must fit in one 64-bit integer.
_MAX_PIECE_WIDTH = 8
# Number of pieces per pattern beyond its edit limit. Affects only performance, not results.
_SURVIVORS = 6
_SECTION_BYTES = 512
_BYTES_AT_ONCE = 1 << 14
_HITS_AT_ONCE = 1 << 16
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
# One multiplier per piece width, shifted so that bytes after the piece overflow out of the product.
_HASH_MULTIPLIERS = np.array(
    [
        (_GOLDEN_RATIO_64 << 64 - 8 * width) % (1 << 64)
        for width in range(_MAX_PIECE_WIDTH + 1)
    ],
    np.uint64,
)


class PieceIndex:
    """A hash index of pattern pieces. Each pattern's edit limit must be less than its length."""

    def __init__(self, patterns: Sequence[bytes], max_edits: Sequence[int]) -> None:
        lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._edits = np.array(max_edits, np.int64)
        self._longest = lengths + self._edits
        self._reach = int(self._longest.max(initial=0))
        piece_counts = np.minimum(self._edits + _SURVIVORS, lengths)
        self._needed = piece_counts - self._edits

        words = _words(np.frombuffer(b"".join(patterns), np.uint8))
        starts, widths = _select_rare_pieces(words, lengths, piece_counts).T
        slot_bits = min(len(starts).bit_length() + 7, 24)
        self._factors = _HASH_MULTIPLIERS[np.unique(widths), None]
        self._shift = np.uint64(64 - slot_bits)
        slots = self._slots(words[starts], _HASH_MULTIPLIERS[widths])
        order = np.argsort(slots)
        self._strings = np.repeat(np.arange(len(patterns)), piece_counts)[order]
        self._places = starts[order] - lengths_to_offsets(lengths)[self._strings]
        slot_sizes = np.zeros((1 << slot_bits) + 1, np.int32)
        np.add.at(slot_sizes, slots + 1, 1)
        self._taken = slot_sizes[1:] > 0
        self._firsts = np.cumsum(slot_sizes, dtype=np.int32)

    def stretches(self, text: np.ndarray) -> Iterator[list[int]]:
        """Yield candidate ranges as (pattern index, start, stop).

        Every match is fully contained in one of its pattern's ranges.
        """
        positions, slots = self._hits(_words(text))
        slot_starts = self._firsts[slots]
        counts = self._firsts[slots + 1] - slot_starts
        batch_starts = find_run_starts(lengths_to_offsets(counts)[:-1] // _HITS_AT_ONCE)
        # Batches overlap by the maximum match length, so that one batch holds all pieces of a match.
        # Batches much shorter than the overlap would mostly duplicate work, so merge them.
        batch_starts = batch_starts[
            find_run_starts(positions[batch_starts] // self._reach)
        ].tolist()
        for low, high in zip(batch_starts, [*batch_starts[1:], len(counts)]):
            batch = slice(
                low, np.searchsorted(positions, positions[high - 1] + self._reach)
            )
            piece_ids = ranges(slot_starts[batch], counts[batch])
            match_starts = (
                np.repeat(positions[batch], counts[batch]) - self._places[piece_ids]
            )
            yield from self._agreed(
                self._strings[piece_ids], match_starts, len(text)
            ).tolist()

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return the sorted positions where a piece may occur, and their hash table slots."""
        hit_batches = [np.empty((2, 0), np.int64)]
        for offset in range(0, len(words), _BYTES_AT_ONCE):
            slots = self._slots(
                words[offset : offset + _BYTES_AT_ONCE].copy(), self._factors
            )
            hit_indices = np.flatnonzero(self._taken.take(slots))
            packed_hits = np.sort(
                hit_indices % slots.shape[1] << 32 | slots.take(hit_indices)
            )
            hit_batches.append(((packed_hits >> 32) + offset, packed_hits & 0xFFFFFFFF))
        return np.concatenate(hit_batches, axis=1)

    def _agreed(
        self, pattern_ids: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return merged ranges where enough pieces of a pattern imply nearly the same start."""
        offset_bits = (size + 4 * self._reach).bit_length()
        keys = np.sort(pattern_ids << offset_bits | starts + self._reach)
        pattern_ids = keys >> offset_bits
        last_indices = np.arange(len(keys)) + self._needed[pattern_ids] - 1
        spreads = keys.take(last_indices, mode="clip") - keys
        is_candidate = (last_indices < len(keys)) & (
            spreads <= self._edits[pattern_ids]
        )
        keys = keys[is_candidate]
        pattern_ids = pattern_ids[is_candidate]
        lows = keys - self._edits[pattern_ids]
        highs = keys + self._longest[pattern_ids]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = lows[1:] > highs[:-1]
        pattern_ids = pattern_ids[is_boundary[1:], None]
        bounds = np.column_stack([lows[is_boundary[:-1]], highs[is_boundary[1:]]])
        return np.hstack(
            [
                pattern_ids,
                np.clip(bounds - (pattern_ids << offset_bits) - self._reach, 0, size),
            ]
        )

    def _slots(self, words: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        hashes = words * multipliers
        hashes >>= self._shift
        return hashes.view(np.int64)


def infix_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between a pattern and any substring of a text."""
    return 0 if pattern in text else min(_infix_distances_by_end(pattern, text))


def infix_start(pattern: bytes, text: bytes) -> int:
    """Return the start offset of the first substring with minimum edit distance to a pattern."""
    if pattern in text:
        return text.index(pattern)
    return int(np.argmin(_infix_distances_by_end(pattern[::-1], text[::-1])[::-1]))


def _infix_distances_by_end(pattern: bytes, text: bytes) -> list[int]:
    """Return the minimum edit distance to a substring ending at each offset (Myers, 1999)."""
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for byte in text:
        diag_zero = (
            (((match_masks[byte] & vert_pos) + vert_pos) ^ vert_pos)
            | match_masks[byte]
            | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        )
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return distances


def _select_rare_pieces(
    words: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Select ``counts[i]`` pieces of pattern ``i`` that rarely match by chance, as (start, width)."""
    costs = _estimate_piece_frequencies(words)
    pieces = []
    for start, length, count in zip(
        lengths_to_offsets(lengths).tolist(), lengths, counts
    ):
        for low in range(0, length, _SECTION_BYTES):
            high = min(low + _SECTION_BYTES, length)
            section_count = count * high // length - count * low // length
            section_pieces = _min_cost_pieces(
                costs[:, start + low : start + high], section_count
            )
            pieces += [
                (start + low + offset, width) for offset, width in section_pieces
            ]
    return np.array(pieces, np.int64).reshape(-1, 2)


def _estimate_piece_frequencies(words: np.ndarray) -> np.ndarray:
    """Estimate piece frequencies, indexed by (width - 1, start) and smoothed by shorter n-grams."""
    costs = np.full((_MAX_PIECE_WIDTH + 1, len(words) + 1), len(words), np.float32)
    for width in range(1, _MAX_PIECE_WIDTH + 1):
        ngram_ids = np.unique(words * _HASH_MULTIPLIERS[width], return_inverse=True)[1]
        backoff_costs = np.minimum(costs[width - 1, :-1], costs[width - 1, 1:])
        costs[width, :-1] = np.bincount(ngram_ids)[ngram_ids] - 1 + backoff_costs / 6
    return costs[1:, :-1]


def _min_cost_pieces(costs: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """Yield the (start, width) of ``count`` non-overlapping pieces with minimum total cost."""
    size = costs.shape[1]
    ends = np.arange(size) + np.arange(1, _MAX_PIECE_WIDTH + 1)[:, None]
    suffix_costs = np.append(np.zeros(size + 1), np.full(_MAX_PIECE_WIDTH, np.inf))
    cost_tables = []
    for _ in range(count):
        cost_tables.append(costs + suffix_costs[ends])
        suffix_costs[:size], suffix_costs[size] = (
            np.minimum.accumulate(cost_tables[-1].min(axis=0)[::-1])[::-1],
            np.inf,
        )
    end = 0
    for table in reversed(cost_tables):
        gap, width_idx = divmod(int(table[:, end:].T.argmin()), _MAX_PIECE_WIDTH)
        yield end + gap, width_idx + 1
        end += gap + width_idx + 1


def _words(text: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian 64-bit word."""
    return np.ndarray(
        len(text), "<u8", np.pad(text, (0, _MAX_PIECE_WIDTH)), strides=(1,)
    )
