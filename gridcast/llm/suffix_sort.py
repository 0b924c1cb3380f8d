"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from gridcast.llm.batches import lengths_to_offsets, ranges, find_run_starts

# The bucket ordinal, bucket pointer and suffix index are packed into one 64-bit sort key.
_INDEX_BITS = 23
_INDEX_MASK = (1 << _INDEX_BITS) - 1
_QGRAM_BYTES = 5
_SUFFIX_BATCH_SIZE = 1 << 14


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a zero-padded text, ordered by the first ``depth`` bytes.

    Suffixes are initially bucketed by their first q-gram, and each has a pointer to its bucket. A
    bucket with an ``n``-byte common prefix is refined by sorting on the pointers at offset ``n``.
    Pointers are updated immediately, so each refinement benefits from all earlier ones: a new
    bucket's common prefix length is its parent's plus that of the bucket its members point to.
    """
    size, padding = len(text), depth + _QGRAM_BYTES
    if size + padding > _INDEX_MASK:
        raise ValueError(f"Cannot sort {size} suffixes at once")
    padded, keys = np.pad(text, (0, _QGRAM_BYTES)), np.arange(size)
    for offset in range(_QGRAM_BYTES):
        byte = padded[offset : offset + size].astype(np.int64)
        keys |= byte << (_INDEX_BITS + 8 * (_QGRAM_BYTES - 1 - offset))
    keys.sort()

    suffixes = np.empty(size, np.int32)
    # Positions past the end get pointers lower than any bucket's, so shorter suffixes sort first.
    pointers = np.arange(size + padding, 0, -1, dtype=np.int32) - 1
    bucket_depths = np.zeros(size + padding, np.int32)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Store sorted keys as buckets; return the start and size of those left to refine."""
        run_starts = find_run_starts(keys >> _INDEX_BITS)
        starts = slots[run_starts]
        sizes = np.diff(run_starts, append=len(keys))
        prefix_lengths = prefix_lengths[run_starts]
        members = keys & _INDEX_MASK
        suffixes[slots] = members
        pointers[members] = np.repeat(starts + padding, sizes)
        bucket_depths[starts + padding] = np.minimum(prefix_lengths, depth)
        unsorted = np.flatnonzero((sizes > 1) & (prefix_lengths < depth))
        return np.stack([starts[unsorted], sizes[unsorted]])

    def refine_buckets(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        slots = ranges(starts, sizes)
        offsets = np.repeat(bucket_depths[starts + padding], sizes)
        members = suffixes[slots]
        keys = (
            np.repeat(np.arange(len(sizes)) << _INDEX_BITS, sizes)
            | pointers[members + offsets]
        )
        keys = keys << _INDEX_BITS | members
        keys.sort()
        return split_buckets(
            slots, keys, offsets + bucket_depths[keys >> _INDEX_BITS & _INDEX_MASK]
        )

    buckets = split_buckets(
        np.arange(size, dtype=np.int32), keys, np.broadcast_to(_QGRAM_BYTES, size)
    )
    while buckets.size:
        boundaries = find_run_starts(
            lengths_to_offsets(buckets[1])[:-1] // _SUFFIX_BATCH_SIZE
        )[1:]
        buckets = np.hstack(
            [refine_buckets(*batch) for batch in np.split(buckets, boundaries, axis=1)]
        )
    return suffixes
