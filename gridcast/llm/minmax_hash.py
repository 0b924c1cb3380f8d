"""Word shingling, min-max hash signatures (Ji et al., 2013) and exact set intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridcast.llm.batches import lengths_to_offsets, find_run_starts

# The multiplier of the SplitMix64 generator's output function.
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields an empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = pc.dictionary_encode(
        tokens.flatten().filter(is_word).cast(pa.large_binary())
    )
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad the end of each text so that shingles never cross document boundaries.
    ends = np.repeat(lengths_to_offsets(counts)[1:], width - 1)
    padded = np.insert(word_hashes[words.indices.to_numpy()], ends, 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        _mix_hashes(hashes)
        hashes += padded[step : step + len(hashes)]
    starts = lengths_to_offsets(counts + width - 1)[:-1].tolist()
    sizes = np.maximum(counts - width + 1, counts > 0).tolist()
    sorted_shingles = (
        np.sort(hashes[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def compute_signatures(sets: list[np.ndarray], num_perm: int, seed: int) -> np.ndarray:
    """Return each set's minimum and maximum hash per permutation, giving two estimates for each."""
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, (num_perm, 1), np.uint32) | 1
    )
    min_hashes = np.full((len(sets), num_perm), np.iinfo(np.uint32).max, np.uint32)
    max_hashes = np.zeros_like(min_hashes)
    for shingles, mins, maxes in zip(sets, min_hashes, max_hashes):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(mins, permuted.min(axis=1), out=mins)
            np.maximum(maxes, permuted.max(axis=1), out=maxes)
    return np.stack([min_hashes, max_hashes], axis=2).reshape(len(sets), 2 * num_perm)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per signature and band, seeded by band to keep bands distinct."""
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        _mix_hashes(keys)
        keys += values
    return keys.view(np.int64)


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute all pairwise intersection sizes using matrix products over the shared shingles."""
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        batch_freqs = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(sets), len(batch_freqs)), np.float32)
        rows = set_ids[offsets[start] : offsets[start + len(batch_freqs)]]
        incidence[rows, np.repeat(np.arange(len(batch_freqs)), batch_freqs)] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections.astype(np.int64)


def _mix_hashes(values: np.ndarray) -> None:
    values *= _MIX_MULTIPLIER
    values ^= values >> 29
