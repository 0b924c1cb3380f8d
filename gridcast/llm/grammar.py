"""Re-Pair grammar compression for sequences of ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridcast.llm.batches import lengths_to_offsets, find_run_starts

# The index stores the uncompressed offset of every Nth symbol in the compressed sequence.
INDEX_STRIDE = 256

_TIER_RATIO = 16
_SLOT_BITS = 18
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A compressed sequence. The lowest symbols map to ``terminals``, and the rest to ``rules``."""

    terminals: np.ndarray
    rules: np.ndarray
    expansions: np.ndarray
    sequence: np.ndarray
    index: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only rules that overlap the range."""
        start_block = int(np.searchsorted(self.index, start, "right")) - 1
        stop_block = int(np.searchsorted(self.index, stop))
        symbols = self.sequence[
            start_block * INDEX_STRIDE : stop_block * INDEX_STRIDE
        ].astype(np.intp)
        offsets = lengths_to_offsets(self.expansions[symbols])[:-1] + (
            int(self.index[start_block]) - start
        )
        leaves = np.empty(stop - start, self.sequence.dtype)
        while len(symbols) and len(leaves):
            if offsets.min() < 0 or offsets.max() >= len(leaves):
                in_range = (offsets < len(leaves)) & (
                    offsets + self.expansions[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # Nonterminals are written at their start offset too, but a descendant overwrites them.
            leaves.put(offsets, symbols, mode="clip")
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols[nonterminal_idx] - len(self.terminals), axis=0
            ).T
            offsets = offsets[nonterminal_idx]
            offsets = np.concatenate([offsets, offsets + self.expansions[left]])
            symbols = np.concatenate([left, right], dtype=np.intp)
        return self.terminals.astype(np.uint32)[leaves]


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent pairs with nonterminals.

    Each pass replaces a whole frequency tier. Stops when no pair occurs ``min_count`` times.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[ids]
    rules = [np.empty((0, 2), np.int64)]
    expansion_lengths = np.ones(len(terminals), np.int64)
    threshold = len(sequence)
    while len(sequence) > min_count:
        num_symbols = len(expansion_lengths)
        pairs = (
            sequence[:-1].astype(np.uint32 if num_symbols <= 1 << 16 else np.uint64)
            * num_symbols
        )
        pairs += sequence[1:]
        tier, threshold = _next_tier(pairs, threshold, min_count)
        if not len(tier):
            break
        sequence, replaced_pairs = _replace_pairs(sequence, pairs, tier, num_symbols)
        rules.append(
            np.stack(np.divmod(replaced_pairs.astype(np.int64), num_symbols), axis=1)
        )
        expansion_lengths = np.append(
            expansion_lengths, expansion_lengths[rules[-1]].sum(axis=1)
        )
    index = lengths_to_offsets(expansion_lengths[sequence])[::INDEX_STRIDE]
    arrays = (terminals, np.concatenate(rules), expansion_lengths, sequence, index)
    return Grammar(
        *(array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays)
    )


def _next_tier(
    pairs: np.ndarray, threshold: int, min_count: int
) -> tuple[np.ndarray, int]:
    """Return the pairs meeting the next lower count threshold, rarest first, and that threshold."""
    sorted_pairs = np.sort(pairs)
    shifted_pairs = sorted_pairs[min_count - 1 :]
    frequent_pairs = shifted_pairs.compress(
        shifted_pairs == sorted_pairs[: len(shifted_pairs)]
    )
    run_starts = find_run_starts(frequent_pairs)
    counts = np.diff(run_starts, append=len(frequent_pairs)) + min_count - 1
    threshold = max(min(threshold, counts.max(initial=0)) // _TIER_RATIO, min_count)
    # Break ties randomly: ranking by id would replace only one pair per pass in ascending runs.
    selected = np.random.default_rng(0).permutation(np.flatnonzero(counts >= threshold))
    return (
        frequent_pairs[
            run_starts[selected[np.argsort(counts[selected], kind="stable")]]
        ],
        threshold,
    )


def _replace_pairs(
    sequence: np.ndarray, pairs: np.ndarray, tier: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace a tier's pairs with new symbols, returning the new sequence and the replaced pairs.

    Where occurrences overlap, the more frequent pair takes precedence. In a run of one repeated
    symbol, every other occurrence is replaced.
    """
    ranks = _lookup_pair_ranks(pairs, tier)
    replace_mask = ranks > 0
    replace_mask[1:] &= ranks[1:] >= ranks[:-1]
    replace_mask[:-1] &= ranks[:-1] >= ranks[1:]
    ties = np.flatnonzero(replace_mask[1:] & replace_mask[:-1]) + 1
    run_starts = find_run_starts(ties - np.arange(len(ties)))
    index_in_run = np.arange(len(ties)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(ties))
    )
    replace_mask[ties[index_in_run % 2 == 0]] = False

    positions = np.flatnonzero(replace_mask)
    replaced_ranks = ranks[positions]
    is_used = np.bincount(replaced_ranks, minlength=len(tier) + 1) > 0
    new_sequence = sequence.compress(np.append(True, ~replace_mask))
    new_sequence[positions - np.arange(len(positions))] = (
        np.cumsum(is_used) + (first_symbol - 1)
    )[replaced_ranks]
    return new_sequence, tier[is_used[1:]]


def _lookup_pair_ranks(pairs: np.ndarray, tier: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in the tier, or 0 if it is absent.

    A pair evicted by a hash collision also gets 0 and is deferred to a later pass.
    """
    key_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(_GOLDEN_RATIO_64 >> (64 - key_bits))
    hash_table = np.zeros(1 << _SLOT_BITS, np.min_scalar_type(len(tier)))
    hash_table[tier * multiplier >> (key_bits - _SLOT_BITS)] = np.arange(
        1, len(tier) + 1
    )
    ranks = hash_table.take(pairs * multiplier >> (key_bits - _SLOT_BITS))
    return ranks * (np.append(tier[:1], tier).take(ranks) == pairs)
