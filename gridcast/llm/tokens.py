"""Encode text with the ``tokenizers`` library, caching token ids per word to avoid repeat calls."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridcast.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    ranges,
    to_byte_buffer,
)

EncodedTexts = tuple[np.ndarray, np.ndarray]

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_CALL = 256
_WORDS_PER_LOOKUP = 1 << 14
_SLOT_BITS = 21
_IDS_PER_SLOT = 4
_KEY_BYTES = 16
# Odd multipliers from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

_LATIN_LETTERS = "".join(
    char for char in map(chr, range(0x180)) if char.lower().isalpha()
)
_PROBE_TEXT = "It's one,  two.\n\nThree  Élan ,vier... 56 7.8 (nine) 十 . camelCase "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int, slot_bits: int = _SLOT_BITS
) -> Callable[[pa.Array], EncodedTexts]:
    """Return :meth:`WordEncoder.encode` for tasks, broadcast so executors don't need the file."""
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    get_encoder = broadcast_with_worker_cache(
        spark, WordEncoder, tokenizer_json, eos_id, slot_bits
    )
    return lambda texts: get_encoder().encode(texts)


class WordEncoder:
    """Tokenizer wrapper that caches ``2**slot_bits`` words and matches whole-text encoding.

    Texts are split only where byte-level and word-level BPE would split them anyway. If splitting
    changes the token ids of a probe text, the encoder falls back to tokenising whole texts.
    """

    def __init__(
        self, tokenizer_json: str, eos_id: int, slot_bits: int = _SLOT_BITS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self._spelling = {ord(letter): self._spell(letter) for letter in _LATIN_LETTERS}
        self._spelling[ord(" ")] = self._spell(" a").removesuffix("a")
        self._cache = _WordCache(slot_bits)
        self._by_word = True
        self._by_word = np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1], self._ask([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Return concatenated token ids, with the EOS id after each text, and the text offsets."""
        if self._by_word:
            data, text_offsets = to_byte_buffer(texts)
            word_offsets = _word_offsets(data, text_offsets)
            ids, counts = self._cache.ids_of(data, word_offsets, self._tokenize)
            offsets = lengths_to_offsets(counts)[
                np.searchsorted(word_offsets, text_offsets)
            ]
        else:
            ids, counts = self._ask(texts.to_pylist())
            offsets = lengths_to_offsets(counts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(self, words: pa.Array) -> EncodedTexts:
        """Return the words' concatenated token ids and the token count of each word."""
        is_latin = pc.match_substring_regex(words, f"^ ?[{_LATIN_LETTERS}]+$")
        is_latin, texts = (
            array.to_numpy(zero_copy_only=False) for array in (is_latin, words)
        )
        counts = np.empty(len(words), np.int64)
        latin_ids, counts[is_latin] = self._ask_model(texts[is_latin].tolist())
        other_ids, counts[~is_latin] = self._ask(texts[~is_latin].tolist())
        ids = np.empty(counts.sum(), np.uint32)
        is_latin_token = np.repeat(is_latin, counts)
        ids[is_latin_token], ids[~is_latin_token] = latin_ids, other_ids
        return ids, counts

    def _ask(self, texts: list[str]) -> EncodedTexts:
        ids, counts = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            text_indices = np.array(encoding.word_ids, np.int64)
            counts[start : start + len(batch)] = np.bincount(
                text_indices, minlength=len(batch)
            )
        return np.array(ids, np.uint32), counts

    def _ask_model(self, words: list[str]) -> EncodedTexts:
        """Call the model directly on alphabetic words, which can be preprocessed per character."""
        ids = []
        counts = []
        tokenize = self._tokenizer.model.tokenize
        for start in range(0, len(words), _WORDS_PER_CALL):
            preprocessed = "\n".join(words[start : start + _WORDS_PER_CALL]).translate(
                self._spelling
            )
            tokens = list(map(tokenize, preprocessed.split("\n")))
            counts += map(len, tokens)
            ids += map(attrgetter("id"), chain.from_iterable(tokens))
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def _spell(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        pieces = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        return "".join(piece for piece, _ in pieces)


class _WordCache:
    """A direct-mapped cache from a short word to the offset and count of its ids in a pool."""

    def __init__(self, slot_bits: int) -> None:
        # Keys are words padded with 0xFF, which never occurs in UTF-8. Long words are not cached.
        self._fillers = np.triu(
            np.full((_KEY_BYTES + 2, _KEY_BYTES), 0xFF, np.uint8)
        ).view("u8")
        self._fillers[-1] = ~np.uint64(0)
        self._slot_bits = slot_bits
        self._most_ids = _IDS_PER_SLOT << slot_bits
        self._table = np.zeros((1 << slot_bits, 3), np.uint64)
        self._pool = np.empty(self._most_ids, np.uint32)
        self._used = 0

    def ids_of(
        self,
        data: np.ndarray,
        word_offsets: np.ndarray,
        tokenize: Callable[[pa.Array], EncodedTexts],
    ) -> EncodedTexts:
        """Return concatenated token ids and per-word token counts, tokenising only cache misses."""
        if self._used > self._most_ids:
            self._table[:], self._used = 0, 0
        prefixes = np.ndarray(
            len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=(1,)
        )
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        pool_refs = np.empty(len(starts), np.int64)
        is_miss = np.empty(len(starts), bool)
        batches = [
            slice(start, start + _WORDS_PER_LOOKUP)
            for start in range(0, len(word_offsets), _WORDS_PER_LOOKUP)
        ]
        for batch in batches:
            keys, slots = self._keys(prefixes[starts[batch]], lengths[batch])
            key_low, key_high, pool_refs[batch] = self._table.take(slots, axis=0).T
            is_miss[batch] = (key_low != keys[:, 0]) | (key_high != keys[:, 1])

        misses = np.flatnonzero(is_miss)
        words = pc.dictionary_encode(from_byte_buffer(data, word_offsets).take(misses))
        pool_refs[misses] = self._store(*tokenize(words.dictionary))[
            words.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        keys, slots = self._keys(prefixes[starts[cacheable]], lengths[cacheable])
        self._table[slots] = np.column_stack(
            [keys, pool_refs[cacheable].view(np.uint64)]
        )
        counts = pool_refs.astype(np.int32)
        ids = [
            self._pool.take(ranges(pool_refs[batch] >> 32, counts[batch]))
            for batch in batches
        ]
        return np.concatenate(ids), counts

    def _keys(
        self, prefixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = prefixes.view(np.uint64).reshape(-1, 2) | self._fillers.take(
            lengths, 0, mode="clip"
        )
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0]
        hashes = (hashes ^ hashes >> 32 ^ keys[:, 1]) * _HASH_MULTIPLIERS[1]
        return keys, (hashes >> (64 - self._slot_bits)).view(np.int64)

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool, (0, len(ids)))
        self._pool[start : self._used] = ids
        return (start + lengths_to_offsets(counts)[:-1]) << 32 | counts


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits before a space next to a visible character, between a letter and ``.`` or ``,``, and
    after a single newline between visible characters. Only ASCII and accented Latin-1 letters are
    recognised; other characters never trigger a split.
    """
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    # 0xC3 is the UTF-8 lead byte for À to ÿ, which are all letters except × and ÷.
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_visible = is_letter | (data - np.uint8(ord("!")) <= ord("~") - ord("!"))
    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & is_visible[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
