"""Detect benchmark items in documents, including reformatted or slightly edited copies."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import map_texts, broadcast_with_worker_cache, to_byte_buffer
from gridcast.llm.corpus import unique_column_name
from gridcast.llm.edit_index import PieceIndex, infix_distance, infix_start
from gridcast.sources.storage import materialize

_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "word": pa.int32()})
)
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
# Scripts written without spaces have UTF-8 lead bytes at or above this value.
_UNSPACED_SCRIPT_MIN_BYTE = 0xE0


@dataclass(frozen=True)
class LeakSettings:
    """Settings for fuzzy matching of benchmark items.

    A match has at most ``max_edit_rate`` edits per byte of its item, and no such match is missed.
    Items shorter than ``min_item_bytes`` are ignored, as they are not evidence of a leak.
    A benchmark larger than ``block_bytes`` is processed in blocks of about that size.
    """

    max_edit_rate: float = 0.15
    min_item_bytes: int = 24
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_rate < 1:
            raise ValueError(
                f"max_edit_rate must be from 0 to under 1, not {self.max_edit_rate}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add or replace ``leaks``: each matched ``item_id`` with its ``edits`` and ``word`` position.

    Texts are lowercased, and each run of ASCII punctuation and whitespace is collapsed to one
    space. A match may start and end anywhere, and is verified by its exact edit distance. If an
    item occurs more than once, the closest match is reported, with ties going to the earliest.
    Null and empty documents or items never match, and an empty benchmark yields no leaks.
    All rows are returned, and the documents are not shuffled.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = materialize(items, "benchmark")
    num_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // settings.block_bytes + 1
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        leaks = _build_leaks_column(docs.sparkSession, block.sort_by("text"), settings)
        if block_id:
            docs = materialize(docs, "leaks")
            leaks = F.array_sort(F.concat("leaks", leaks))
        docs = docs.withColumn("leaks", leaks)
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving the input schema."""
    original_col = unique_column_name(docs, "own")
    with_leaks = find_leaks(
        docs.select("text", F.struct("*").alias(original_col)), benchmark, settings
    )
    return with_leaks.filter(F.size("leaks") == 0).select(f"{original_col}.*")


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts as one byte buffer, with the offsets of the text boundaries."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_space = data == _SPACE
    is_redundant = np.zeros(len(data) + 1, bool)
    is_redundant[1:-1] = is_space[1:] & is_space[:-1]
    is_redundant[offsets] = False
    return data[~is_redundant[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


class LeakSearcher:
    """Searches texts for approximate matches of one block of benchmark items."""

    def __init__(
        self, item_ids: list, items: list[bytes], max_edit_rate: float
    ) -> None:
        self._item_ids, self._items = item_ids, items
        self._allowed = [int(max_edit_rate * len(item)) for item in items]
        self._index = PieceIndex(items, self._allowed)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        data, offsets = normalise(texts)
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for text_idx, item_idx, low, high in self._candidates(data, offsets):
            candidate = data[low:high].tobytes()
            edits = infix_distance(self._items[item_idx], candidate)
            if edits <= self._allowed[item_idx]:
                match = (edits, low + infix_start(self._items[item_idx], candidate))
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        word_starts = _find_word_starts(data, offsets)
        leaks = defaultdict(list)
        for (text_idx, item_idx), (edits, start) in best_matches.items():
            first_word, match_word = np.searchsorted(
                word_starts, [offsets[text_idx], start]
            )
            leaks[text_idx].append(
                (self._item_ids[item_idx], edits, match_word - first_word)
            )
        return pa.array(
            [leaks[text_idx] for text_idx in range(len(texts))], _LEAKS_TYPE
        )

    def _candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield candidate ranges as (text index, item index, start, stop), split at text ends."""
        for item_idx, start, stop in self._index.stretches(data):
            first_text, last_text = (
                np.searchsorted(offsets, [start, stop - 1], "right") - 1
            )
            for text_idx in range(first_text, last_text + 1):
                low = max(start, offsets[text_idx])
                high = min(stop, offsets[text_idx + 1])
                if high - low >= len(self._items[item_idx]) - self._allowed[item_idx]:
                    yield text_idx, item_idx, low, high


def _build_leaks_column(
    spark: SparkSession, block: pa.Table, settings: LeakSettings
) -> Column:
    data, offsets = normalise(block["text"].combine_chunks())
    texts = [
        data[start:end].tobytes().strip() for start, end in zip(offsets, offsets[1:])
    ]
    valid_indices = [
        i
        for i, text in enumerate(texts)
        if len(text) >= max(settings.min_item_bytes, 1)
    ]
    items = [texts[i] for i in valid_indices]
    item_ids = [block["item_id"][i].as_py() for i in valid_indices]
    get_searcher = broadcast_with_worker_cache(
        spark, LeakSearcher, item_ids, items, settings.max_edit_rate
    )
    leaks = map_texts(
        lambda texts: get_searcher().search(texts),
        "array<struct<item_id long, edits int, word int>>",
    )
    return F.sort_array(leaks)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word start offsets. In scripts without spaces, each character counts as a word."""
    in_word = np.pad(data != _SPACE, 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[:-1] |= data >= _UNSPACED_SCRIPT_MIN_BYTE
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:])
