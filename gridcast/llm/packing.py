"""Pack tokenised documents into as few training sequences as possible, splitting only long ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import iter_chunk_slices, ranges, release_memory
from gridcast.llm.corpus import doc_id, unique_column_name, whole_text
from gridcast.llm.packing_plan import SequenceLayout, plan_layouts
from gridcast.llm.positions import with_global_row_number
from gridcast.llm.tokens import broadcast_encoder
from gridcast.sources.storage import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = ("length", "first", "last", "each", "sequence", "offset")
# Keep these small: packing usually runs last, when earlier stages have filled executor memory.
_WORD_SLOT_BITS = 19
_CHUNK_BYTES = 256 << 10


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields only the EOS token. Duplicate
    rows and rows with a null id are processed normally; other columns are ignored.
    """
    encode = broadcast_encoder(
        docs.sparkSession, tokenizer_path, eos_id, _WORD_SLOT_BITS
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                yield _build_pieces_batch(
                    batch["doc_id"][chunk], *encode(batch["text"][chunk]), capacity
                )
            release_memory()

    return docs.select(doc_id(), whole_text().alias("text")).mapInArrow(
        tokenize, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    num_groups: int = 512,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its contiguous ``offset`` in that sequence.

    Lengths above ``small_fraction`` of the capacity are rounded up within ``num_groups`` groups of
    equal count. The optimised configurations of those sizes are filled with actual pieces, then the
    small pieces are added by best fit. Planning needs only the length histogram, at most
    ``capacity`` rows. Pieces are joined to slots by rank, with ties broken by ``doc_id`` and
    ``piece``. Empty input returns no rows; a ``length`` outside 1 to ``capacity`` raises an error.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = _slots(
        plan_layouts(histogram, capacity, num_groups, small_fraction), histogram
    )

    rank_name = unique_column_name(materialized, "rank")
    slot_name = unique_column_name(materialized, "slot")
    rank, slot = F.col(rank_name), F.col(slot_name)
    ranked = with_global_row_number(
        materialized, rank_name, "length", "doc_id", "piece"
    )
    # Safe to broadcast: the plan has a few layouts per distinct length, regardless of piece count.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(plan).select(F.struct("*").alias(slot_name))
    )
    join_cond = (F.col("length") == slot["length"]) & rank.between(
        slot["first"], slot["last"]
    )
    rank_in_slot = rank - slot["first"]
    placement = {
        "sequence_id": slot["sequence"]
        + F.call_function("div", rank_in_slot, slot["each"]),
        "offset": slot["offset"] + rank_in_slot % slot["each"] * F.col("length"),
    }
    return (
        ranked.join(slots, join_cond).withColumns(placement).drop(rank_name, slot_name)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    piece_indices = ranges(np.zeros_like(counts), counts)
    bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(token_ids))
    buffers = [
        None,
        pa.py_buffer(bounds * 4),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids": token_bytes.cast(pa.binary()),
        }
    )


def _slots(layouts: list[SequenceLayout], histogram: Mapping[int, int]) -> pa.Table:
    """Build the slot lookup table, with one row per run in each layout.

    Pieces ranked ``first`` to ``last`` are assigned ``each`` per sequence, from ``sequence`` on.
    """
    lengths = sorted(histogram)
    next_rank = Counter(
        dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    )
    rows, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, per_seq in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += per_seq * layout.count
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    per_seq,
                    sequence_id,
                    offset,
                )
            )
            offset += per_seq * length
        sequence_id += layout.count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))
