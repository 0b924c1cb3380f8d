"""Helpers for processing text in tasks as size-bounded Arrow chunks and NumPy byte buffers."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.corpus import whole_text

CHUNK_BYTES = 2 << 20

Built = TypeVar("Built")


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column. No other column is serialized to Python."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(whole_text())


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[..., Built], *data: object
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter that lazily calls ``build(*data)`` once per worker.

    ``data`` must be plain data of bounded size. Workers retain broadcast values across tasks, so
    the built object is cached in the broadcast value.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            # Objects built by earlier jobs are kept alive by reference cycles in their functions.
            gc.collect()
            release_memory()
            state["built"] = build(*state["data"])
            release_memory()
        return state["built"]

    return get_or_build


def release_memory() -> None:
    """Release freed memory to the OS so workers reused across jobs do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about ``size`` bytes each. Longer texts are never split."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = find_run_starts(lengths_to_offsets(row_sizes)[:-1] // size).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array without copying. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, then the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
