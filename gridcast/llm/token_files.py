"""Read and write a corpus as grammar-compressed token id files with random access.

A folder holds ``part-<n>.repair`` files in ascending ``doc_id`` order, and ``manifest.json``, which
is written last and records each file's starting token offset. A file is a sequence of shards. Each
has a header (``MAGIC``, then the body's byte size and token count as little-endian 64-bit integers)
and a body: ``.npy`` arrays of document ids, null flags and offsets, then the ``Grammar`` arrays.
"""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import iter_chunk_slices
from gridcast.llm.corpus import doc_id, whole_text
from gridcast.llm.files import validate_output_folder, open_file, publish
from gridcast.llm.grammar import Grammar, compress
from gridcast.llm.tokens import broadcast_encoder
from gridcast.operators.frames import partition_count
from gridcast.sources.storage import qualify_path

MAGIC = b"REPAIR01"
MANIFEST_FILE = "manifest.json"

_HEADER_FORMAT = "<8sQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class Shard(NamedTuple):
    """Consecutive documents that share a grammar; ``offsets`` holds their token boundaries."""

    doc_ids: pa.Array
    offsets: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialise the shard, including its header."""
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        body = io.BytesIO()
        for array in (
            self.doc_ids.fill_null(0).to_numpy(),
            null_mask,
            self.offsets,
            *self.grammar,
        ):
            np.save(body, array, allow_pickle=False)
        return (
            struct.pack(_HEADER_FORMAT, MAGIC, body.tell(), self.offsets[-1])
            + body.getvalue()
        )

    @classmethod
    def from_body(cls, body: bytes) -> Shard:
        """Deserialise a shard from the bytes after its header."""
        stream = io.BytesIO(body)
        doc_ids, null_mask, offsets = (np.load(stream) for _ in range(3))
        grammar = Grammar(*(np.load(stream) for _ in Grammar._fields))
        return cls(pa.array(doc_ids, mask=null_mask), offsets, grammar)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenise all texts and write to an empty folder, one grammar per ``shard_bytes`` of text.

    Each row is one document terminated by ``eos_id``. Null or empty text produces only that token,
    and a long text enlarges its shard rather than being split. Rows with a null id sort first, and
    ties on id are broken by a hash of the text. Empty input writes only an empty manifest.
    """
    spark = docs.sparkSession
    folder = validate_output_folder(spark, folder)
    encode = broadcast_encoder(spark, tokenizer_path, eos_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], shard_bytes):
                ids, offsets = encode(batch["text"][chunk])
                yield Shard(batch["doc_id"][chunk], offsets, compress(ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():08d}.repair"
        n_tokens = 0
        with publish(folder, filename) as file:
            for shard in build_shards(chain([first_batch], batches)):
                file.write(shard.to_bytes())
                n_tokens += int(shard.offsets[-1])
        yield pa.record_batch({"file": [filename], "tokens": [n_tokens]})

    sort_keys = ["doc_id", "checksum"]
    texts = docs.select(
        doc_id(), whole_text().alias("text"), F.xxhash64("text").alias("checksum")
    )
    sorted_texts = texts.repartitionByRange(
        partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    parts = sorted_texts.mapInArrow(
        write_partition, "file string, tokens long"
    ).collect()
    start = 0
    with publish(folder, MANIFEST_FILE) as manifest:
        for part_number, (filename, n_tokens) in enumerate(sorted(parts)):
            entry = {
                "number": part_number,
                "file": filename,
                "start": start,
                "tokens": n_tokens,
            }
            manifest.write(f"{json.dumps(entry)}\n".encode())
            start += n_tokens


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""
    folder = qualify_path(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for shard_start, shard in _iter_shards(
                f"{folder}/{entry['file']}", 0, entry["tokens"]
            ):
                yield _shard_to_record_batch(shard, entry["start"] + shard_start)

    manifest = spark.read.json(
        f"{folder}/{MANIFEST_FILE}",
        "number int, file string, start long, tokens long",
        mode="FAILFAST",
    )
    repartitioned = manifest.repartitionById(partition_count(spark), F.col("number"))
    return repartitioned.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(folder: str, start: int, stop: int) -> np.ndarray:
    """Read the corpus's token ids in ``[start, stop)`` as a flat array for a training loader."""
    with open_file(f"{folder}/{MANIFEST_FILE}") as manifest:
        entries = [json.loads(line) for line in manifest.read().splitlines()]
    chunks = [np.empty(0, np.uint32)]
    for entry in entries:
        local_start = max(start - entry["start"], 0)
        local_stop = min(stop - entry["start"], entry["tokens"])
        if local_start < local_stop:
            for shard_start, shard in _iter_shards(
                f"{folder}/{entry['file']}", local_start, local_stop
            ):
                end = min(local_stop - shard_start, int(shard.offsets[-1]))
                chunks.append(
                    shard.grammar.extract(max(local_start - shard_start, 0), end)
                )
    return np.concatenate(chunks)


def _iter_shards(path: str, start: int, stop: int) -> Iterator[tuple[int, Shard]]:
    """Yield ``(token offset, shard)`` for each shard of a file that overlaps ``[start, stop)``."""
    shard_start = 0
    with open_file(path) as file:
        while shard_start < stop:
            header = file.read(_HEADER_BYTES)
            if len(header) < _HEADER_BYTES or not header.startswith(MAGIC):
                raise ValueError(f"{path} is cut off, or is no file of token shards")
            _, body_size, n_tokens = struct.unpack(_HEADER_FORMAT, header)
            if shard_start + n_tokens > start:
                yield shard_start, Shard.from_body(file.read(body_size))
            else:
                file.seek(body_size, io.SEEK_CUR)
            shard_start += n_tokens


def _shard_to_record_batch(shard: Shard, start: int) -> pa.RecordBatch:
    ids = shard.grammar.extract(0, int(shard.offsets[-1])).astype("<u4", copy=False)
    buffers = [None, pa.py_buffer(shard.offsets * 4), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers)
    return pa.record_batch(
        {
            "doc_id": shard.doc_ids,
            "start": start + shard.offsets[:-1],
            "n_tokens": np.diff(shard.offsets),
            "ids": packed.cast(pa.binary()),
        }
    )
