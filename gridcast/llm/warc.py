"""WARC I/O: write pages as HTTP transactions, and assemble records into one row per capture."""

from __future__ import annotations

import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.files import validate_output_folder, list_files, open_file, publish
from gridcast.llm.warc_records import (
    RECORD_SCHEMA,
    base32_sha1,
    format_record,
    parse_records,
)
from gridcast.operators.frames import prepare_for_skew_join
from gridcast.sources.storage import materialize

UNKNOWN_URL = "about:blank"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CAPTURE_TYPES = ("response", "revisit")
_COMPANION_TYPES = ("request", "metadata")
_BATCH_BYTES = 8 << 20
_GZIP_WBITS_OFFSET = 16


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to an empty folder, one ``.warc.gz`` file per task.

    Each row becomes a response or revisit record, plus request and metadata records linked to it by
    ``WARC-Concurrent-To``; the metadata holds the ``page-id``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the response and
    the rest as revisits. Rows tied on that id are all responses, and null ids sort lowest. Null
    ``html`` is written as empty and a null ``url`` as ``about:blank``. Other columns are ignored,
    and empty input produces no files.
    """
    folder = validate_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch[offset : offset + 256].to_pylist()
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        with publish(folder, filename) as file:
            for row_index, page in enumerate(chain([first_row], rows)):
                for record in _format_page_records(
                    page, date, folder, f"{filename}#{row_index}"
                ):
                    file.write(_compress_gzip_member(record, compression_level))
        yield pa.record_batch({"file": [filename]})

    output_files = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string"
    )
    output_files.write.format("noop").mode("append").save()


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files incrementally into one row per record.

    With ``payloads=False``, ``payload`` is null but its size and digest are still computed. A
    corrupt file raises an error that includes its path.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                stream = (
                    pa.CompressedInputStream(file, "gzip")
                    if path.endswith(".gz")
                    else file
                )
                for row in parse_records(io.BufferedReader(stream, 1 << 20), path):
                    rows.append(row if payloads else row | {"payload": None})
                    batch_bytes += row["payload_bytes"] + len(row["head"]) + 1024
                    if batch_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = list_files(spark, folder, "*.{warc,warc.gz}")
    return files.mapInArrow(read_files, from_arrow_schema(RECORD_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response or revisit record, joining related records across files.

    ``requests`` and ``metadata`` list the records linked to the capture by ``WARC-Concurrent-To``,
    in either direction, directly or through one another; they are empty if there are none.
    ``content`` describes the full payload and the response that holds it, with its ``metadata``.
    It is null for a revisit whose original is missing. Other record types produce no rows.
    """
    all_records = materialize(records, "warc-records")
    captures = all_records.where(F.col("record_type").isin(*_CAPTURE_TYPES))
    companions = materialize(
        _aggregate_companion_records(all_records, captures), "warc-companions"
    )
    joined = captures.join(companions, "record_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )
    content = F.struct(
        "record_id", "metadata", "payload_bytes", "payload_digest", "payload"
    )
    responses = joined.where("record_type = 'response'").withColumn("content", content)
    revisits = joined.where("record_type = 'revisit'")
    originals = responses.select(F.col("record_id").alias("refers_to"), "content")
    originals = prepare_for_skew_join(originals.dropDuplicates(["refers_to"]))
    resolved_revisits = revisits.join(originals, "refers_to", "left")
    return responses.unionByName(resolved_revisits).select(
        "record_id",
        "record_type",
        "url",
        "date",
        "head",
        "requests",
        "metadata",
        "content",
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null."""
    value = F.regexp_extract(
        F.array_join(metadata["head"], "\n"), rf"(?im)^\Q{name}\E: *(.*)$", 1
    )
    return F.nullif(value, F.lit(""))


def _aggregate_companion_records(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Aggregate the linked ``requests`` and ``metadata`` for each ``record_id`` that has any."""
    companion = F.struct("record_id", "record_type", "date", "head", "payload").alias(
        "part"
    )
    companions = records.where(F.col("record_type").isin(*_COMPANION_TYPES))
    linked_id = F.explode("concurrent_to")
    record_id = F.col("record_id")
    links = (
        companions.select(record_id, linked_id)
        .union(captures.select(linked_id, record_id))
        .toDF("via", "to")
        .distinct()
    )
    # Attach each companion to the records it references and to those one more hop away.
    first_hop = companions.select(
        companion, F.explode(F.array_append("concurrent_to", record_id)).alias("via")
    )
    second_hop = first_hop.join(links, "via", "left")
    parent_ids = F.array_remove(
        F.array_compact(F.array("via", "to")), F.col("part.record_id")
    )
    linked_records = F.array_sort(F.collect_set("part"))
    return (
        second_hop.select(F.explode(parent_ids).alias("record_id"), "part")
        .groupBy("record_id")
        .agg(
            F.filter(linked_records, lambda x: x["record_type"] == "request").alias(
                "requests"
            ),
            F.filter(linked_records, lambda x: x["record_type"] == "metadata").alias(
                "metadata"
            ),
        )
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for revisits, the ``original`` page's id."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    digest_groups = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    )
    duplicates = materialize(
        digest_groups.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    joined = hashed.join(duplicates, "digest", "left")
    return joined.withColumn("original", F.nullif("original", "page_id"))


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record with a window sized to fit it, since a full window is slow to initialize."""
    window_bits = min(max(len(record).bit_length(), 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level, wbits=_GZIP_WBITS_OFFSET + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def _format_page_records(
    page: dict, date: str, archive: str, location: str
) -> Iterator[bytes]:
    """Yield a page's response or revisit record, followed by its request and metadata records.

    Response ids are derived from the payload digest and page id, so revisits can reference them.
    """

    def make_record_id(*key_parts: object) -> str:
        digest = hashlib.sha1(repr((archive, *key_parts)).encode()).digest()
        return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"

    payload = page["payload"]
    is_revisit = page["original"] is not None
    url = quote(page["url"] or UNKNOWN_URL, safe=string.punctuation)
    capture_id = (
        make_record_id(location)
        if is_revisit
        else make_record_id(page["digest"], page["page_id"])
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            make_record_id(page["digest"], page["original"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    yield format_record(fields, http_header.encode() + (b"" if is_revisit else payload))

    host, _, target = url.partition("://")[2].partition("#")[0].partition("/")
    page_field = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    for record_type, content_type, block in (
        ("request", "application/http; msgtype=request", request),
        ("metadata", "application/warc-fields", page_field),
    ):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(capture_id, record_type),
            **common_fields,
        }
        fields |= {"WARC-Concurrent-To": capture_id, "Content-Type": content_type}
        yield format_record(fields, block.encode())
