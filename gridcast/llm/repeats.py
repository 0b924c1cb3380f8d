"""Exact substring deduplication: remove long repeated byte strings with a distributed suffix sort.

A *window* is a substring of the minimum match length. Its *anchor* is a content-defined q-gram (a
minimizer), so equal windows have equal anchors and adjacent windows usually share one. Adjacent
windows with the same anchor form a *segment*, and segments are bucketed by anchor. Buckets with a
single segment are skipped; the rest are suffix-sorted by bucket-pointer refinement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.batches import map_texts, ranges, find_run_starts, to_byte_buffer
from gridcast.llm.corpus import row_key, unique_column_name, whole_text, attach_findings
from gridcast.llm.suffix_sort import sort_suffixes
from gridcast.operators.frames import repartition_for_compute
from gridcast.sources.storage import materialize, materialize_with_cleanup

_SEGMENT_KEYS = ["bucket", "digest"]
_ANCHOR_WINDOW_SIZE = 256
_FAN_OUT = 16
_SORT_BYTES = 1 << 18
_POSITION_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1024
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Add or replace ``removed`` (maximal ``(start, end)`` byte ranges) and ``kept`` (other bytes).

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs at another position,
    including in the same document. All occurrences are removed, and matches never cross document
    boundaries. Null text is treated as empty, and a duplicate row counts as a second occurrence.
    Every row is returned, including rows without an id.

    To avoid skew from duplicates and common passages, identical segments are sorted only once, and
    buckets larger than ``bucket_bytes`` are first subdivided across the cluster.
    """
    spans = materialize_with_cleanup(
        lambda: _find_repeated_spans(docs, min_bytes, bucket_bytes), "repeated-spans"
    )
    bytes_col = unique_column_name(docs, "bytes")
    with_spans = attach_findings(docs, spans, "removed").withColumn(
        bytes_col, whole_text().cast("binary")
    )
    gaps = F.zip_with(
        F.array_prepend(F.col("removed.end"), 0),
        F.array_append(F.col("removed.start"), F.length(bytes_col)),
        lambda start, end: _slice_bytes(F.col(bytes_col), start, end - start).cast(
            "string"
        ),
    )
    return with_spans.withColumn("kept", F.array_join(gaps, "").cast("binary")).drop(
        bytes_col
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the merged repeated spans of each row, omitting rows without repeats."""
    anchor_window = min(_ANCHOR_WINDOW_SIZE, min_bytes - min_bytes // 3)
    segments = map_texts(
        lambda texts: _split_into_segments(texts, min_bytes, anchor_window),
        "array<struct<shift int, size int, anchor int, bucket long, digest long>>",
    )
    segmented = docs.select(row_key().alias("row"), segments.alias("segments"))
    segment_refs = segmented.select(
        "row", F.lit(1).alias("copies"), F.inline("segments")
    )
    texts = docs.select(
        row_key().alias("row"), whole_text().cast("binary").alias("bytes")
    )
    spans = _repeats(
        texts.dropDuplicates(["row"]),
        segment_refs,
        min_bytes,
        anchor_window,
        bucket_bytes,
    )

    by_start = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(by_start)).groupBy(
        "row", "run"
    )
    merged = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end")))
    )


def _repeats(
    texts: DataFrame,
    segment_refs: DataFrame,
    min_bytes: int,
    anchor_window: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return the ``row``, ``start`` and ``end`` of each repeat in the texts, given their segments.

    Segments in hot buckets are processed recursively as texts and split into smaller segments.
    """
    occurrences = materialize_with_cleanup(
        lambda: _filter_shared_buckets(segment_refs), "occurrences"
    )
    segments = materialize(_deduplicate_segments(texts, occurrences), "segments")
    bucket_sizes = segments.groupBy("bucket").agg(F.sum("size").alias("total"))
    hot_buckets = materialize(
        bucket_sizes.filter((F.col("total") > bucket_bytes) & (anchor_window > 1)),
        "hot-buckets",
    )
    n_shards = (segments.agg(F.sum("size")).first()[0] or 0) // _SORT_BYTES + 1
    spans = _find_repeats_by_suffix_sort(
        segments.join(hot_buckets, "bucket", "left_anti"), min_bytes, n_shards
    )
    if not hot_buckets.isEmpty():
        hot_segments = segments.join(hot_buckets, "bucket", "left_semi").withColumn(
            "row", F.struct(*_SEGMENT_KEYS)
        )
        anchor_window = -(-anchor_window // _FAN_OUT)
        refined_refs = _refine_segments(hot_segments, min_bytes, anchor_window)
        hot_spans = _repeats(
            hot_segments.select("row", "bytes"),
            refined_refs,
            min_bytes,
            anchor_window,
            bucket_bytes,
        )
        spans = spans.union(hot_spans.select("row.*", "start", "end"))
    bounds = (
        (F.col("shift") + F.col(bound)).alias(bound) for bound in ("start", "end")
    )
    return occurrences.join(spans, _SEGMENT_KEYS).select("row", *bounds)


def _filter_shared_buckets(segment_refs: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once. Shuffles their hashes, not their bytes."""
    all_refs = materialize(segment_refs, "anchors")
    counts = all_refs.groupBy("bucket").agg(F.sum("copies").alias("count"))
    return all_refs.join(
        materialize(counts.filter("count > 1"), "buckets"), "bucket", "left_semi"
    )


def _deduplicate_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``bytes`` and its number of ``copies``."""
    first_occurrence = F.min(F.struct("row", "shift", "size", "anchor")).alias("place")
    distinct = occurrences.groupBy(_SEGMENT_KEYS).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    segment_ref = F.struct(
        *_SEGMENT_KEYS, "copies", "place.shift", "place.size", "place.anchor"
    )
    refs_by_row = distinct.groupBy("place.row").agg(
        F.collect_list(segment_ref).alias("wanted")
    )
    joined = texts.join(refs_by_row, "row").select("bytes", F.inline("wanted"))
    content = _slice_bytes(F.col("bytes"), F.col("shift"), F.col("size"))
    return joined.select(
        *_SEGMENT_KEYS, "copies", "size", "anchor", content.alias("bytes")
    )


def _refine_segments(
    segments: DataFrame, min_bytes: int, anchor_window: int
) -> DataFrame:
    """Split segments into groups of windows whose anchor offsets differ by under ``anchor_window``.

    These windows share a q-gram much longer than the anchor, which becomes their new bucket key.
    """
    anchor, content = F.col("anchor"), F.col("bytes")
    last_window = F.col("size") - min_bytes
    cells = F.sequence(
        F.floor((anchor - last_window) / anchor_window), F.floor(anchor / anchor_window)
    )
    qgram_start = (anchor - F.col("cell") * anchor_window).cast("int")
    shift = F.greatest(qgram_start - anchor_window + 1, F.lit(0))
    size = F.least(qgram_start, last_window) - shift + min_bytes
    return segments.withColumn("cell", F.explode(cells)).select(
        "row",
        "copies",
        shift.alias("shift"),
        size.alias("size"),
        (anchor - shift).alias("anchor"),
        F.xxhash64(
            _slice_bytes(content, qgram_start, F.lit(min_bytes - anchor_window + 1))
        ).alias("bucket"),
        F.xxhash64(_slice_bytes(content, shift, size)).alias("digest"),
    )


def _find_repeats_by_suffix_sort(
    segments: DataFrame, min_bytes: int, n_shards: int
) -> DataFrame:
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _find_repeated_windows(batch, min_bytes)
            for batch in _iter_bucket_batches(shard)
        )

    sharded = segments.withColumn("shard", F.pmod("bucket", F.lit(n_shards)))
    groups = repartition_for_compute(sharded, "shard").groupBy("shard")
    return groups.applyInArrow(
        find_shard_repeats, "bucket long, digest long, start int, end int"
    )


def _slice_bytes(content: Column, start: Column, size: Column) -> Column:
    return F.substring(content, start + 1, size)


def _split_into_segments(
    texts: pa.Array, min_bytes: int, anchor_window: int
) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    qgram_bytes = min_bytes - anchor_window + 1
    anchors = _find_anchors(data, anchor_window, min(qgram_bytes, 8))
    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([find_run_starts(anchors), offsets, stops]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < stops[text_indices]
    starts = boundaries[:-1][is_valid]
    sizes = np.diff(boundaries)[is_valid] + min_bytes - 1
    text_indices = text_indices[is_valid]

    def hash_slices(slice_starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        slices = map(slice, slice_starts.tolist(), (slice_starts + lengths).tolist())
        digests = map(xxhash.xxh3_64_intdigest, map(data.data.__getitem__, slices))
        return np.fromiter(digests, np.uint64).view(np.int64)

    fields = {
        "shift": (starts - offsets[text_indices]).astype(np.int32),
        "size": sizes.astype(np.int32),
        "anchor": (anchors[starts] - starts).astype(np.int32),
        "bucket": hash_slices(anchors[starts], qgram_bytes),
        "digest": hash_slices(starts, sizes),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), segments
    )


def _find_anchors(data: np.ndarray, anchor_window: int, width: int) -> np.ndarray:
    """Find the leftmost ``width``-byte minimizer in each run of ``anchor_window`` positions."""
    padded = np.pad(data, (0, anchor_window + 8))
    words = np.ndarray(len(data) + anchor_window, "<u8", padded, strides=(1,))
    anchors = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _POSITION_BATCH_SIZE):
        stop = min(start + _POSITION_BATCH_SIZE, len(data))
        keys = (
            words[start : stop + anchor_window - 1] << (64 - 8 * width)
        ) * _GOLDEN_RATIO_64
        keys = keys >> 32 << 32 | np.arange(start, start + len(keys), dtype=np.uint64)
        covered = 1
        while step := min(covered, anchor_window - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        anchors[start:stop] = keys
    return anchors


def _iter_bucket_batches(shard: pa.Table) -> Iterator[pa.Table]:
    """Split a shard into batches small enough to sort, keeping each bucket in a single batch."""
    shard = shard.sort_by("bucket")
    bucket_starts = find_run_starts(shard["bucket"].to_numpy())
    _, offsets = to_byte_buffer(shard["bytes"].combine_chunks())
    boundaries = [
        *bucket_starts[find_run_starts(offsets[bucket_starts] // _SORT_BYTES)],
        len(shard),
    ]
    return (shard[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def _find_repeated_windows(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Group equal windows, adjacent in the suffix array, and return spans with 2+ total copies."""
    text, offsets = to_byte_buffer(segments["bytes"].combine_chunks())
    window_counts = np.diff(offsets) - min_bytes + 1
    segment_by_pos = np.full(len(text), -1, np.int32)
    segment_by_pos[ranges(offsets[:-1], window_counts)] = np.repeat(
        np.arange(len(segments)), window_counts
    )
    suffixes = sort_suffixes(text, min_bytes)
    windows = suffixes[segment_by_pos[suffixes] >= 0]

    buckets = segments["bucket"].to_numpy()[segment_by_pos[windows]]
    substrings = sliding_window_view(text, min_bytes)
    matches_prev = np.append(False, buckets[1:] == buckets[:-1])
    candidates = np.flatnonzero(matches_prev)
    for batch in np.split(
        candidates, range(_PAIR_BATCH_SIZE, len(candidates), _PAIR_BATCH_SIZE)
    ):
        matches_prev[batch] = (
            substrings[windows[batch]] == substrings[windows[batch - 1]]
        ).all(axis=1)
    group_ids = np.cumsum(~matches_prev)
    group_counts = np.bincount(
        group_ids, segments["copies"].to_numpy()[segment_by_pos[windows]]
    )

    repeated = np.sort(windows[group_counts[group_ids] > 1])
    run_starts = find_run_starts(
        repeated + segment_by_pos[repeated] - np.arange(len(repeated))
    )
    segment_indices = segment_by_pos[repeated[run_starts]]
    starts = repeated[run_starts] - offsets[segment_indices]
    ends = starts + np.diff(run_starts, append=len(repeated)) + min_bytes - 1
    segment_keys = segments.select(_SEGMENT_KEYS).take(segment_indices)
    return segment_keys.append_column(
        "start", pa.array(starts, pa.int32())
    ).append_column("end", pa.array(ends, pa.int32()))
