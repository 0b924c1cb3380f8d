"""Approximate cosine nearest-neighbour search using windows along shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.hilbert import ShiftedHilbertCurves
from gridcast.llm.positions import with_global_row_number
from gridcast.operators.frames import repartition_for_compute
from gridcast.sources.storage import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ["curve", "batch", "block"]
_BLOCK_ROWS = 2048
_QUERY_BATCH_SIZE = 256
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Hilbert curve parameters and sample limits for fitting the curves and sizing the window.

    The search uses the smallest window that reaches ``target_recall`` on ``sample_queries``
    queries. It stays small for clustered vectors, but grows in proportion to the table for
    random ones.
    """

    curves: int = 8
    axes: int = 16
    target_recall: float = 0.97
    min_window: int = 64
    sample_vectors: int = 4096
    sample_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, ties go to the smaller id, and duplicate ids keep only their highest score. Rows are
    dropped if their id is null, or their vector is null, zero, non-finite, contains a null, or does
    not have the most common dimension. If either input is then empty, the result is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dim = F.size("embedding")
    dim_mode = (
        vectors.groupBy(dim.alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dim_matches = dim == (dim_mode["size"] if dim_mode else 0)
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
    dup_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    corpus = (
        vectors.filter(dim_matches)
        .withColumn("twin", dup_rank)
        .filter(F.col("twin") <= k + 1)
        .drop("twin")
    )
    corpus = materialize(corpus.distinct(), "vectors")
    queries = materialize(queries.filter(dim_matches).distinct(), "queries")
    query_sample = _sample_vectors(queries, settings.sample_queries)
    if not len(query_sample):
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _SCORED_SCHEMA), k)

    sample = _normalise_rows(
        _to_scaled_matrix(_sample_vectors(corpus, settings.sample_vectors))
    )
    curves = ShiftedHilbertCurves.fit(
        sample, settings.curves, settings.axes, settings.seed
    )
    index, query_index = _order_along_curves(corpus, queries, curves)
    window = _estimate_window_size(
        _exact_neighbours(corpus, query_sample, k),
        index,
        query_index,
        settings.target_recall,
    )
    return _rank_top_k(
        _search_windows(index, query_index, max(window, settings.min_window, k + 1), k),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return typed.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _sample_vectors(df: DataFrame, sample_size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("vec_id", "embedding")).limit(sample_size).toArrow()


def _order_along_curves(
    corpus: DataFrame, queries: DataFrame, curves: ShiftedHilbertCurves
) -> tuple[DataFrame, DataFrame]:
    """Index the corpus and queries per ``curve``; ``position`` counts the preceding corpus rows."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(_normalise_rows(_to_scaled_matrix(batch)))
            ):
                key = pa.Array.from_buffers(
                    pa.binary(keys.shape[1]),
                    len(keys),
                    [None, pa.py_buffer(keys.tobytes())],
                )
                with_curve = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield with_curve.append_column("key", key.cast(pa.binary()))

    combined = corpus.withColumn("asks", F.lit(False)).union(
        queries.withColumn("asks", F.lit(True))
    )
    keyed = repartition_for_compute(combined, "vec_id").mapInArrow(
        add_keys,
        "vec_id long, embedding array<double>, asks boolean, curve long, key binary",
    )
    ordered = with_global_row_number(
        keyed.drop("embedding"), "place", "curve", "key", "vec_id", "asks"
    )
    index = with_global_row_number(
        ordered.filter("NOT asks").drop("key"), "position", "place"
    )
    query_index = with_global_row_number(
        ordered.filter("asks").drop("key"), "turn", "place"
    ).withColumns(
        {
            "position": F.col("place") - F.col("turn"),
            "batch": F.floor(F.col("turn") / _QUERY_BATCH_SIZE),
        }
    )
    return index.join(corpus, "vec_id"), query_index.join(queries, "vec_id")


def _exact_neighbours(corpus: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded query sample with a blockwise brute-force scan."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                yield from _score_top_k(
                    queries, batch[start : start + _BLOCK_ROWS], k
                ).to_batches()

    return _rank_top_k(corpus.mapInArrow(score_batches, _SCORED_SCHEMA), k)


def _estimate_window_size(
    ground_truth: DataFrame, index: DataFrame, query_index: DataFrame, recall: float
) -> int:
    """Estimate the window radius covering ``recall`` of true neighbours on at least one curve."""
    query_positions = query_index.select(
        F.col("vec_id").alias("query_id"), "curve", F.col("position").alias("at")
    )
    pairs = materialize(ground_truth, "true-neighbours").join(
        query_positions, "query_id"
    )
    positions = F.broadcast(pairs).join(index, ["vec_id", "curve"])
    gaps = positions.groupBy("query_id", "vec_id").agg(
        F.expr("min(abs(position - at)) AS gap")
    )
    return gaps.agg(F.ceil(F.percentile("gap", recall))).first()[0] or 0


def _search_windows(
    index: DataFrame, query_index: DataFrame, window: int, k: int
) -> DataFrame:
    """Score each batch of adjacent queries against the index blocks that overlap its windows."""

    def get_block_id(position: Column) -> Column:
        return F.floor(position / _BLOCK_ROWS)

    def rerank(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        gaps = (
            query_batch["position"].to_numpy()[:, None] - block["position"].to_numpy()
        )
        return _score_top_k(query_batch, block, k, np.abs(gaps) <= window)

    position = F.col("position")
    columns = [*_TILE_KEYS, "vec_id", "position", "embedding"]
    block_ids = F.sequence(
        get_block_id(position - window), get_block_id(position + window)
    )
    queries = materialize(query_index.withColumn("blocks", block_ids), "placed-queries")
    queries = queries.withColumn("block", F.explode("blocks"))
    tiles = materialize(queries.select(_TILE_KEYS).distinct(), "tiles")
    candidates = index.withColumn("block", get_block_id(position)).join(
        tiles, ["curve", "block"]
    )
    queries, candidates = (
        repartition_for_compute(df.select(columns), *_TILE_KEYS).groupBy(_TILE_KEYS)
        for df in (queries, candidates)
    )
    return queries.cogroup(candidates).applyInArrow(rerank, _SCORED_SCHEMA)


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _score_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, mask: np.ndarray | bool = True
) -> pa.Table:
    """Return each query's top k candidates by cosine similarity, including ties."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    if not len(candidates):
        return pa.table({"query_id": vec_ids, "vec_id": vec_ids, "score": np.empty(0)})
    query_matrix = _to_scaled_matrix(queries)
    vec_matrix = _to_scaled_matrix(candidates)
    mask = mask & (query_ids[:, None] != vec_ids)
    approx = np.where(
        mask, _normalise_rows(query_matrix) @ _normalise_rows(vec_matrix).T, -np.inf
    )
    kth_score = np.partition(approx, -min(k, len(candidates)))[
        :, [-min(k, len(candidates))]
    ]
    query_idx, vec_idx = np.nonzero(mask & (approx >= kth_score - _SCORE_TOLERANCE))
    # Matrix product rounding depends on position. Rescore each pair so equal vectors score equally.
    left = query_matrix[query_idx]
    right = vec_matrix[vec_idx]
    score = (left * right).sum(axis=1) / (_row_norms(left) * _row_norms(right))
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_ids[vec_idx], "score": score}
    )


def _to_scaled_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two so squaring can't overflow or underflow."""
    flat = pc.list_flatten(vectors["embedding"])
    matrix = flat.to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_norms(matrix)[:, None]
