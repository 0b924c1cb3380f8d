"""Near-duplicate clustering with min-max hash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets form one *node*. Nodes that share an LSH bucket are
candidates, and buckets with the same highest-degree node, their *hub*, form one *cell*. Candidates
are compared within bounded-size tiles, which emit at most one edge per node instead of all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import map_texts
from gridcast.llm.components import connected_components
from gridcast.llm.corpus import row_key, unique_column_name
from gridcast.llm.minmax_hash import (
    compute_band_keys,
    pairwise_intersection_sizes,
    compute_shingle_sets,
    compute_signatures,
)
from gridcast.operators.frames import repartition_for_compute, prepare_for_skew_join
from gridcast.sources.storage import materialize, materialize_with_cleanup

# Fixed per-node overhead, in shingles, so that a tile's node count is bounded as well as its text.
_NODE_WEIGHT = 500


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard similarity threshold and LSH search parameters.

    A band holds the minimum and maximum hashes of ``band_permutations`` permutations. With the
    defaults, the false-negative rate is 3 per million at exactly 80 percent similarity, and far
    lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_permutations: int = 3
    block_shingles: int = 300_000
    seed: int = 0


def find_duplicate_clusters(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's cluster, and ``kept`` marks rows with that id.
    Texts that are null or have no words match nothing. Duplicate rows each get a result. Rows with
    a null id are matched normally; ``component_id`` is null only if all ids in the cluster are.
    """
    return _assign_clusters(docs, settings).select(
        "row.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the smallest-id row of each cluster, with all columns. Exact duplicates count once."""
    key = unique_column_name(docs, "row")
    duplicates = (
        _assign_clusters(docs, settings)
        .filter("row <> keeper")
        .select(F.col("row").alias(key))
    )
    keyed = docs.withColumn(key, row_key()).dropDuplicates([key])
    return keyed.join(duplicates, key, "left_anti").drop(key)


def _assign_clusters(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``row``, ``n_shingles`` and ``keeper``, the key of the cluster's canonical row."""

    def build_clusters() -> DataFrame:
        sketches = docs.select(
            row_key().alias("row"), _build_sketch_column(settings).alias("sketch")
        )
        rows = materialize(sketches.select("row", "sketch.*"), "sketches")
        nodes = materialize(_build_nodes(rows), "shingle-sets")
        roots = _find_component_roots(docs, nodes, settings)
        clustered = _with_root(nodes, roots).select("digest", "root", "first")
        canonical = clustered.groupBy("root").agg(F.min("first")["row"].alias("keeper"))
        lookup = clustered.join(prepare_for_skew_join(canonical), "root").select(
            "digest", "keeper"
        )
        canonical_key = F.coalesce("keeper", "row").alias("keeper")
        return rows.join(lookup, "digest", "left").select(
            "row", "n_shingles", canonical_key
        )

    return materialize_with_cleanup(build_clusters, "duplicate-classes")


def _build_sketch_column(settings: SimilaritySettings) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, settings.shingle_words)
        signatures = compute_signatures(
            sets, settings.bands * settings.band_permutations, settings.seed
        )
        keys = compute_band_keys(signatures, settings.bands)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.array(list(keys), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        compute_sketches, "n_shingles long, digest binary, buckets array<long>"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its ``first`` source row."""
    first = F.min(F.struct(F.isnull("row.doc_id").alias("unnamed"), "row")).alias(
        "first"
    )
    shared_columns = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    nodes = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(first, *shared_columns)
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compute connected components over the verified edges.

    A cell that fits in one block needs a single tile. In larger cells, each block is first compared
    with the hub, which merges large groups of near-duplicates in linear time. Only nodes outside
    the hub's component are then compared with the cell's other blocks.
    """
    cells = materialize(_build_candidate_cells(nodes), "cells")
    candidates = nodes.join(cells, "node", "left_semi").select(
        "first.row", "node", "n_shingles"
    )
    keyed = docs.select(row_key().alias("row"), "text")
    candidate_docs = keyed.dropDuplicates(["row"]).join(candidates, "row")
    weight = (F.col("n_shingles") + _NODE_WEIGHT) / settings.block_shingles
    texts = materialize(
        candidate_docs.select("node", weight.alias("weight"), "text"), "candidates"
    )

    members = cells.join(texts.select("node", "weight"), "node")
    sizes = members.groupBy("hub").agg(F.ceil(F.sum("weight")).alias("blocks"))
    members = materialize(
        members.join(prepare_for_skew_join(sizes), "hub"), "cell-members"
    )
    roots = connected_components(
        _verify_candidate_links(_assign_hub_tiles(members), texts, settings)
    )
    remaining = materialize(
        _assign_unmatched_tiles(members.filter("blocks > 1"), roots), "tiles"
    )
    if remaining.isEmpty():
        return roots
    return connected_components(
        _verify_candidate_links(remaining, texts, settings).union(roots)
    )


def _build_candidate_cells(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``hub``, ``node``) pairs of buckets with more than one node."""
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = materialize(banded.groupBy("bucket").count().filter("count > 1"), "buckets")
    members = materialize(banded.join(sizes, "bucket"), "bucket-members")
    degrees = members.groupBy("node").agg(F.sum("count").alias("company"))
    hub = F.max(F.struct("company", "node"))["node"].alias("hub")
    hubs = members.join(degrees, "node").groupBy("bucket").agg(hub)
    return (
        members.join(prepare_for_skew_join(hubs), "bucket")
        .select("hub", "node")
        .distinct()
    )


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    node_block = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(node_block)
    tiles = F.transform(blocks, lambda block: _tile_id(block, block))
    return members.select(
        "hub", "node", F.col("node").alias("root"), tiles.alias("tiles")
    )


def _assign_unmatched_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pair each block of nodes outside the hub's component with every block in its cell."""
    hub_roots = roots.toDF("hub", "hub_root")
    clustered = _with_root(members, roots).join(hub_roots, "hub", "left")
    unmatched = F.col("root") != F.coalesce("hub_root", "hub")
    block_counts = clustered.groupBy("hub").agg(
        F.ceil(F.sum(F.when(unmatched, F.col("weight")))).alias("apart"),
        F.ceil(F.sum(F.when(~unmatched, F.col("weight")))).alias("united"),
    )
    n_unmatched = F.col("apart")
    n_matched = F.col("united")
    node_hash = F.xxhash64("node")
    block = F.when(unmatched, F.pmod(node_hash, n_unmatched)).otherwise(
        n_unmatched + F.pmod(node_hash, n_matched)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(unmatched, n_unmatched + n_matched).otherwise(n_unmatched) - 1
    )
    tiles = F.transform(
        paired_blocks, lambda paired_block: _tile_id(block, paired_block)
    )
    pending = clustered.join(
        prepare_for_skew_join(block_counts.filter("apart > 0")), "hub"
    )
    return pending.select("hub", "node", "root", tiles.alias("tiles"))


def _tile_id(block_a: Column, block_b: Column) -> Column:
    return F.shiftleft(F.least(block_a, block_b), 32) + F.greatest(block_a, block_b)


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return edges between the roots of similar nodes, at most one per node in each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        intersection = pairwise_intersection_sizes(
            compute_shingle_sets(tile["text"].combine_chunks(), settings.shingle_words)
        )
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        roots = tile["root"].to_numpy()
        adjacency = (100 * intersection >= settings.percent * union) | (
            roots[:, None] == roots
        )
        min_roots = _min_reachable_labels(adjacency, roots)
        return pa.table({"one": roots, "other": min_roots}).filter(min_roots != roots)

    tiled = members.join(texts, "node").select(
        "hub", F.explode("tiles").alias("tile"), "root", "text"
    )
    tiles = repartition_for_compute(tiled, "hub", "tile").groupBy("hub", "tile")
    return tiles.applyInArrow(find_edges, "one long, other long")


def _min_reachable_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_labels = labels.copy()
    unvisited = adjacency.sum(axis=1) > 1
    for start in np.argsort(labels):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_labels
