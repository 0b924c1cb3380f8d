import random
from itertools import combinations

import numpy as np
import pytest

from gridcast.llm.components import connected_components
from gridcast.llm.minmax_hash import compute_signatures
from gridcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpus import (
    make_documents_df,
    sorted_row_reprs,
    edge_case_rows,
    random_text,
)


def brute_force_near_duplicates(rows, shingle_words):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_words]) for i in starts})
    labels = np.arange(len(rows))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)):
            labels[labels == labels[j]] = labels[i]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            n
            for (n, _), row_label in zip(rows, labels)
            if row_label == label and n is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def make_near_duplicate_chains():
    """Generate chains of successively edited texts, many close to the similarity threshold."""
    rng = random.Random(0)
    texts = [random_text(n, 70).split() for n in range(6)]
    for n in range(150):
        variant = list(rng.choice(texts))
        for edit in range(rng.randrange(6)):
            variant[rng.randrange(len(variant))] = f"new{n}x{edit}"
        texts.append(variant)
    rng.shuffle(texts)
    short_texts = ["One", "oNE ", "É", "é", "a b c d e", "a b c d e f"]
    return list(enumerate([*map(" ".join, texts), *short_texts]))


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    shingles = np.random.default_rng(0).integers(1 << 63, size=3000, dtype=np.uint64)
    sig_a, sig_b = compute_signatures([shingles[:2400], shingles[600:]], 2000, seed=0)
    assert (sig_a == sig_b).reshape(-1, 2).mean(axis=0) == pytest.approx(
        [0.6, 0.6], abs=0.04
    )


@pytest.mark.parametrize("block_shingles", [300_000, 3000])
def test_clusters_match_brute_force(spark, block_shingles):
    rows = make_near_duplicate_chains() + edge_case_rows() + [(None, "one")]
    settings = SimilaritySettings(shingle_words=2, block_shingles=block_shingles)
    actual = find_duplicate_clusters(make_documents_df(spark, rows), settings).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        brute_force_near_duplicates(rows, 2)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_chains() + edge_case_rows()
    expected = list(
        {
            row
            for row, (*_, is_kept) in zip(rows, brute_force_near_duplicates(rows, 5))
            if is_kept
        }
    )
    actual = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        make_documents_df(spark, expected).collect()
    )


def test_long_path_forms_single_connected_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame([*zip(path, path[1:]), (71, 70), (80, 80)])
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | {71: 70}


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(make_documents_df(spark, [])).collect() == []
