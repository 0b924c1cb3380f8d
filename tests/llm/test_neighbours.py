from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.hilbert import hilbert_keys
from gridcast.llm.neighbours import nearest_neighbours


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: F.lit("own") for name in ("score", "curve", "position")}
    )


def test_consecutive_hilbert_cells_are_adjacent():
    cells = np.array(list(product(range(8), repeat=3)), np.uint8)
    sorted_cells = cells[np.lexsort(hilbert_keys(cells).T[::-1])].astype(int)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("cluster_spread", [0, 3])
def test_recall_against_brute_force(spark, cluster_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32))
    vectors += cluster_spread * rng.normal(size=(80, 32))[rng.integers(80, size=4000)]
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0")
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors[::10] @ unit_vectors.T).round(12)
    cosines[range(400), range(0, 4000, 10)] = -2
    expected_ids = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    assert len(actual) == 400 * 5
    assert (
        np.mean([row.vec_id in expected_ids[row.query_id // 10] for row in actual])
        >= 0.9
    )
    assert all(
        abs(row.score - cosines[row.query_id // 10, row.vec_id]) < 1e-11
        for row in actual
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    valid_rows += [(1, [-1.0, 0.0]), (1, [0.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert nearest_neighbours(table(spark, rows), table(spark, rows)).collect() == []
