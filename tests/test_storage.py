"""Tests for versioned output tables, scratch tables and matrix CSV I/O."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridcast.errors import MissingColumnError
from gridcast.operators.frames import run_concurrently
from gridcast.sources import storage, versioned
from gridcast.sources.matrix_csv import read_matrix, write_matrix
from gridcast.sources.tables import InputTables
from gridcast.sources.versioned import IdempotencyKey, VersionedTable, compute_changeset
from tests.builders import RIGA, make_df, midnight, sorted_tuples

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), ["k"], SCHEMA)


def test_keys_are_broadcast_only_for_small_upserts(spark, table, capsys):
    table.replace(make_df(spark, SCHEMA, [(-1, "a"), (0, "a")]))
    for n_rows in (3, 300_000):
        table.upsert(spark.range(n_rows).selectExpr("int(id) AS k", "'b' AS v"), "more")
        table.read().explain()
        assert ("Broadcast" in capsys.readouterr().out) == (n_rows == 3)
        assert table.read().count() == n_rows + 1


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, table):
    assert table.read().count() == 0
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    table.replace(make_df(spark, SCHEMA, initial_rows))
    table.upsert(make_df(spark, SCHEMA, [(1, "x"), (4, "y"), (4, "y")]), "one")
    table.upsert(
        make_df(spark, f"{SCHEMA}, _deleted boolean", [(2, None, True)]), "two"
    )
    expected = [(1, "x"), (3, "d"), (4, "y"), (4, "y")]
    assert sorted_tuples(table.read()) == expected
    assert sorted_tuples(table.read(before="one")) == initial_rows
    assert sorted_tuples(table.summarize(F.count("*").alias("n"))) == [
        (1, 1),
        (3, 1),
        (4, 2),
    ]
    table.compact()
    assert sorted_tuples(table.read()) == expected
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1


def test_table_auto_compacts_after_write_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "WRITES_PER_COMPACTION", 2)
    for label in "abca":
        table.upsert(make_df(spark, SCHEMA, [(1, label)]), IdempotencyKey(label))
    assert [version.label for version in table.versions()] == [
        "a",
        "b",
        "compacted",
        "c",
    ]
    assert (sorted_tuples(table.read(before="c")), sorted_tuples(table.read())) == (
        [(1, "b")],
        [(1, "c")],
    )


def test_compaction_drops_old_versions_from_history(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "WRITES_PER_COMPACTION", 3)
    for key in range(9):
        table.append(make_df(spark, SCHEMA, [(key, "a")]), "daily")
    assert table.versions()[0].number > 3 and table.read().count() == 9


def test_append_with_idempotency_key_writes_batch_once(spark, table):
    for value in "ab":
        written_df = table.append(
            make_df(spark, SCHEMA, [(1, value)]), IdempotencyKey("batch-0")
        )
        assert sorted_tuples(written_df) == sorted_tuples(table.read()) == [(1, "a")]


def test_plain_label_can_be_reused(spark, table):
    for key in (1, 2):
        table.upsert(make_df(spark, SCHEMA, [(key, "a")]), "exports")
    assert sorted_tuples(table.read(), "k") == [(1,), (2,)]
    assert sorted_tuples(table.read(before="exports"), "k") == [(1,)]


def test_uncommitted_write_is_ignored(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    table.upsert(make_df(spark, SCHEMA, [(1, "half")]), "update")
    (Path(table.versions()[-1].folder) / "_SUCCESS").unlink()
    assert sorted_tuples(table.read()) == [(1, "a")]
    table.upsert(make_df(spark, SCHEMA, [(1, "whole")]), "update")
    assert sorted_tuples(table.read()) == [(1, "whole")]


def test_changeset_excludes_unchanged_rows(spark):
    existing_df = make_df(
        spark, SCHEMA, [(1, "same"), (2, "old"), (3, "gone"), (5, None)]
    )
    incoming_df = make_df(
        spark, SCHEMA, [(1, "same"), (2, None), (4, "new"), (5, None)]
    )
    actual = sorted_tuples(compute_changeset(existing_df, incoming_df, ["k"]))
    assert actual == [(2, None, False), (3, None, True), (4, "new", False)]


def test_scratch_tables_are_stored_in_checkpoint_dir_until_scope_exit(spark):
    with storage.scratch_scope():
        (df,) = run_concurrently(
            spark, lambda: storage.materialize(spark.range(3), "test")
        )
        checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING, None)
        checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(checkpoint_dir.removeprefix("file:"))
            and df.count() == 3
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_input_table_missing_schema_column_raises(spark, tmp_path):
    spark.range(1).toDF("market_id").write.parquet(str(tmp_path / "markets.parquet"))
    with pytest.raises(MissingColumnError, match="start_date"):
        InputTables(spark, tmp_path)["markets"]


def test_write_matrix_uses_local_time_and_puts_origin_first(spark, tmp_path):
    rows = [(7, midnight("2024-03-31"), 0.1 + 0.2), (7, midnight("2024-04-01"), None)]
    matrix_df = make_df(
        spark, "market_id bigint, origin timestamp, target_0 double", rows
    )
    write_matrix(matrix_df.coalesce(1), str(tmp_path / "y"), RIGA)
    assert next(tmp_path.glob("y/*.csv")).read_text().splitlines() == [
        "origin,market_id,target_0",
        "2024-03-31 00:00:00+02:00,7,0.30000000000000004",
        "2024-04-01 00:00:00+03:00,7,",
    ]
    assert sorted_tuples(read_matrix(spark, str(tmp_path / "y"))) == rows


def test_read_matrix_supports_single_series_pandas_csv(spark, tmp_path):
    (tmp_path / "y.csv").write_text(
        ",target_1,target_0\n2024-09-01 00:00:00+03:00,,5.5\n"
    )
    actual = sorted_tuples(
        read_matrix(spark, str(tmp_path / "y.csv")), "market_id", "origin", "target_0"
    )
    assert actual == [(0, midnight("2024-09-01"), 5.5)]


def test_read_matrix_matches_columns_by_name_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "origin,target_0,target_1\n2024-09-01 00:00:00+03:00,1,2\n"
    )
    (tmp_path / "b [2].csv").write_text(
        "target_1,target_0,origin\n4,3,2024-09-02 00:00:00+03:00\n"
    )
    assert sorted_tuples(read_matrix(spark, str(tmp_path)), "target_0", "target_1") == [
        (1, 2),
        (3, 4),
    ]


def test_evenly_partitioned_feed_is_not_shuffled(spark, tmp_path, capsys):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(10 * cores, numPartitions=cores).selectExpr(
        "id AS doc_id",
        "'zone' AS eic",
        "0 AS batch_seq",
        "now() AS fetched_at",
        "'' AS payload",
    )
    df.write.parquet(str(tmp_path / "dayahead_docs.parquet"))
    InputTables(spark, tmp_path)["dayahead_docs"].explain()
    assert "Exchange" not in capsys.readouterr().out
