import pytest

import corpus_pipeline
from tests.llm.corpus import edge_case_rows, random_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
BENCHMARK_ITEM = random_text("item", 40)


def write_tables(spark, output_dir, texts, labels):
    doc_rows = [
        (doc_id, text, None, "web", len(text or ""), "own") for doc_id, text in texts
    ]
    for name, rows, schema in (
        ("documents", doc_rows, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    # The insults and the secret token are synthetic test data.
    toxic_rows = [(n, f"{random_text(n, 50)} zorgle idiot") for n in range(30)]
    clean_rows = [(n, random_text(n, 200)) for n in range(30, 200)]
    dirty_rows = [
        (300, clean_rows[0][1]),
        (301, f"{clean_rows[1][1]} more"),
        (302, f"see {BENCHMARK_ITEM}"),
    ]
    dirty_rows += [(303, "a token = 'abcdefghijklmnop' z")]
    labels = [(n, int(n < 30)) for n in range(0, 200, 2)]
    write_tables(
        spark, tmp_path, toxic_rows + clean_rows + dirty_rows + edge_case_rows(), labels
    )

    docs_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        dropped_ids[name] = {
            row[0]
            for row in previous_df[["doc_id"]].subtract(docs_df[["doc_id"]]).collect()
        }
        assert name == "packing" or docs_df.dtypes == previous_df.dtypes
    assert list(dropped_ids.values()) == [
        set(range(30)),
        {300, 301},
        {302},
        set(),
        set(),
    ]
    masked = previous_df.filter("doc_id = 303").first()
    assert (masked.text, masked.n_chars, masked.score) == (
        "a token = '[SECRET]' z",
        22,
        "own",
    )


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(row.doc_id, row.length, row.offset) for row in pieces] == [
        (1, 1, 0)
    ] * len(texts)
