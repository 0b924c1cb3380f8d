"""Tests for toxicity classification. The insults in this file are synthetic test data."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries
from gridcast.llm.corpus import read_table
from gridcast.llm.label_model import fit_label_model
from gridcast.llm.terms import TermFeatures, select_covering_terms
from gridcast.llm.toxicity import ToxicitySettings, train_toxicity
from tests.llm.corpus import (
    make_documents_df,
    sorted_row_reprs,
    edge_case_rows,
    random_text,
)


def test_label_model_estimates_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.01, 0.02, 0.05, 0.01, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(votes)) < 0.95)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.1
    actual = spark.range(64).select(model.posterior_column(F.col("id"))).collect()
    expected = model.posterior(np.arange(64)[:, None] >> np.arange(6) & 1)
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_classifier_learns_term_not_covered_by_labelling_functions(spark):
    insults = list(combinations(["Idiot!", "scum", "pathetic", "shut up,", "hate"], 2))
    toxic_rows = [
        (n, f"{random_text(n, 40)} {' '.join(insults[n % 10])} zorgle")
        for n in range(80)
    ]
    clean_rows = [(n, random_text(n, 40)) for n in range(80, 500)] + edge_case_rows()
    model = train_toxicity(make_documents_df(spark, toxic_rows + clean_rows))
    toxic_eval_rows = [(1, f"{random_text('long', 30_000)} ZORGLE."), *toxic_rows]
    filtered_df = model.drop_toxic(
        make_documents_df(spark, toxic_eval_rows + clean_rows)
    )
    assert sorted_row_reprs(filtered_df.collect()) == sorted_row_reprs(
        make_documents_df(spark, clean_rows).collect()
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    duplicate_rows = [
        (n, f"blarg {random_text('copied', 200)} {n % 50}") for n in range(2000)
    ]
    toxic_rows = [(n, f"{random_text(n, 40)} zorgle") for n in range(2000, 2020)]
    clean_rows = [(n, random_text(n, 40)) for n in range(2020, 2400)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 2020)) for n in range(2400)], ["doc_id", "toxic"]
    )
    docs_df = make_documents_df(spark, duplicate_rows + toxic_rows + clean_rows)
    model = train_toxicity(docs_df, labels_df, ToxicitySettings(sample_toxic=25))
    filtered_rows = model.drop_toxic(
        make_documents_df(spark, toxic_rows + clean_rows)
    ).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [n for n, _ in clean_rows]


def test_repeated_stem_feature_requires_minimum_density():
    filler = random_text("filler", 990)
    texts = [
        "zorgle",
        "zorgle Zorgs",
        f"zorgle zorgs {filler}",
        f"{'zorgs ' * 4}{filler}",
        "",
    ]
    assert TermFeatures.of(pa.array(texts), ["zorg**"]).rows.tolist() == [1, 3]


def test_term_selection_skips_redundant_cooccurring_term():
    toxic_texts = ["zorgle"] * 20 + ["zorgle teapot"] * 8 + ["blarg"] * 4
    texts = toxic_texts + ["kettle"] * 300
    vocabulary = ["teapot", "kettle", "blarg", "zorgle"]
    targets = (np.arange(len(texts)) < len(toxic_texts)).astype(float)
    selected_indices = select_covering_terms(
        TermFeatures.of(pa.array(texts), vocabulary), targets, 0.7, 9.0
    )
    assert [vocabulary[index] for index in selected_indices] == ["zorgle", "blarg"]


def test_classifier_predicts_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, input_dir)
    rows = (
        scores_df.join(read_table(spark, input_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in rows)
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.003


@pytest.mark.parametrize("rows", [[], edge_case_rows()])
def test_scores_are_low_without_toxic_training_examples(spark, rows):
    labels = [(None, 1), (1000, None), (1001, 0), (1001, 0), (77, 1)]
    model = train_toxicity(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, ["doc_id", "toxic"]),
    )
    scores = [
        row.score
        for row in model.score(make_documents_df(spark, edge_case_rows())).collect()
    ]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores
    )
