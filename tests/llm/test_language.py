import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries
from gridcast.llm.byte_cnn import ByteCNN
from gridcast.llm.corpus import read_table
from gridcast.llm.language import LanguageSettings, train_identifier
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text

OTHER_SYLLABLES = "zy ff qé wh xo ch".split()


def test_gradients_match_finite_differences():
    untrained = ByteCNN.untrained(3, (1, 3), 2, 4, seed=0)
    network = ByteCNN(*(array.astype(float) for array in vars(untrained).values()))
    windows = np.random.default_rng(0).integers(0, 257, (6, 12))
    classes = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, classes)
    ):
        max_grad_idx = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_idx] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_grad_idx], rel=0.02
        )
        weights.flat[max_grad_idx] -= 1e-3


def test_predicts_language_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    ground_truth = read_table(spark, folder, "documents")
    rows = (
        queries.document_languages(spark, folder).join(ground_truth, "doc_id").collect()
    )
    assert len(rows) == ground_truth.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_predict_uses_full_text_and_handles_edge_cases(spark):
    training_rows = [(random_text(n, 60), "aa") for n in range(40)] + [
        (None, "cc"),
        ("123", "cc"),
        ("x", None),
    ]
    training_rows += [(random_text(n, 60, OTHER_SYLLABLES), "bb") for n in range(40)]
    training_df = spark.createDataFrame(training_rows, "text string, lang string")
    identifier = train_identifier(training_df, LanguageSettings(steps=60))
    mixed_language_text = (
        random_text(1, 300) + " " + random_text(2, 900, OTHER_SYLLABLES)
    )
    rows = [(1, mixed_language_text), (2, "12 + 3"), *edge_case_rows()]
    result = identifier.predict(make_documents_df(spark, rows)).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in result}
    assert identifier.languages == ("aa", "bb") and len(result) == len(rows)
    assert [lang_by_id[n] for n in (1, 1004, 2, 1000, 1001, 1002)] == [
        "bb",
        "aa",
        *["und"] * 4,
    ]
    assert all(0 <= row.score <= 1 and row.fields == "own" for row in result)
    assert identifier.predict(make_documents_df(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    identifier = train_identifier(
        make_documents_df(spark, []).withColumn("lang", F.lit("aa"))
    )
    result = identifier.predict(make_documents_df(spark, [(1, "words")])).first()
    assert (result.lang_pred, result.score) == ("und", 0)
