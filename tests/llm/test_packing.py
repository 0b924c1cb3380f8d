import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from gridcast.llm.packing_plan import pack_best_fit, linear_groups, plan_layouts
from gridcast.llm.tokens import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    WordEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    make_documents_df,
    sorted_row_reprs,
    edge_case_rows,
    random_text,
)

FRAGMENTS = [*" \n\t  .,'sAé́Σ7×÷İſÀ漢😀\x1f", "  ", "word", "'ll", "<|endoftext|>"]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = WordEncoder(tokenizer.to_str(), 0)
    rng = random.Random(1)
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    groups = linear_groups({90: 1, 80: 3, 70: 1, 60: 1}, 3)
    assert groups == {90: {90: 1, 80: 1}, 80: {80: 2}, 70: {70: 1, 60: 1}}


@settings(max_examples=60)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**9)), st.integers(1, 30))
def test_plan_assigns_each_piece_exactly_once(histogram, n_groups):
    planned_counts = Counter()
    for layout in plan_layouts(histogram, 60, n_groups, 0.2):
        assert (
            0
            <= layout.free
            == 60 - sum(length * n_pieces for length, n_pieces in layout.runs)
        )
        for length, n_pieces in layout.runs:
            planned_counts[length] += n_pieces * layout.count
    assert planned_counts == histogram


def test_planner_beats_best_fit_on_worst_case_input():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert sum(layout.count for layout in pack_best_fit([], histogram, 1000)) == 1100
    assert sum(layout.count for layout in plan_layouts(histogram, 1000, 5, 0.2)) == 900


def test_packing_is_near_optimal_and_preserves_all_documents(spark):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    rng = random.Random(2)
    rows = [
        (n, random_text(n, rng.randrange(200))) for n in range(300)
    ] + edge_case_rows()
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path, 256
    ).withColumn("rank", F.lit("own"))
    packed_df = pack_pieces(pieces_df, 256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        actual.append(
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length].tolist())
        )
        assert (
            piece.start == 256 * piece.piece and piece.rank == "own" and len(ids) <= 256
        )

    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)
    assert len(sequences) <= 1.01 * sum(len(ids) for *_, ids in expected) / 256


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert pack_pieces(pieces_df).collect() == []


def test_oversized_piece_raises(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(pieces_df, 8)
