from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcast.llm.grammar import compress
from gridcast.llm.token_files import read_token_range, read_tokens, write_tokens
from gridcast.llm.tokens import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    sorted_row_reprs,
    edge_case_rows,
    random_text,
)


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), min_size=1),
    st.integers(1, 300),
    st.data(),
)
def test_grammar_decodes_any_token_range(pattern, n_repeats, data):
    ids = np.array(pattern * n_repeats, np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert compress(ids).extract(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_have_consistent_expansion_lengths():
    grammar = compress(np.array([5, 6, 7, 8] * 4096, np.uint32))
    assert len(grammar.sequence) <= 8 and len(grammar.rules) < 20
    assert (
        grammar.expansions[4:] == grammar.expansions[grammar.rules].sum(axis=1)
    ).all()


def test_compresses_repeated_passage_in_mostly_random_input():
    random_ids = np.random.default_rng(0).integers(1000, 50_000, (4, 30_000))
    ids = (
        np.hstack([random_ids, np.tile(np.arange(1000), (4, 1))])
        .ravel()
        .astype(np.uint32)
    )
    grammar = compress(ids)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < 4
    assert (
        grammar.expansions.max() == 1000 and (grammar.extract(0, len(ids)) == ids).all()
    )


def test_grammar_supports_symbols_beyond_16_bit_range():
    ids = np.tile(np.random.default_rng(0).permutation(80_000), 5).astype(np.uint32)
    grammar = compress(ids)
    assert (grammar.extract(0, len(ids)) == ids).all() and len(grammar.sequence) < len(
        ids
    ) / 10


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rows = [(n * 37 % 200, random_text(n, n)) for n in range(200)] + edge_case_rows()
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    output_dir = str(tmp_path / "token files")
    write_tokens(
        make_documents_df(spark, rows), output_dir, tokenizer_path, shard_bytes=5000
    )
    stored = read_tokens(spark, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(n, [*tokenizer.encode(text or "").ids, 0]) for n, text in rows]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)
    assert [n for n, _ in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    all_tokens = [token for _, ids in actual for token in ids]
    for start, stop in [
        (0, 1),
        (700, 30_000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
    ]:
        assert (
            read_token_range(output_dir, start, stop).tolist() == all_tokens[start:stop]
        )
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, rows), output_dir, tokenizer_path)


def test_empty_input_writes_no_tokens(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
