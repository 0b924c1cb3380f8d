import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm.queries import repeated_bytes
from gridcast.llm.repeats import remove_repeats
from gridcast.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    make_documents_df,
    sorted_row_reprs,
    edge_case_rows,
    random_text,
)


def brute_force_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if ngram_counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=0, append=0))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()


def find_removed_spans_with_spark(spark, rows, *args):
    result_rows = remove_repeats(make_documents_df(spark, rows), *args).collect()
    return [
        (row.doc_id, [[*span] for span in row.removed], row.kept) for row in result_rows
    ]


@settings(max_examples=150)
@given(st.lists(st.sampled_from([0, 1, 255])), st.integers(1, 9), st.integers(1, 200))
def test_suffixes_are_sorted_up_to_given_depth(pattern, n_repeats, depth):
    text = bytes(pattern * n_repeats)
    suffixes = sort_suffixes(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize("bucket_bytes", [2 << 20, 3000])
def test_removes_repeated_passages_at_exact_byte_offsets(spark, bucket_bytes):
    passage = random_text("passage", 120)
    boundary_text = random_text("edge", 200)
    rows = [
        (n, f"{random_text(n, 3 * n)}é{passage}è{random_text(-n, 50)}")
        for n in range(25)
    ]
    rows += [
        (30, f"<{boundary_text[:400]}>"),
        (31, f"[{boundary_text[:400]}]"),
        (32, boundary_text[500:899]),
        (33, boundary_text[500:899]),
    ]
    rows += [(34, "a" * 401), (35, "b" * 400), (36, "xyz" * 900), (37, passage[:250])]
    rows += [(38, passage[250:500]), *edge_case_rows()]
    actual = find_removed_spans_with_spark(spark, rows, 400, bucket_bytes)
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        brute_force_remove_repeats(rows, 400)
    )


def test_summary_flags_only_documents_with_repeats(spark, tmp_path):
    passage = random_text("passage", 120)
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, random_text("long", 900)),
        (4, None),
    ]
    rows += [(5, passage[:399])]
    make_documents_df(spark, rows, clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = repeated_bytes(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_bytes for row in actual] == [len(text or "") for _, text in rows]
    assert [row.n_removed for row in actual] == [len(passage)] * 2 + [0] * 3
    assert [row.has_repeats for row in actual] == [True, True, False, False, False]


def test_short_repeats_in_random_text_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(120)]
    assert sorted_row_reprs(
        find_removed_spans_with_spark(spark, rows, 17)
    ) == sorted_row_reprs(brute_force_remove_repeats(rows, 17))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, random_text(0, 200))]])
def test_input_without_repeats_is_preserved(spark, rows):
    assert find_removed_spans_with_spark(spark, rows) == list(
        brute_force_remove_repeats(rows, 400)
    )
