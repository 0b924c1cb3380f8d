import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcast.llm import edit_index, queries
from gridcast.llm.corpus import read_table
from gridcast.llm.decontamination import (
    LeakSearcher,
    LeakSettings,
    drop_contaminated,
    find_leaks,
)
from gridcast.llm.edit_index import infix_distance
from tests.llm.corpus import (
    make_documents_df,
    sorted_row_reprs,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEMS = [(n, random_text(f"item {n}", 15 + n)) for n in range(40)]
SHORT_TEXTS = st.text("abc", max_size=14).map(str.encode)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@given(SHORT_TEXTS, SHORT_TEXTS)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    prev_row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, 1):
        row = [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_byte != text_byte),
                )
            )
        prev_row = row
    assert infix_distance(pattern, text) == min(prev_row)


def test_meets_target_recall_on_edited_items(spark):
    rng, rows = random.Random(0), []
    for n in range(400):
        chars = list(BENCHMARK_ITEMS[n % 40][1])
        for _ in range(len(chars) // 20):
            pos, (n_deleted, n_inserted) = rng.randrange(len(chars)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            chars[pos : pos + n_deleted] = rng.choices(chars, k=n_inserted)
        rows.append((n, f"{random_text(n, 40)} {''.join(chars)} {random_text(-n, 40)}"))
    result = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    assert all(leak.item_id == row.doc_id % 40 for row in result for leak in row.leaks)
    assert sum(len(row.leaks) for row in result) >= 0.9 * len(rows)


def test_finds_items_truncated_or_edited_at_both_ends(spark):
    # The corrupted quotes are synthetic.
    quotes = [text[4:-4] for _, text in BENCHMARK_ITEMS] + [
        f"xxxx{text[4:-4]}xxxx" for _, text in BENCHMARK_ITEMS
    ]
    rows = [
        (n, f"{random_text(n, 40)} {quote} {random_text(-n, 40)}")
        for n, quote in enumerate(quotes)
    ]
    result = (
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in result] == [
        [n % 40] for n, _ in rows
    ]
    assert {(row.leaks[0].edits, row.leaks[0].word) for row in result[40:]} == {(8, 40)}


@pytest.mark.parametrize("rate", [0.1, 0.15])
def test_finds_all_matches_within_max_edit_rate(spark, rate):
    # The corrupted quotes are synthetic. Half of them have evenly spaced edits.
    rng, rows = random.Random(0), []
    for n in range(400):
        chars = list(BENCHMARK_ITEMS[n % 40][1])
        length, n_edits = len(chars), int(rate * len(chars))
        evenly_spaced = [length * step // n_edits for step in range(n_edits)]
        for pos in sorted(
            evenly_spaced if n < 200 else rng.sample(range(length), n_edits),
            reverse=True,
        ):
            chars[pos] = rng.choice(
                ["", "x", f"x{chars[pos]}"][" " in chars[pos - 1 : pos + 2] :]
            )
        rows.append((n, f"{random_text(n, 40)}{''.join(chars)}{random_text(-n, 40)}"))
    result = (
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in result] == [
        [n % 40] for n, _ in rows
    ]


@pytest.mark.parametrize("rate", [0, 0.15, 0.4, 0.9])
def test_search_matches_brute_force(monkeypatch, rate):
    for name in ("_SECTION_BYTES", "_BYTES_AT_ONCE", "_HITS_AT_ONCE"):
        monkeypatch.setattr(edit_index, name, 50)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(150))) for _ in range(40)] + [
        "",
        "a" * 99,
    ]
    items = [text[rng.randrange(9) :] + "b" for text in texts] + [
        "a" * 30,
        texts[0] + texts[1],
    ]
    items = [
        "".join(c for c in item if rng.random() > 0.1).encode() or b"c"
        for item in items
    ]
    result = (
        LeakSearcher(list(range(len(items))), items, rate)
        .search(pa.array(texts))
        .to_pylist()
    )
    for text, leaks in zip(texts, result):
        distances = enumerate(infix_distance(item, text.encode()) for item in items)
        expected = {n: edits for n, edits in distances if edits <= rate * len(items[n])}
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 5000])
def test_drops_only_contaminated_documents(spark, block_bytes):
    item = BENCHMARK_ITEMS[7][1]
    cjk_item = "這是一個為了測試而編造的句子沒有任何空格"
    contaminated = [
        (1, item),
        (2, f"x {item.upper().replace(' ', ',  ')}!"),
        (None, f"glued{item} y"),
    ]
    contaminated += [
        (3, f"前文{cjk_item}後文"),
        (4, f"{random_text(0, 30_000)} {item}"),
        contaminated[0],
    ]
    clean = [(5, item[:70]), (6, item[70:]), (7, "yes"), *edge_case_rows()]
    items = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[7],
            (None, cjk_item),
            (50, None),
            (51, ""),
            (52, "yes"),
        ],
    )
    settings = LeakSettings(block_bytes=block_bytes)
    result = drop_contaminated(
        make_documents_df(spark, contaminated + clean), items, settings
    )
    assert sorted_row_reprs(result.collect()) == sorted_row_reprs(
        make_documents_df(spark, clean).collect()
    )


def test_sample_corpus_leaks_match_substring_search(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    items, docs = (
        read_table(spark, folder, name).collect() for name in ("benchmark", "documents")
    )
    expected = {
        doc.doc_id: [item.item_id for item in items if item.text in doc.text]
        for doc in docs
    }
    assert (
        dict(queries.benchmark_leaks(spark, folder)["doc_id", "item_ids"].collect())
        == expected
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        )
        .first()
        .leaks
        == []
    )
