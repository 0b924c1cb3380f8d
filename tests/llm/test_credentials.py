"""Tests for credential scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from gridcast.llm import queries
from gridcast.llm.credentials import redact_credentials, scan_credentials
from tests.llm.corpus import make_documents_df, sorted_row_reprs, edge_case_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
FRAGMENTS = [
    ACCESS,
    "AKIA12",
    HEX,
    HEX[:9],
    "Token",
    "api_KEY",
    "secret",
    *" =:\"'\n😀éx",
    " = ",
]


def test_strong_findings_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(300)]
    rows += [
        *edge_case_rows(),
        rows[0],
        (1, rows[2][1]),
        (None, rows[3][1]),
        (9000, f"{HEX} " * 5000),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(STRONG_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = (sum(span[1] == rank for span in spans) for rank in range(3))
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result = queries.credential_spans(spark, str(tmp_path)).drop("spans")
    assert sorted_row_reprs(result.collect()) == sorted_row_reprs(expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f"😀 user=alice Token = '{HEX}'")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    (result,) = queries.credential_spans(spark, str(tmp_path)).collect()
    assert result.spans == "linked_account:7:12,assign:13:38,hex:22:38"
    assert result.base_sha256 == hashlib.sha256(b"assign:13:38,hex:22:38").hexdigest()


def test_weak_candidates_require_nearby_complementary_match(spark):
    key = "Zm9yVGVzdHNPbmx5" * 2 + "Ab/3Cd+4"
    cases = {
        "password=hunter2": [],
        "user=alice host=db.example": [],
        "password=hunter2 token=abcd": [],
        "user=alice\n \npassword=hunter2": [],
        "user=alice" + " " * 192 + "password=hunter2": [],
        "user=alice" + " " * 191 + "password=hunter2": ["alice", "hunter2"],
        "redis://db.example:6379\npasswd: 'abcd'": ["redis://db.example:6379", "abcd"],
        key: [],
        f"😀 {ACCESS} {key}": [ACCESS, key],
    }
    result = scan_credentials(
        make_documents_df(spark, list(enumerate(cases)))
    ).collect()
    assert {
        row.text: [row.text[finding.start : finding.end] for finding in row.findings]
        for row in result
    } == cases


def test_redaction_merges_overlaps_and_preserves_other_data(spark):
    docs = make_documents_df(
        spark,
        [(1, f'é token="{HEX}-x{HEX}" and {ACCESS}.'), (2, HEX), *edge_case_rows()],
    )
    redacted = redact_credentials(docs)
    expected = [
        (1, 'é token="[SECRET]" and [SECRET].'),
        (2, "[SECRET]"),
        *edge_case_rows(),
    ]
    assert redacted.columns == docs.columns
    assert sorted_row_reprs(redacted.collect()) == sorted_row_reprs(
        make_documents_df(spark, expected).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_credentials(make_documents_df(spark, [])).collect() == []


def test_redacts_all_hashes_in_long_log(spark):
    # The hashes are synthetic. The second text ends with a finding, exactly on a page boundary.
    lines = [f"{'😀' * (n % 7)}ü {{}}\r\n" for n in range(60_000)]
    templates = ["".join(lines), "😀" * 992 + "{}", "{}" + "z" * 2000]
    rows = [(n, text.replace("{}", "0123abcd" * 4)) for n, text in enumerate(templates)]
    redacted = (
        redact_credentials(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(redacted) == {
        n: text.replace("{}", "[SECRET]") for n, text in enumerate(templates)
    }
