import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries, warc
from gridcast.llm.warc_records import format_record, parse_records
from tests.llm.corpus import sorted_row_reprs, random_text

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "https://a.example/x?q=1", "<p>é\r\n\r\nWARC/1.1\r\n</p>"),
    (2, "http://b.example/ü\r\nWARC-Type: forged", "same"),
    (3, None, "same"),
    (3, None, "same"),
    (None, "http://c.example", "same"),
    (4, "junk", None),
    (5, "", ""),
    (6, "http://d.example/", random_text(0, 200_000)),
]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    pages_df = spark.createDataFrame(PAGES, SCHEMA).withColumn("digest", F.lit("own"))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = max(
            n for n, _, other_html in PAGES if (other_html or "") == (html or "") and n
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref, 1))
    actual = queries.archived_captures(spark, str(tmp_path)).drop("url").collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


def test_writes_standard_gzip_with_deduplicated_payloads(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://a.example/", "<b>twin</b>") for n in range(9)], SCHEMA
    )
    warc.write_pages(pages_df, str(tmp_path))
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        warc_bytes.count(b"WARC/1.1\r\n") == 27
        and warc_bytes.count(b"<b>twin</b>") == 1
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    assert [row.content.payload for row in captures] == [b"<b>twin</b>"] * 9


def test_resolves_record_references_in_both_directions_and_across_files(
    spark, tmp_path
):
    def make_record(record_id, warc_type, concurrent_to=None, **extra_headers):
        headers = {
            "WARC-Record-ID": record_id,
            "warc-type": warc_type,
            "WARC-Concurrent-To": concurrent_to,
            **extra_headers,
        }
        return format_record(headers, record_id.encode())

    plain_records = [
        make_record("a", "response", "a-req"),
        make_record("b", "response"),
        make_record("x", "warcinfo"),
    ]
    plain_records += [
        make_record("c", "revisit", **{"WARC-Refers-To": "gone"}),
        make_record("y", "request", "gone"),
    ]
    gzip_records = [
        make_record("a-req", "request"),
        make_record("a-meta", "metadata", "a-req"),
    ]
    gzip_records += [
        make_record("b-req", "request", "\r\n b"),
        make_record("b-meta", "metadata", "b-req"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    actual_df = captures_df.select(
        "record_id", "requests.record_id", "metadata.record_id", "content.payload"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("a", ["a-req"], ["a-meta"], b"a"),
        ("b", ["b-req"], ["b-meta"], b"b"),
        ("c", [], [], None),
    ]


def test_truncated_file_raises():
    with pytest.raises(ValueError, match="some.warc is cut off"):
        list(
            parse_records(
                io.BytesIO(format_record({}, b"0123456789")[:-8]), "some.warc"
            )
        )


def test_empty_input_returns_no_captures(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert (
        warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect() == []
    )
