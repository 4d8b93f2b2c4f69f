"""Tests for WARC round trips and for reading handcrafted archives, some deliberately corrupted."""

import gzip
from datetime import UTC, datetime

import pytest

from doseledger.llm.warc import read_archives, resolve_revisits, write_archives
from doseledger.llm.warc_records import (
    CorruptRecordError,
    iter_records,
    extract_response_payload,
)
from doseledger.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.plans import intercept_plans

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: test\r\n\r\n"
)


def make_warc_record(block, **headers):
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_warc_segments(record_id, block, size, total_length=None):
    first, *rest = (block[start : start + size] for start in range(0, len(block), size))
    yield make_warc_record(
        first, Type="response", Record_ID=record_id, Segment_Number=1
    )
    for number, segment in enumerate(rest, 2):
        length_header = (
            {"Segment_Total_Length": total_length or len(block)}
            if number > len(rest)
            else {}
        )
        yield make_warc_record(
            segment,
            Type="continuation",
            Segment_Origin_ID=record_id,
            Segment_Number=number,
            **length_header,
        )


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"4;name=value\r\n0\r\n\r\r\nA \r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert (
        extract_response_payload(CHUNKED_RESPONSE_HEADER + body) == b"0\r\n\r0123456789"
    )
    assert extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"x\r\n", b"-1\r\n"]
)
def test_rejects_invalid_chunk_framing(body):
    with pytest.raises(CorruptRecordError):
        extract_response_payload(CHUNKED_RESPONSE_HEADER + body)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_payloads_round_trip_when_segments_span_files(spark, table, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "é😀" * 400,
        random_text(0, 3000),
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (None, "http://example.org/é\r\nWARC-Type: forged", "a"),
        (90, None, "b"),
        rows[-1],
    ]
    archive_dir = tmp_path / "archives"
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    pages = table(f"{PAGE_SCHEMA}, payload int, key int, identity int", rows)
    write_archives(
        pages,
        str(archive_dir),
        segment_bytes=150,
        chunk_bytes=7,
        records_per_file=9,
        captured_at=captured_at,
    )
    raw_records = [
        record
        for path in archive_dir.glob("*.warc.gz")
        for record in iter_records(path.read_bytes())
    ]
    assert (
        sum(headers["warc-type"] == "continuation" for headers, _ in raw_records) > 200
    )

    sanitized_urls = {
        None: "http://example.org/%C3%A9%0D%0AWARC-Type:%20forged",
        90: "about:blank",
    }
    records = read_archives(spark, str(archive_dir))
    assert_rows(
        records.selectExpr(
            "bigint(page_id)", "url", "payload", "problem", "captured_at"
        ),
        [
            (
                page_id,
                sanitized_urls.get(page_id, url),
                (text or "").encode(),
                None,
                "2026-01-02T00:00:00Z",
            )
            for page_id, url, text in rows
        ],
    )


def test_record_over_16_mb_is_valid_gzip(spark, tmp_path):
    pages = spark.range(0, 2, 1, 1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 17e6) AS html"
    )
    write_archives(
        pages, str(tmp_path / "large"), segment_bytes=1 << 30, chunk_bytes=1 << 30
    )
    (archive,) = (tmp_path / "large").glob("*.warc.gz")
    blocks = [block for _, block in iter_records(gzip.decompress(archive.read_bytes()))]
    assert [len(extract_response_payload(block)) for block in blocks] == [
        17_000_000
    ] * 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_long_duplicate_payloads_become_revisits_of_max_page_id(spark, table, tmp_path):
    long_html, short_html = "é" * 500, "a" * 999
    rows = [(page_id, "u", long_html) for page_id in [None, *range(600), 599]]
    rows += [
        (700, "u", short_html),
        (701, "u", short_html),
        (702, "u", long_html + "!"),
    ]
    write_archives(table(PAGE_SCHEMA, rows), str(tmp_path / "out"), segment_bytes=400)
    records = materialize(read_archives(spark, str(tmp_path / "out")))
    resolved = resolve_revisits(records, "page_id", "payload")
    assert_rows(
        resolved.selectExpr("bigint(page_id)", "record_type", "revisited.*"),
        [
            (page_id, "revisit", "599", long_html.encode())
            for page_id in [None, *range(599)]
        ]
        + [(page_id, "response", None, None) for page_id in (599, 599, 700, 701, 702)],
    )


def test_reports_corrupt_records_without_losing_valid_records(spark, tmp_path):
    block = CHUNKED_RESPONSE_HEADER + b"1a\r\nabcdefghijklmnopqrstuvwxyz\r\n0\r\n\r\n"
    valid, missing_middle, missing_first, missing_last = (
        list(make_warc_segments(record_id, block, 8)) for record_id in "abcd"
    )
    first = [
        *valid[::-2],
        *missing_middle[:3],
        *missing_middle[4:],
        *missing_first[1:],
        *missing_last[:-1],
    ]
    second = [
        *valid[-2::-2],
        valid[3],
        *make_warc_segments("e", block, 8, total_length=5),
    ]
    second += [
        *make_warc_segments("f", block, 50),
        list(make_warc_segments("f", block.upper(), 50))[1],
    ]
    second += [
        make_warc_record(block, Record_ID="g", Payload_Digest="sha1:AAAA"),
        make_warc_record(CHUNKED_RESPONSE_HEADER, Record_ID="h"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(block, Record_ID="i") + make_warc_record(block)[:-20]
    )
    expected_problems = dict.fromkeys("bcdf", "missing segments") | {
        "e": "wrong total length",
        "g": "wrong payload digest",
        "h": "broken chunk framing",
        None: "unreadable archive",
    }
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [(record_id, b"abcdefghijklmnopqrstuvwxyz", None) for record_id in "ai"]
        + [
            (record_id, None, problem)
            for record_id, problem in expected_problems.items()
        ],
    )


def test_reports_invalid_content_length_and_reads_archives_once(
    spark, tmp_path, monkeypatch
):
    valid = make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nfine")
    for length in (10**15, 10**9, -1):
        corrupt = valid.replace(b"Length: 23", b"Length: %d" % length)
        (tmp_path / f"{length}.warc.gz").write_bytes(
            gzip.compress(valid + corrupt + valid)
        )
    plans = []
    intercept_plans(monkeypatch, plans.append)
    records = read_archives(spark, str(tmp_path)).select("payload", "problem")
    assert_rows(records, [(b"fine", None), (None, "unreadable archive")] * 3)
    assert "".join(plans).count("read_parts(") == 1


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    write_archives(table(PAGE_SCHEMA, []), str(tmp_path / "empty"))
    assert resolve_revisits(
        read_archives(spark, str(tmp_path / "empty")), "payload"
    ).isEmpty()
