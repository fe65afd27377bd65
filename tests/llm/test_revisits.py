"""Tests for revisit resolution, using synthetic WARC records."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df
from tests.support import sort_rows, collect_rows, table
from wattledger.llm.revisits import resolve_revisits
from wattledger.llm.warc import normalize_url, parse_records

START = datetime(2026, 1, 1)
PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
TAG = 'ETag: "1"'
DATE = "Last-Modified: Mon, 01 Dec 2025 00:00:00 GMT"


def make_warc_record(
    warc_type, record_id, url, offset_seconds, status, headers, body=b"", extra=""
) -> tuple[bytes]:
    http_block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_date = (
        "never"
        if offset_seconds is None
        else (START + timedelta(seconds=offset_seconds)).isoformat()
    )
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nwarc-record-id: {record_id}\r\nWARC-Date: {warc_date}Z\r\n"
        f"WARC-Target-URI: {url}\r\n{extra}Content-Length: {len(http_block)}\r\n\r\n"
    )
    return (warc_header.encode() + http_block + b"\r\n\r\n",)


def make_response(
    record_id, url, offset_seconds, *headers, status=200, body=None, extra=""
):
    return make_warc_record(
        "response",
        record_id,
        url,
        offset_seconds,
        status,
        headers,
        body or record_id.encode(),
        extra,
    )


def make_revisit(
    record_id, url, offset_seconds, *headers, profile="server-not-modified"
):
    return make_warc_record(
        "revisit",
        record_id,
        url,
        offset_seconds,
        304,
        headers,
        extra=f"{PROFILE_HEADER_PREFIX}{profile}\r\n",
    )


def resolve(spark, records):
    parsed_df = parse_records(create_documents_df(spark, records, "record binary"))
    conflicting_columns = dict.fromkeys(
        ["url", "capture", "outcome", "salt", "slice"], F.lit("extra")
    )
    return resolve_revisits(parsed_df.withColumns(conflicting_columns)).toArrow()


def test_resolves_outcomes_headers_and_payloads(spark):
    body = bytes(range(256)) * 8000 + b"\r\n\r\nend"
    original_headers = [
        TAG,
        "Content-Type: image/png",
        "cache-control: no-cache,",
        "\tprivate",
        "Vary: A",
    ]
    cache_headers = ["Cache-Control: a", "Cache-Control: b"]
    revisit_headers = [
        TAG,
        "Content-Type: text/plain",
        "Set-Cookie: a=b",
        *cache_headers,
    ]
    records = [
        *[make_response("a1", "http://a/", 10, *original_headers, body=body)] * 2,
        make_response("error", "http://a/", 11, TAG, status=500),
        make_response("cut", "http://a/", 12, TAG, extra="WARC-Truncated: length\r\n"),
        make_response("undated", "http://a/", None, TAG),
        *[
            make_revisit(
                "merged", "<HTTP://A:80?utm_source=x#top>", 20, *revisit_headers
            )
        ]
        * 2,
        make_revisit("same instant", "http://a/", 10, TAG),
        make_revisit("weak", "http://a/", 21, 'ETag: W/"1"'),
        make_revisit("other tag", "http://a/", 22, 'ETag: "2"'),
        make_revisit("only a date", "http://a/", 23, DATE),
        make_revisit(
            "by digest", "http://a/", 24, TAG, profile="identical-payload-digest"
        ),
        make_response("b1", "http://b/é", 10, TAG),
        make_response("b2", "http://b/é", 10, 'ETag: W/"1"', DATE),
        make_revisit("strong", "http://b/é", 20, TAG, DATE),
        make_revisit("", "http://b/é", 21, DATE),
        make_revisit("other date", "http://b/é", 22, "Last-Modified: later"),
        make_revisit("unknown", "http://c/", 20, TAG),
        make_revisit("no url", "", 20, TAG),
        make_revisit("no date", "http://a/", None, TAG),
        *[(None,), (b"",), (b"\xff not a record",)],
    ]
    result = resolve(spark, records)
    assert collect_rows(
        result, "record_id", "original_id", "outcome", "payload"
    ) == sort_rows(
        [
            *[("merged", "a1", "resolved", body)] * 2,
            ("same instant", None, "no_earlier_response", None),
            ("weak", "a1", "resolved", body),
            ("other tag", "a1", "etag_mismatch", None),
            ("only a date", "a1", "no_validator", None),
            ("strong", "b2", "etag_mismatch", None),
            (None, "b2", "resolved", b"b2"),
            ("other date", "b2", "last_modified_mismatch", None),
            ("unknown", None, "no_earlier_response", None),
            ("no url", None, "invalid_record", None),
            ("no date", None, "invalid_record", None),
        ]
    )
    merged_headers = ["Content-Type: image/png", "Vary: A", TAG, *cache_headers]
    assert dict(collect_rows(result, "record_id", "headers"))["merged"] == "\r\n".join(
        merged_headers
    )


def test_as_of_join_matches_brute_force_when_skewed_url_spans_partitions(any_size):
    rng = random.Random(0)
    urls = [f"http://{host}/" for host in "abhhhhhhz"]
    revisits = [(f"v{n}", rng.choice(urls), rng.randrange(900)) for n in range(3000)]
    responses = [*revisits[:12], ("early", "http://h/", 5)]
    records = [make_response(*r, TAG) for r in responses] + [
        make_revisit(*r, TAG) for r in revisits
    ]
    expected = []
    for record_id, url, revisit_ts in revisits:
        earlier_responses = [
            (ts, response_id)
            for response_id, response_url, ts in responses
            if response_url == url and ts < revisit_ts
        ]
        expected.append(
            (
                record_id,
                max(earlier_responses)[1].encode() if earlier_responses else None,
            )
        )
    assert collect_rows(
        resolve(any_size, records), "record_id", "payload"
    ) == sort_rows(expected)


def test_normalizes_urls(spark):
    cases = [
        (
            " HTTPS://user:made-up@A.Test:443/A/b?z=1&gclid=3&a=2&#x",
            "https://a.test/A/b?a=2&z=1",
        ),
        ("http://example.com:443?", "http://example.com:443/"),
        ("http://example.com/?q=what?", "http://example.com/?q=what?"),
        *((url, None) for url in ("example.com/a", "http://", "", None)),
    ]
    urls_df = table(spark, "url string", [case[:1] for case in cases])
    assert collect_rows(
        urls_df.select("url", normalize_url(F.col("url")))
    ) == sort_rows(cases)


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).num_rows == 0
