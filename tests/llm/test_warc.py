"""WARC revisits resolve to the correct response payload and headers. All records are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from ledgersift.llm.warc import canonicalize_url, parse_records, resolve_revisits
from ledgersift.runtime import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_clashing_columns

REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
MONDAY, TUESDAY = (
    f"Last-Modified: {day} Jan 2024 00:00:00 GMT" for day in ("Mon, 01", "Tue, 02")
)


def record(
    warc_type, record_id, host, minute, status, headers, payload=b"", extra=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"Content-Length: {len(block)}",
    ]
    if host is not None:
        fields.append(f"WARC-Target-URI: http://{host}")
    if minute is not None:
        fields.append(f"WARC-Date: 2024-02-01T{minute // 60:02}:{minute % 60:02}:00Z")
    return (
        "\r\n".join(["WARC/1.1", *fields, *extra, "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def response(
    record_id, host, minute, *headers, status=200, payload=None, extra=()
) -> bytes:
    payload = record_id.encode() if payload is None else payload
    return record("response", record_id, host, minute, status, headers, payload, extra)


def revisit(record_id, host, minute, *headers, profile="server-not-modified") -> bytes:
    return record(
        "revisit",
        record_id,
        host,
        minute,
        304,
        headers,
        extra=[REVISIT_PROFILE_PREFIX + profile],
    )


def resolved(spark, *records):
    raw_df = create_small_dataframe(
        spark, [(record,) for record in records], "record binary"
    )
    return resolve_revisits(
        with_clashing_columns(parse_records(raw_df)).withColumn("url", lit(1))
    )


def test_canonicalizes_urls(spark):
    cases = [
        ("<HTTP://Example.ORG:80>", "http://example.org/"),
        (
            "https://example.org:443/A?z=1&utm_source=x&a=2#top",
            "https://example.org/A?a=2&z=1",
        ),
        ("https://Me@example.org:80/a/?", "https://Me@example.org:80/a/"),
        (
            "http://example.org/%7e/%41%2f%zz%?q=%c3%a9",
            "http://example.org/~/A%2F%zz%?q=%C3%A9",
        ),
        ("http://example.org/a/b/../c/./d/%2E%2e", "http://example.org/a/c/"),
        ("http://example.org/../../a//.b/..c", "http://example.org/a//.b/..c"),
        ("dns:example.org", None),
        (None, None),
    ]
    urls_df = create_small_dataframe(spark, [case[:1] for case in cases], "url string")
    assert_rows_equal(urls_df.select("url", canonicalize_url(col("url"))), cases)


def test_selects_latest_eligible_response_and_checks_validators(spark):
    etag = 'ETag: "1"'
    resolved_df = resolved(
        spark,
        response("old", "a", 1, 'ETag: "0"'),
        response("full", "a", 2, etag, MONDAY),
        response("error", "a", 3, etag, status=500),
        response("cut", "a", 4, etag, extra=["WARC-Truncated: length"]),
        response("ends early", "a", 4, etag, payload=b"x" * 50)[:-20],
        response("same time", "a", 5, etag),
        revisit("weak", "A:80/#x", 5, 'etag: W/"1"', TUESDAY),
        revisit("by date", "a", 5, MONDAY),
        revisit("stale", "a", 5, 'ETag: "0"', MONDAY),
        revisit("other date", "a", 5, TUESDAY),
        revisit("bare", "a", 5),
        revisit("early", "a", 0, etag),
        revisit("elsewhere", "b", 5, etag),
        revisit("by digest", "a", 5, etag, profile="identical-payload-digest"),
    )
    assert_rows_equal(
        resolved_df.select("record_id", "outcome", "response_id", "payload"),
        [
            ("weak", "resolved", "full", b"full"),
            ("by date", "resolved", "full", b"full"),
            ("stale", "validator_mismatch", "full", None),
            ("other date", "validator_mismatch", "full", None),
            ("bare", "no_validator", "full", None),
            ("early", "no_response", None, None),
            ("elsewhere", "no_response", None, None),
        ],
    )


def test_updates_only_permitted_headers(spark):
    stored_headers = [
        "Content-Type: text/html",
        "Content-Length: 1",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Content-Type: x",
        "VARY: c,",
        " d",
        "Connection: close, X-Hop",
    ]
    resolved_df = resolved(
        spark,
        response("r", "a", 1, 'ETag: "1"', *stored_headers),
        revisit(
            "v",
            "a",
            2,
            'ETag: "1"',
            *revisit_headers,
            "X-Hop: new",
            "Link: <x>",
            "Link: <y>",
        ),
    )
    assert [f"{name}: {value}" for name, value in resolved_df.first().headers] == [
        *("content-type: text/html", "content-length: 1", "x-hop: old"),
        *('etag: "1"', "vary: c, d", "link: <x>", "link: <y>"),
    ]


def test_handles_edge_case_records(spark):
    binary = bytes(range(256)) * 8000 + b"\r\n\r\n\xff"
    records = [
        *[
            response("r1", "a", 1, MONDAY),
            response("r2", "a", 1, MONDAY, payload=binary),
        ]
        * 2,
        *[revisit("twice", "a", 2, MONDAY)] * 2,
        *(
            response("empty", "b", 1, MONDAY, payload=b""),
            revisit("of empty", "b", 2, MONDAY),
        ),
        *(response("r3", None, 1, MONDAY), revisit("no url", None, 2, MONDAY)),
        *(response("r4", "a", None, MONDAY), revisit("no time", "a", None, MONDAY)),
        *(None, b"", b"\xff\xfe not a record"),
    ]
    expected = [
        ("twice", binary),
        ("of empty", b""),
        ("no url", None),
        ("no time", None),
    ]
    assert_rows_equal(
        resolved(spark, *records).select("record_id", "payload"), expected
    )
    assert resolved(spark).isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
def test_resolves_revisits_with_skewed_urls(spark):
    rng = random.Random(1)
    visits = [
        (rng.randrange(900), f"{i:04}", rng.choice([0, i % 30])) for i in range(1500)
    ]
    responses, revisits = visits[:100], visits[100:]
    resolved_df = resolved(
        spark,
        *(
            response(record_id, host, minute, MONDAY)
            for minute, record_id, host in responses
        ),
        *(
            revisit(record_id, host, minute, MONDAY)
            for minute, record_id, host in revisits
        ),
    )
    expected = [
        (
            record_id,
            max(
                (r for r in responses if r[2] == host and r[0] < minute),
                default=(0, None),
            )[1],
        )
        for minute, record_id, host in revisits
    ]
    assert_rows_equal(
        resolved_df.select("record_id", col("payload").cast("string")), expected
    )
