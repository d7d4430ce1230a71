"""Tests for reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from macroloom.llm import queries
from macroloom.llm.files import list_files
from macroloom.llm.revisits import resolve_revisits
from macroloom.llm.warc import RECORD_SCHEMA, canonicalize_url, read_warc
from tests.llm.inputs import table, count_values, with_conflicting_columns


def record(warc_type, name, url, minute, http_headers, payload=b"", extra=""):
    date = (
        f"{datetime(2025, 3, 9) + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
        if minute is not None
        else "soon"
    )
    warc_fields = f"WARC-Type: {warc_type}\r\nWARC-Record-ID: {name}\r\nwarc-target-uri: {url}\r\nWARC-Date: {date}{extra}"
    return f"WARC/1.1\r\n{warc_fields}", http_headers, payload


def response(name, url, minute, headers='ETag: "1"', status=200, extra=""):
    return record(
        "response",
        name,
        url,
        minute,
        f"HTTP/1.1 {status} OK\r\n{headers}",
        name.encode(),
        extra,
    )


def revisit(name, url, minute, headers='ETag: "1"'):
    return record(
        "revisit", name, url, minute, f"HTTP/1.1 304 Not Modified\r\n{headers}"
    )


def serialise_record(warc_headers, http_headers, payload):
    """Return the expected parsed record and its serialised WARC bytes."""
    block = (
        f"{http_headers}\r\n\r\n".encode("latin-1") if http_headers else b""
    ) + payload
    content_type = "application/http" if http_headers else "application/warc-fields"
    record_header = f"{warc_headers}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}"
    return (
        record_header,
        http_headers,
        payload,
    ), record_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.COM:80?b=2&a=1#top": "http://example.com/?a=1&b=2",
        "<https://example.com:443/A/b?>": "https://example.com/A/b",
        "https://example.com:80/": "https://example.com:80/",
        **{
            f"http://a.example/{path}": "http://a.example/~u"
            for path in ("~u", "%7Eu", "%7eu", "x/../~u", "../~u")
        },
        "http://a.example/a/./b/%2E%2e/.c//d/..": "http://a.example/a/.c//",
        "http://a.example/a%2fb%%4%257e?k=%41%26": "http://a.example/a%2Fb%%4%257e?k=A%26",
        "example.com/a": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in cases], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect()) == cases
    )


def test_revisit_outcomes_for_edge_case_records(spark):
    url = "http://a.example/"
    last_modified_url = "http://b.example/"
    tie_url = "http://c.example/"
    profile = (
        "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    )
    records = [
        *[response("first", url, 0)] * 2,
        response("failed", url, 5, status=500),
        response("cut", url, 6, extra="\r\nWARC-Truncated: length"),
        response("second", url, 500, 'ETag: W/"2"'),
        record(
            "response",
            "bodiless",
            last_modified_url,
            0,
            "HTTP/2 200\r\nLast-Modified: then",
            None,
        ),
        response("tie-a", tie_url, 0),
        response("tie-b", tie_url, 0),
        record("revisit", "same-digest", url, 9, "HTTP/1.1 200 OK"),
        (None, None, None),
    ]
    cases = [
        *[
            (
                revisit("twice", "HTTP://A.example:80#x", 499),
                "resolved",
                "first",
                b"first",
            )
        ]
        * 2,
        (revisit("weak", url, 10, 'etag: W/"1" '), "resolved", "first", b"first"),
        (response("plain-304", url, 11, status=304), "resolved", "first", b"first"),
        (revisit("stale", url, 501), "validator_mismatch", "second", None),
        (
            revisit("strong", url, 502, 'ETag: "2"'),
            "validator_mismatch",
            "second",
            None,
        ),
        (
            revisit(
                "by-date", last_modified_url, 1, 'ETag: "9"\r\nLast-Modified: then'
            ),
            "resolved",
            "bodiless",
            None,
        ),
        (
            record("revisit", "bare", url, 12, None, None, profile),
            "no_validator",
            "first",
            None,
        ),
        (revisit("same-time", url, 0), "no_earlier_response", None, None),
        (revisit("tie", tie_url, 1), "resolved", "tie-b", b"tie-b"),
        (revisit("no-url", "", 1), "invalid", None, None),
        (revisit("no-date", url, None), "invalid", None, None),
    ]
    records_df = with_conflicting_columns(
        table(spark, records + [case[0] for case in cases], RECORD_SCHEMA),
        "url",
        "source",
        "time",
    )
    expected = Counter(
        (warc_headers.split()[4], *result) for (warc_headers, _, _), *result in cases
    )
    assert (
        count_values(
            resolve_revisits(records_df),
            "record_id",
            "outcome",
            "response_id",
            "payload",
        )
        == expected
    )


def test_only_permitted_headers_are_merged(spark):
    stored_headers = 'HTTP/1.1 200 OK\r\nContent-Length: 9\r\nVary: a\r\nVary: b,\r\n c\r\nExpires: never\r\nETag: "1"'
    revisit_headers = 'ETag: "1"\r\nContent-Length: 0\r\nvary: z\r\nSet-Cookie: x'
    body = bytes(range(256)) * 10_000
    records = [
        record("response", "r", "http://a.example", 0, stored_headers, body),
        revisit("v", "http://a.example", 1, revisit_headers),
    ]
    resolved = resolve_revisits(table(spark, records, RECORD_SCHEMA)).first()
    assert (
        resolved.http_headers
        == 'HTTP/1.1 200 OK\r\nContent-Length: 9\r\nExpires: never\r\nETag: "1"\r\nvary: z'
    )
    assert resolved.payload == body


def test_skewed_urls_match_brute_force_across_hours(spark):
    rng = random.Random(0)
    visits = [
        (f"http://{rng.choice('aaab')}.example/", rng.randrange(3000), f"{n:03}")
        for n in range(600)
    ]
    responses, revisits = visits[:40], visits[40:]
    records = [response(name, url, minute) for url, minute, name in responses] + [
        revisit(name, url, minute) for url, minute, name in revisits
    ]
    expected = Counter(
        (
            name,
            max(
                (
                    candidate
                    for candidate in responses
                    if candidate[0] == url and candidate[1] < minute
                ),
                default=[None],
            )[-1],
        )
        for url, minute, name in revisits
    )
    assert (
        count_values(
            resolve_revisits(table(spark, records, RECORD_SCHEMA)),
            "record_id",
            "response_id",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(table(spark, [], RECORD_SCHEMA)).collect() == []


def test_reads_uncompressed_and_gzipped_archives(spark, tmp_path):
    records, serialised_records = zip(
        serialise_record("WARC/1.1", None, b"a: b"),
        serialise_record(
            "WARC/1.1", "HTTP/1.1 200 OK\r\nX: é", b"\xff\r\n\r\nWARC/1.1\r\n" * 200_000
        ),
        serialise_record("WARC/1.1", "HTTP/1.1 304", b""),
    )
    (tmp_path / "a.warc").write_bytes(b"".join(serialised_records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, serialised_records))
    )
    files_df = list_files(spark, str(tmp_path))
    assert count_values(
        read_warc(files_df.union(files_df)), "warc_headers", "http_headers", "payload"
    ) == Counter(records * 2)


def test_reports_corrupt_files_and_keeps_records_before_corruption(
    spark, tmp_path, caplog
):
    body = random.Random(0).randbytes(5_000_000)
    response_bytes = serialise_record(
        *record(
            "response",
            "r",
            "http://a.example/%7eu",
            0,
            'HTTP/1.1 200 OK\r\nETag: "1"',
            body,
        )
    )[1]

    def serialise_revisit(name):
        return serialise_record(*revisit(name, "http://a.example/x/../~u", 5))[1]

    # All of these corruption cases are synthetic.
    corrupt_files = {
        "cut.warc": serialise_revisit("cut") + response_bytes[:500],
        "cut.warc.gz": gzip.compress(serialise_revisit("cut-gzip"))
        + gzip.compress(response_bytes, 1)[:-999],
        "garbled.warc.gz": gzip.compress(serialise_revisit("garbled"))
        + gzip.compress(b"")[:10]
        + b"\xff" * 50,
        "huge.warc": b"WARC/1.1\r\nContent-Length: " + b"9" * 30 + b"\r\n\r\n",
        "one-line.warc": b"x" * 3_000_000,
        "plain.warc.gz": serialise_revisit("never read"),
    }
    for name, content in (
        corrupt_files
        | {
            "sound.warc": response_bytes + serialise_revisit("sound"),
            "notes.txt": b"no archive",
        }
    ).items():
        (tmp_path / name).write_bytes(content)

    resolved_df = queries.archive_revisits(spark, str(tmp_path))
    readable_ids = ("sound", "cut", "cut-gzip", "garbled")
    assert count_values(resolved_df, "record_id", "payload") == Counter(
        (name, body) for name in readable_ids
    )
    assert "6 files are damaged" in caplog.text
    error_rows = queries.damaged_archives(spark, str(tmp_path)).collect()
    assert sorted(
        row.path.rpartition("/")[2] for row in error_rows if row.problem
    ) == list(corrupt_files)
