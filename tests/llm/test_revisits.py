"""Tests for WARC parsing and revisit resolution. All archives are synthetic."""

import gzip
import itertools
import random

import pytest
from pyspark.errors import PythonException

from playstrata.llm.revisits import resolve_revisits
from playstrata.llm.warc import canonical_url, parse_records, read_warc
from playstrata.sources.inline import inline_table


def make_warc_record(record_id, url, day_hour, status, headers=(), body=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "\r\n"]).encode() + body
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
    ]
    lines += [
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-01-{day_hour}:00:00Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "\r\n"]).encode() + block


def resolve(spark, records):
    raw_df = inline_table(
        spark, [(record,) for record in records], "record binary"
    ).repartition(3)
    parsed_df = parse_records(raw_df).selectExpr(
        "*", "1 AS url", "2 AS source", "3 AS original", "4 AS outcome"
    )
    return resolve_revisits(parsed_df).collect()


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.org:443?b=2&utm_source=x&a=1#top": "example.org/?a=1&b=2",
        "http://example.org./Path/?gclid=1": "example.org/Path/",
        "http://example.org:8080/a?xutm_a=1": "example.org:8080/a?xutm_a=1",
        "http://example.org/%7euser/%41%2fb%c3%a9%zz%?q=%31%26%2541": "example.org/~user/A%2Fb%C3%A9%zz%?q=1%26%2541",
        "http://example.org/../a/./b/%2E%2E/c//..d/.e": "example.org/a/c//..d/.e",
        "http://example.org/a/b/..": "example.org/a/",
        "dns:example.org": None,
        None: None,
    }
    urls_df = inline_table(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_validators_determine_revisit_outcome(spark):
    monday = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    tuesday = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
    cases = [
        (['ETag: "a"'], ['etag:  "a" '], [], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], [], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], [], "validator_mismatch"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], [], "validator_mismatch"),
        (['ETag: "a"', monday], ['ETag: "a"', tuesday], [], "resolved"),
        (['ETag: "a"', monday], [monday], [], "resolved"),
        ([monday], [tuesday], [], "validator_mismatch"),
        ([monday], [monday], ["WARC-Payload-Digest: sha1:OTHER"], "validator_mismatch"),
        ([monday], [monday], ["WARC-Refers-To: lost"], "validator_mismatch"),
        ([], [], ["WARC-Refers-To: full"], "resolved"),
        ([monday], ['ETag: "a"'], [], "unverified"),
    ]
    records = [None, b"", b"\xff junk"]
    records += [
        make_warc_record("no url", "", "02T00", 304),
        make_warc_record("no date", "http://b.example", "", 304),
    ]
    records += [
        make_warc_record(
            "cut", "http://c.example", "01T00", 200, fields=["WARC-Truncated: length"]
        )
    ]
    records += [make_warc_record("after cut", "http://c.example", "02T00", 304)]
    for case_id, (original_headers, revisit_headers, fields, _) in enumerate(cases):
        url = f"http://a.example/{case_id}"
        records += [
            make_warc_record(
                "full",
                url,
                "01T00",
                200,
                original_headers,
                b"body",
                ["WARC-Payload-Digest: sha1:SAME"],
            )
        ]
        records += [
            make_warc_record(case_id, url, "02T00", 304, revisit_headers, fields=fields)
        ]
    actual = resolve(spark, records)
    expected = {
        "no url": "unusable",
        "no date": "unusable",
        "after cut": "no_earlier_response",
    }
    expected |= {str(case_id): case[-1] for case_id, case in enumerate(cases)}
    assert {row.record_id: row.outcome for row in actual} == expected
    assert all(
        (row.payload == b"body") == (row.outcome in ("resolved", "unverified"))
        for row in actual
    )


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_resolves_payload_and_merges_headers_from_warc_file(spark, tmp_path, compress):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 100_000
    original_headers = [
        "Content-Length: 7",
        "Link: <a>",
        "link: <b>",
        "X-Hop: old",
        "Server: one,\r\n two",
        'ETag: "é"',
    ]
    revisit_headers = [
        "Content-Length: 0",
        "LINK: <c>",
        "Link: <d>",
        "Connection: close, X-Hop",
        "X-Hop: new",
        'ETag: "é"',
    ]
    records = [
        make_warc_record(1, "http://a.example", "01T00", 200, original_headers, body)
    ]
    records += [make_warc_record(2, "http://A.example/", "01T01", 304, revisit_headers)]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(compress(record + b"\r\n\r\n") for record in records)
    )
    (actual,) = resolve_revisits(
        parse_records(read_warc(spark, str(tmp_path)))
    ).collect()
    merged_headers = [
        "Content-Length: 7",
        "X-Hop: old",
        "Server: one, two",
        "LINK: <c>",
        "Link: <d>",
        'ETag: "é"',
    ]
    assert (
        actual.original_id,
        actual.headers.split("\r\n"),
        actual.payload == body,
    ) == ("1", merged_headers, True)


def test_headers_end_at_first_blank_line_with_crlf_or_lf(spark):
    line_endings = [b"\r\n", b"\n"]
    bodies = [b"", b"\r\none", b"\n\xff\n\ntwo\r\n\r\n"]
    lines = [b"HTTP/1.0 200 OK", b"Server: \xe9,", b" two", b"ETag: 1"]
    rows = []
    expected = {}
    for record_id, (eol, blank_line, body) in enumerate(
        itertools.product(line_endings, line_endings, bodies)
    ):
        rows.append(
            (
                b"WARC/1.1\r\nWARC-Record-ID: %d\r\n\r\n" % record_id
                + eol.join(lines)
                + eol
                + blank_line
                + body,
            )
        )
        expected[str(record_id)] = (
            200,
            "Server: \N{REPLACEMENT CHARACTER}, two\r\nETag: 1",
            body,
        )
    parsed = parse_records(inline_table(spark, rows, "record binary")).collect()
    assert {
        row.record_id: (row.status, row.headers, row.payload) for row in parsed
    } == expected


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(
        make_warc_record(1, "http://a.example", "01T00", 200, body=b"body")[:-2]
    )
    with pytest.raises(PythonException, match="short.warc holds a broken record"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []) == []
