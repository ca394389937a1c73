"""WARC I/O and derived records, tested on synthetic pages and corrupt files."""

import base64
import gzip
import hashlib
import json

import pytest

from claimloom.llm.derivatives import (
    derive_records,
    describe_records,
    write_derivatives,
)
from claimloom.llm.warc import RECORD_SCHEMA, read_warc, write_warc
from claimloom.llm.web_pages import Page, Response, parse_html, extract_page
from tests.support import to_multiset

HTML = b'<title>A &amp; B</title><script>"</p>"</script><p>One <a href="/x?a&amp;b">two</a><p>3'
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n"
BLOCK = HTTP_HEADER + HTML
WARC_HEADERS = [
    ("WARC-Type", "response"),
    ("warc-record-id", "<urn:test:1>"),
    ("WARC-Target-URI", "http://example.org/"),
    ("WARC-Date", "2025-01-01T00:00:00Z"),
    ("WARC-Payload-Digest", "md5:as-declared"),
]


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compress):
    blocks = [
        BLOCK,
        BLOCK,
        b"",
        None,
        bytes(range(256)) * 20_000,
        b"\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    records = spark.createDataFrame(
        [(WARC_HEADERS, block) for block in blocks], RECORD_SCHEMA
    )
    write_warc(records, f"{tmp_path}/out", compress)
    rows = read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted(bytes(row.block) for row in rows) == sorted(
        block or b"" for block in blocks
    )
    for row in rows:
        assert row.headers == [*WARC_HEADERS, ("Content-Length", str(len(row.block)))]
        assert row.damage is None


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record + b"junk\njunk\n" + record + record[:-5])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:12]
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("file", "offset").collect()
    expected = [None, "not a record", None, "cut short", None, "broken compression"]
    assert [row.damage for row in rows] == expected


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(
    spark, tmp_path
):
    request = ([("WARC-Type", "request")], b"GET")
    records = spark.createDataFrame([(WARC_HEADERS, BLOCK), request], RECORD_SCHEMA)
    write_derivatives(records.selectExpr("*", "1 AS kind"), str(tmp_path))
    conversion, metadata = (
        describe_records(read_warc(spark, f"{tmp_path}/{warc_type}")).collect()[0]
        for warc_type in ("conversion", "metadata")
    )
    assert conversion.refers_to == metadata.refers_to == "<urn:test:1>"
    assert metadata.concurrent_to == conversion.record_id != metadata.record_id
    assert (conversion.content, conversion.block_digest) == (
        "One two\n3",
        sha1(b"One two\n3"),
    )
    assert json.loads(metadata.content) == {
        "warc_headers": list(map(list, WARC_HEADERS)),
        "http_status": 200,
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b"],
        ],
        "block_digest": sha1(BLOCK),
        "payload_digest": sha1(HTML),
        "payload_length": len(HTML),
        "title": "A & B",
        "links": ["/x?a&b"],
    }


def test_derive_records_handles_edge_cases(spark):
    incomplete_headers = [("WARC-Type", "response"), ("WARC-Date", None), (None, "x")]
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    records = spark.createDataFrame(
        [(None, BLOCK), (incomplete_headers, None), *[(incomplete_headers, image)] * 2],
        RECORD_SCHEMA,
    )
    derived_df = describe_records(derive_records(records)).selectExpr(
        "warc_type", "content = ''"
    )
    assert to_multiset(derived_df.collect()) == {
        ("conversion", True): 1,
        ("metadata", False): 3,
    }
    assert derive_records(records.limit(0)).isEmpty()


def test_decodes_chunked_gzip_body_with_declared_charset():
    body = gzip.compress("<p>é".encode("latin-1"))
    headers = (
        b"Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\n"
    )
    chunks = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (body[:5], len(body) - 5, body[5:])
    block = b"HTTP/1.1 200 OK\r\n" + headers + b"Transfer-Encoding: chunked\r\n\r\n"
    assert extract_page(Response.parse(block + chunks)) == Page("é")
    assert extract_page(Response.parse(block + b"not gzip")) is None


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            'a<B title="1 > 0">b</b>\nc<!-- <p>no --><BR/>1 < 2 &lt;p&gt;',
            "ab c\n1 < 2 <p>",
        ),
        ("a<style>never closed", "a"),
        ("a" + '<p x="' * 50_000, "a"),
        ("a" + "<!--" * 50_000, "a"),
    ],
    ids=["mixed", "open style", "open tags", "open comments"],
)
def test_extracts_visible_text_from_malformed_html(source, text):
    assert parse_html(source).text == text
