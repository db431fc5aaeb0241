"""Tests for WARC processing. All pages, URLs and corrupt records in this module are synthetic."""

import base64
import gzip
import hashlib
import json
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helprank.llm import warc
from helprank.llm.html_page import HtmlPage
from helprank.llm.warc_records import Message
from tests.llm.made_up import with_conflicting_columns

HTML_PAGE = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><meta name=author content='A > B'>
<script src="/s.js">var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> -->
<h1>Caf&eacute;</h1><P>one <b>bold</b>\n word, 1 < 2<br/><a HREF="/x?a=1&amp;b=2">see <i>this</i></a></p></body>"""
EXPECTED_TEXT = "Tea & cake\nCafé\none bold word, 1 < 2\nsee this"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_response(
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n".encode()
        + payload
    )
    header = f"""WARC/1.0\nWARC-Type: {kind}\nWARC-Record-ID: <urn:example:1>\nWARC-Date: 2024-01-02T03:04:05Z
WARC-Target-URI: http://example.com/\nWARC-Payload-Digest: {digest(payload)}\nWARC-Block-Digest: {digest(block)}
X-Folded: one\n  two\nContent-Length: {len(block)}\n\n"""
    return header.replace("\n", "\r\n").encode() + block + b"\r\n\r\n"


def derive(spark, records: list[bytes | None], **options):
    records_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(records)), "number int, record binary")
    )
    return warc.build_derivatives(
        records_df.withColumn("block", F.lit(0)), "number", "block", **options
    )


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    metadata, conversion = (
        derive(spark, [make_warc_response(HTML_PAGE.encode())])
        .withColumn("whole", warc.serialize_derivative())
        .collect()
    )
    for row in (metadata, conversion):
        record = Message.parse(row.whole)
        fields = dict(record.fields)
        block = record.body[:-4]
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert (fields["WARC-Refers-To"], fields["WARC-Date"]) == (
            "<urn:example:1>",
            "2024-01-02T03:04:05Z",
        )
        assert (fields["WARC-Block-Digest"], fields["Content-Length"]) == (
            digest(block),
            str(len(block)),
        )
        assert (
            fields["WARC-Source-Payload-Digest"] == digest(HTML_PAGE.encode())
            and row.problem is None
        )
    assert (
        f"WARC-Concurrent-To: {conversion.record_id}" in metadata.header
        and conversion.block == EXPECTED_TEXT
    )

    envelope = json.loads(metadata.block)["Envelope"]
    assert (
        len(envelope["WARC-Header-Metadata"]) == 8
        and envelope["WARC-Header-Metadata"]["X-Folded"] == "one two"
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Tea & cake",
            "Metas": [{"name": "author", "content": "A > B"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/s.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "see this"},
        ],
    }


def test_handles_encoded_and_corrupt_records(spark):
    gzipped = gzip.compress("<p>né</p>".encode("latin-1"))
    valid_record = make_warc_response(b"<p>whole</p>")
    chunked = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    encoding_headers = "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    digest_error = "block digest does not match; payload digest does not match"
    cases = [
        (make_warc_response(chunked, encoding_headers), 2, "né", None),
        (make_warc_response(b"<p>plain</p>", encoding_headers), 2, "plain", None),
        (
            make_warc_response(
                b"<p>\xff", "Content-Type: text/plain; charset=nonsense"
            ),
            2,
            "<p>�",
            None,
        ),
        (make_warc_response(b""), 2, "", None),
        (
            make_warc_response(b"<p>long</p>" * 300_000),
            2,
            "\n".join(["long"] * 300_000),
            None,
        ),
        *[(valid_record, 2, "whole", None)] * 2,
        (valid_record.replace(b"whole", b"wrong"), 2, "wrong", digest_error),
        (valid_record[:-10], 2, "who", f"block is cut short; {digest_error}"),
        (make_warc_response(b"GIF89a", "Content-Type: image/gif"), 1, None, None),
        (
            make_warc_response(gzip.compress(b"x" * 2000), encoding_headers),
            1,
            None,
            "payload expands beyond 1000 bytes",
        ),
        (make_warc_response(b"", kind="request"), 0, None, None),
        *[
            (malformed, 1, None, "not a WARC record")
            for malformed in (None, b"", b"\xff\xfe", b"WARC/1.0\r\n\r\n")
        ],
    ]
    rows = derive(spark, [case[0] for case in cases], max_payload_bytes=1000).collect()
    for case_index, (_, expected_count, expected_text, expected_error) in enumerate(
        cases
    ):
        case_rows = [row for row in rows if row.number == case_index]
        assert [row.problem for row in case_rows] == [expected_error] * expected_count
        assert (
            next(
                (row.block for row in case_rows if row.warc_type == "conversion"), None
            )
            == expected_text
        )
    assert derive(spark, []).count() == 0


def test_reads_archives_and_round_trips_derivatives(spark, tmp_path):
    records = [
        make_warc_response(HTML_PAGE.encode()),
        make_warc_response(b"WARC/1.0\r\n\r\nquoted \xc3\xa9"),
        make_warc_response(b"", kind="request"),
    ]
    (source_dir := tmp_path / "source").mkdir()
    (source_dir / "plain.warc").write_bytes(b"".join(records))
    (source_dir / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records * 2))[:-100]
    )
    records_df = warc.read_records(spark, str(source_dir))
    assert sorted(row.record or b"" for row in records_df.collect()) == sorted(
        [b"", *(records * 3)[:-1]]
    )

    derivatives_df = warc.build_derivatives(records_df)
    warc.write_derivatives(derivatives_df, str(tmp_path / "out"))
    expected = derivatives_df.select(warc.serialize_derivative()).dropna().collect()
    actual = warc.read_records(spark, str(tmp_path / "out")).select("record").collect()
    assert sorted(actual) == sorted(expected) and len(actual) == 12


def test_extracted_text_matches_stdlib_html_parser(small):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += "" if self.cdata_elem in ("script", "style") else data

    for html in pq.read_table(f"{small}/pages.parquet")["html"].to_pylist():
        (parser := VisibleTextParser()).feed(html)
        assert "".join(HtmlPage.parse(html).text.split()) == "".join(
            parser.text.split()
        )


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<!--", "<script>", "<a href='", '<p x="', "<a href=x>y", "=", "&"],
)
def test_unclosed_markup_parses_in_linear_time(unit):
    start = time.process_time()
    HtmlPage.parse("<a " * (unit == "=") + unit * 100_000)
    assert time.process_time() - start < 10
