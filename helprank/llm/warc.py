"""Derive metadata and plain-text records from the responses in a web archive.

Each response produces a `metadata` record (JSON, as in WAT files) and, for text payloads, a `conversion` record (as in
WET files). Both reference the response in `WARC-Refers-To`, and the metadata also references the conversion. The
metadata preserves all of the response's WARC headers, HTTP headers and digests; both records carry its payload digest.
Records are processed independently, so there is no shuffle. IDs are derived from content, so retries are deterministic.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helprank.llm.batches import slice_batches
from helprank.llm.html_page import HtmlPage
from helprank.llm.warc_records import (
    RECORD_END,
    Message,
    content_length,
    decode_text,
    digest_matches,
    entity_body,
    format_header,
    sha1_digest,
    split_records,
)

_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class Derivative(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    header: str | None = None
    block: str | None = None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under `path` into one (file, record) row per WARC record.

    Each task loads a whole file into memory as stored, so files should not exceed the customary 1 GB. A corrupt gzip
    stream yields the records before the corruption, followed by one null record.
    """

    def iter_records(content: bytes) -> Iterator[bytes | None]:
        stream = io.BytesIO(content)
        with suppress(EOFError, gzip.BadGzipFile, zlib.error):
            yield from split_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            )
            return
        yield None

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                records = iter_records(content.as_py())
                while chunk := list(islice(records, 256)):
                    yield pa.record_batch(
                        {
                            "file": pa.repeat(file_path, len(chunk)),
                            "record": pa.array(chunk, pa.binary()),
                        }
                    )

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        split_files, "file string, record binary"
    )


def build_derivatives(
    records: DataFrame, *passthrough_cols: str, max_payload_bytes: int = 128 << 20
) -> DataFrame:
    """Return `passthrough_cols` and the `Derivative` fields for the responses in the binary column `record`.

    Other record types are skipped. A null or unparseable record produces one row in which `problem` is the only field
    set. Errors in a parseable response, such as a digest mismatch, a truncated block or a payload that decompresses
    beyond `max_payload_bytes`, are reported on its rows. Records are not deduplicated, and empty input yields no rows.
    A passthrough column with the same name as a `Derivative` field is replaced by that field.
    """
    passthrough_cols = [
        name for name in passthrough_cols if name.lower() not in Derivative._fields
    ]
    source = records.select(*dict.fromkeys([*passthrough_cols, "record"]))
    schema = source.select(
        *passthrough_cols,
        *(F.lit(None).cast("string").alias(name) for name in Derivative._fields),
    ).schema

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            indexed = enumerate(batch["record"].to_pylist())
            if derived := [
                (i, *derivative)
                for i, record in indexed
                for derivative in _build_record_derivatives(record, max_payload_bytes)
            ]:
                row_indices, *fields = zip(*derived)
                columns = [
                    batch[name].take(pa.array(row_indices)) for name in passthrough_cols
                ]
                yield pa.record_batch(
                    columns + [pa.array(values, pa.string()) for values in fields],
                    schema.names,
                )

    return source.mapInArrow(process_partition, schema)


def serialize_derivative() -> Column:
    """Return a binary column with each derivative serialized as a complete WARC record."""
    return F.concat("header", "block", F.lit(RECORD_END)).cast("binary")


def write_derivatives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new `path`, partitioned into `warc_type=metadata` and `warc_type=conversion`."""
    records = derivatives.filter("warc_type IS NOT NULL").select(
        "warc_type", F.concat("header", "block")
    )
    records.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END
    )


def _build_record_derivatives(
    data: bytes | None, max_payload_bytes: int
) -> list[Derivative]:
    record = Message.parse(data or b"")
    fields = record.by_name()
    if (
        not record.first_line.startswith("WARC/")
        or (length := content_length(fields)) is None
    ):
        return [Derivative(problem="not a WARC record")]
    if fields.get("warc-type", "").lower() != "response":
        return []

    block = record.body[:length]
    if block.startswith(b"HTTP/"):
        response = Message.parse(block)
    else:
        response = Message(
            "", [("Content-Type", fields.get("content-type", ""))], block
        )
    integrity_checks = {
        "block is cut short": len(block) < length,
        "block digest does not match": digest_matches(
            fields.get("warc-block-digest"), block
        )
        is False,
        "payload digest does not match": digest_matches(
            fields.get("warc-payload-digest"), response.body
        )
        is False,
    }
    problems = [problem for problem, failed in integrity_checks.items() if failed]
    try:
        page = _extract_page(response, max_payload_bytes)
    except ValueError as error:
        page, problems = None, [*problems, str(error)]

    source_id = fields.get("warc-record-id") or _record_id(sha1_digest(data))
    payload_digest = fields.get("warc-payload-digest") or sha1_digest(response.body)
    blocks = {"metadata": _build_metadata_json(record, response, page)} | (
        {"conversion": page.text} if page else {}
    )
    ids = {
        warc_type: _record_id(f"{warc_type} {source_id} {payload_digest}")
        for warc_type in blocks
    }
    uri = fields.get("warc-target-uri")
    date = fields.get("warc-date")
    derivatives = []
    for warc_type, text in blocks.items():
        encoded = text.encode()
        digest = sha1_digest(encoded)
        header = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": date or _UNKNOWN_DATE,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
            "Content-Length": len(encoded),
        }
        problem = "; ".join(problems) or None
        derivatives.append(
            Derivative(
                warc_type,
                ids[warc_type],
                source_id,
                uri,
                payload_digest,
                digest,
                problem,
                format_header(header),
                text,
            )
        )
    return derivatives


def _extract_page(response: Message, max_payload_bytes: int) -> HtmlPage | None:
    """Extract the page content from an HTML or plain-text payload. Return None for other media types."""
    content_type = response.by_name().get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = decode_text(entity_body(response, max_payload_bytes), content_type)
    return HtmlPage.parse(text) if media_type in _HTML_TYPES else HtmlPage(text)


def _build_metadata_json(
    record: Message, response: Message, page: HtmlPage | None
) -> str:
    http_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
        ),
        "Headers": response.as_written(),
        "Entity-Length": len(response.body),
        "Entity-Digest": sha1_digest(response.body),
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    envelope = {
        "Format": record.first_line,
        "WARC-Header-Metadata": record.as_written(),
        "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
    }
    return json.dumps({"Envelope": envelope}, ensure_ascii=False, separators=(",", ":"))


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
