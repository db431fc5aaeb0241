"""Parse and format WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = "\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message. Both consist of a start line, header fields, a blank line and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, body = (*_BLANK_LINE.split(data, 1), b"")[:2]
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, colon, value in parts if colon],
            body,
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def as_written(self) -> dict[str, str | list[str]]:
        """Return all header fields keyed by name, preserving case. Repeated fields map to a list of values."""
        values_by_name = {}
        for name, value in self.fields:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in values_by_name.items()
        }


def content_length(fields: dict[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return (
        int(raw_length)
        if raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19
        else None
    )


def format_header(fields: dict[str, object]) -> str:
    """Format a WARC record header, including the trailing blank line. Fields set to None are omitted."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n"


def sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify a digest such as `sha1:<base32 or hex>`. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().replace("sha-", "sha").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def entity_body(response: Message, max_bytes: int) -> bytes:
    """Return the payload after decoding its transfer and content encodings.

    Archives often keep the encoding headers on an already decoded payload, so one that fails to decode is returned
    as is. Raises ValueError for an unsupported content encoding, or if the decompressed size exceeds `max_bytes`.
    """
    fields, body = response.by_name(), response.body
    if "chunked" in fields.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, offset = [], 0
        while (size_line := _CHUNK_SIZE.match(body, offset)) and (
            size := int(size_line[1], 16)
        ):
            offset = size_line.end() + size
            chunks.append(body[size_line.end() : offset])
        body = b"".join(chunks)
    encoding = fields.get("content-encoding", "").lower()
    if encoding in ("br", "compress", "zstd"):
        raise ValueError(f"unsupported content encoding {encoding}")
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)[
            : 1 + (encoding == "deflate")
        ]:
            try:
                decompressed = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
            except zlib.error:
                continue
            if len(decompressed) > max_bytes:
                raise ValueError(f"payload expands beyond {max_bytes} bytes")
            return decompressed
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode `body` using, in order of precedence, its BOM, the Content-Type charset, the page's charset or UTF-8."""
    bom_encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_matches = (
        _CHARSET.search(source) for source in (content_type.encode(), body[:1024])
    )
    for encoding in bom_encodings or (
        match[1].decode() for match in charset_matches if match
    ):
        try:
            return body.decode(encoding, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive, skipping bytes between them. A truncated record is kept as is."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            header = [line]
            while header[-1].strip():
                header.append(stream.readline())
            length = content_length(Message.parse(b"".join(header)).by_name()) or 0
            block = stream.read(length)
            yield b"".join(
                [*header, block, RECORD_END.encode() if len(block) == length else b""]
            )
