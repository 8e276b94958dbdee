"""Read and write individual WARC records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_BLANK_LINE = b"\r\n\r\n"
# Some servers use LF line endings instead of CRLF.
_HEADER_END = re.compile(rb"\n\r?\n")
_BASE32_SHA1 = re.compile(r"sha1:([a-z2-7]{32})", re.IGNORECASE)
_GZIP_WBITS = 31
_READ_BYTES = 1 << 16


def append_record(out: pa.NativeFile, row: dict, compression_level: int) -> dict:
    """Write a row as a WARC record and return its index entry."""
    capture = row["capture"]
    original = row["original"]
    digest = base64.b32encode(row["digest"]).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], _VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": quote(original["url"], _VISIBLE_ASCII),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _format_headers("WARC/1.1", fields) + block + _BLANK_LINE
    offset = out.tell()
    length = out.write(zlib.compress(record, compression_level, _GZIP_WBITS))
    record_type = fields["WARC-Type"]
    url = fields["WARC-Target-URI"]
    return _build_index_entry(capture["date"], url, record_type, digest, offset, length)


def parse_member(member: bytes) -> dict:
    """Parse the fields and payload of one compressed response or revisit record."""
    return _parse_capture(*_split_record(zlib.decompress(member, _GZIP_WBITS)))


def scan_entries(stream: pa.NativeFile) -> Iterator[dict]:
    """Stream a WARC file and yield an index entry for each response or revisit record."""
    for offset, length, record in _iter_gzip_members(stream):
        fields, block = _split_record(record)
        if fields.get("warc-type") in ("response", "revisit"):
            capture = _parse_capture(fields, block)
            metadata = (
                capture[name]
                for name in ("date", "url", "record_type", "payload_digest")
            )
            yield _build_index_entry(*metadata, offset, length)


def _build_index_entry(
    date: str, url: str, record_type: str, digest: str | None, offset: int, length: int
) -> dict:
    return {
        "timestamp": "".join(filter(str.isdigit, date))[:14].ljust(14, "0"),
        "url": url,
        "record_type": record_type,
        "digest": digest,
        "offset": offset,
        "length": length,
    }


def _build_record_id(capture: dict, digest: str) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_bytes, *body_parts = _HEADER_END.split(message, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, b"".join(
        body_parts
    )


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    fields, body = _split_headers(record)
    length = _parse_int_field(fields, "content-length")
    if length is None or length > len(body) or body[length:].strip():
        raise ValueError("A gzip member does not hold exactly one record")
    return fields, body[:length]


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    digest_match = _BASE32_SHA1.fullmatch(fields.get("warc-payload-digest", ""))
    digest = digest_match and digest_match[1].upper()
    has_payload = fields["warc-type"] == "response"
    if has_payload:
        actual_digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        digest = digest or actual_digest
        # Crawlers differ on whether the digest covers the framing of a chunked payload.
        if digest != actual_digest and "transfer-encoding" not in http_headers:
            record_id = fields.get("warc-record-id")
            raise ValueError(f"The payload of {record_id} does not match its digest")
    return {
        "page_id": _parse_int_field(fields, "warc-page-id"),
        "url": quote(
            re.sub(r"^<(.*)>$", r"\1", fields.get("warc-target-uri", "")),
            _VISIBLE_ASCII,
        ),
        "date": fields.get("warc-date", ""),
        "record_type": fields["warc-type"],
        "payload": payload if has_payload else None,
        "payload_bytes": (
            len(payload)
            if has_payload
            else _parse_int_field(http_headers, "content-length")
        ),
        "payload_digest": digest,
        "refers_to": _parse_int_field(fields, "warc-refers-to-page-id"),
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None
