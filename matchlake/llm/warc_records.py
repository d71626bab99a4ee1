"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest.hex()}').urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a gzipped response record, or a revisit record if given an ``original`` (``page_id`` and ``url``)."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = _escape_header_url(original["url"])
        headers["WARC-Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    headers["WARC-Block-Digest"] = f"sha1:{_base32(hashlib.sha1(block).digest())}"
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
    return (
        compressor.compress(head.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic bytes at or after ``offset``, or to EOF, and return the new position."""
    while True:
        file.seek(offset)
        chunk = file.read(_READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return file.seek(offset + magic_index)
        if len(chunk) < _READ_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and content. A corrupt region is yielded once, with ``None`` as content."""
    offset, pending, in_corrupt_region = 0, b"", False
    while pending := pending or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        bytes_consumed = 0
        with suppress(zlib.error):
            while pending and not decompressor.eof:
                chunks.append(decompressor.decompress(pending))
                bytes_consumed += len(pending) - len(decompressor.unused_data)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else file.read(_READ_BYTES)
                )
        if decompressor.eof:
            yield offset, b"".join(chunks)
            offset = offset + bytes_consumed
            in_corrupt_region = False
        else:
            if not in_corrupt_region:
                yield offset, None
            offset = _seek_member(file, offset + 1)
            pending = b""
            in_corrupt_region = True


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _is_digest_mismatch(digest_header: str | None, content: bytes) -> bool:
    """Return whether a Base32 or hex digest header fails to match the content. Unknown algorithms return False."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm not in _DIGESTS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") not in (
        _base32(digest).lower().rstrip("="),
        digest.hex(),
    )


def _parse_record(member: bytes) -> dict:
    if not member.startswith(b"WARC/"):
        return {"problem": "not_warc"}
    headers, body = _split_message(member)
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("warc-page-id")),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
    }
    length = _parse_int(headers.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        return record | {"problem": "wrong_length"}
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_message(block) if is_http else ({}, block)
    declared_digest = headers.get("warc-payload-digest")
    if _is_digest_mismatch(headers.get("warc-block-digest"), block):
        return record | {"problem": "wrong_block_digest"}
    if record["record_type"] == "revisit":
        digest = declared_digest and declared_digest.rpartition(":")[2]
        return record | {
            "payload_bytes": _parse_int(http_headers.get("content-length")),
            "payload_digest": digest,
        }
    digest = _base32(hashlib.sha1(payload).digest())
    if declared_digest != f"sha1:{digest}" and _is_digest_mismatch(
        declared_digest, payload
    ):
        return record | {"problem": "wrong_payload_digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield an archive's parsed records in order. Only one record is in memory at a time."""
    for offset, member in _iter_gzip_members(file):
        yield {"offset": offset} | (
            {"problem": "damaged_gzip"} if member is None else _parse_record(member)
        )
