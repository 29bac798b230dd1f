"""Encode and decode WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# The profile that the standard prescribes for a revisit of an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"

_VERSION = b"WARC/1.1\r\n"
_WARCINFO_BLOCK = b"software: layover\r\nformat: WARC File Format 1.1\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    page: dict, copy_index: int, original: dict | None, date: str
) -> bytes:
    """Deterministically encode a page as a response record, or as a revisit of ``original``.

    ``copy_index`` numbers rows with the same ``key``, so that each gets a unique record id.
    """
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _encode_header(http_headers)
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"], copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["key"], 0),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields["WARC-Payload-Digest"] = digest(payload)
    return _encode_gzip_member(fields, "application/http; msgtype=response", block)


def encode_warcinfo(file_name: str, first_key: str, date: str) -> bytes:
    """Encode a file's leading ``warcinfo`` record, which preserves its name across renames."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name}/{first_key}", 0),
        "WARC-Date": date,
        "WARC-Filename": file_name,
    }
    return _encode_gzip_member(fields, "application/warc-fields", _WARCINFO_BLOCK)


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and payload from a decompressed stream, raising on corruption."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"not the start of a WARC 1.1 record: {version[:40]!r}")
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        payload = block.partition(_DOUBLE_CRLF)[2]
        is_valid = (
            stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
            and digest(block) == fields["WARC-Block-Digest"]
        )
        if fields["WARC-Type"] == "response":
            is_valid = is_valid and digest(payload) == fields["WARC-Payload-Digest"]
        if not is_valid:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, payload


def _encode_gzip_member(fields: dict, content_type: str, block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    record = _VERSION + _encode_header(fields | block_fields) + block + _DOUBLE_CRLF
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _encode_header(fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return ("".join(lines) + "\r\n").encode()


def _record_id(key: str, copy_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{copy_index}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else DEFAULT_TARGET_URI
