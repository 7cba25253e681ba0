"""Read and write the subset of WARC 1.1 needed for response and revisit records."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from cohortloom.errors import InputError

# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def escape_header_uri(url: str) -> str:
    """Percent-encode the characters in ``url`` that could break a header line."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def build_http_header(n_bytes: int) -> bytes:
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}"
    return header.encode() + _BLANK_LINE


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a separate gzip member so it can be read directly from its offset."""
    fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0
    )


def decode_records(
    stream: BinaryIO, filename: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped file, lowercasing field names."""
    stream = io.BufferedReader(stream, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version := stream.readline(64):
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = _read_fields(stream)
            block = stream.read(int(fields["content-length"]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError("a record does not have the stated length")
            yield fields, block
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile) as error:
        raise InputError(f"{filename} is no whole WARC file: {error}") from error


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
