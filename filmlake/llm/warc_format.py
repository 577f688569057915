"""Parsing and serialization of WARC 1.1 (ISO 28500) records, and archive file access from Spark tasks."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow.fs

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
BLANK_LINE = b"\r\n\r\n"
MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
# Standard profile URI for a revisit record whose payload duplicates an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
MAX_HEADER_BYTES = 16 << 20
READ_BYTES = 1 << 20


class WarcFormatError(Exception):
    """Raised when the input fails WARC format validation."""


class WarcRecord(NamedTuple):
    """Header fields keyed by lowercase name, and the payload (the body for HTTP messages, else the whole block)."""

    fields: dict[str, str]
    payload: bytes


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{encode_base32(hashlib.sha1(block).digest())}",
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_escape_control_chars(value)}"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_record(stream: BinaryIO) -> WarcRecord:
    """Read one record, validating its version line, header, length and digests."""
    if not VERSION_LINE.fullmatch(stream.readline(16)):
        raise WarcFormatError("no version line")
    fields = _parse_fields(stream)
    block = _read_block(stream, int(fields["content-length"]))
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _verify_digest(fields["warc-payload-digest"], payload)
    return WarcRecord(fields, payload)


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), value)
    )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not text.endswith("\r\n"):
            raise WarcFormatError("bad header")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate mandatory field means that a truncated header ran into the next record's header.
        if not colon or (name in fields and name in MANDATORY_FIELDS):
            raise WarcFormatError("bad header")
        fields[name] = value.strip(" \t\r\n")
    if not MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,15}", fields["content-length"]
    ):
        raise WarcFormatError("bad header")
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    if stream.seekable():
        # Check the record terminator first, so that a corrupt length cannot cause excessive memory use.
        start = stream.tell()
        stream.seek(start + length)
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise WarcFormatError("wrong length")
        stream.seek(start)
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise WarcFormatError("wrong length")
    return b"".join(chunks)


def _verify_digest(digest_field: str, data: bytes) -> None:
    algorithm, _, expected_digest = digest_field.partition(":")
    if algorithm.lower() in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm.lower(), data).digest()
        if expected_digest.upper().rstrip("=") not in (
            encode_base32(digest),
            digest.hex().upper(),
        ):
            raise WarcFormatError("wrong digest")
