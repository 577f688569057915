"""Fault-tolerant WARC reader that recovers all verifiable records from corrupt archives.

When validation fails, the reader scans forward to the next gzip member or version line that starts a valid
record. The skipped byte range is reported as a gap, so it can be inspected or fetched again.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.llm.warc_format import (
    VERSION_LINE,
    WarcFormatError,
    WarcRecord,
    resolve_filesystem,
    parse_record,
)
from filmlake.operators.relational import skew_join

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START_PATTERN = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
READ_CHUNK_BYTES = 1 << 13
BUFFER_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
ENTRY_SCHEMA = "archive string, offset long, length long, problem string, fields map<string,string>, payload binary"


class ArchiveEntry(NamedTuple):
    """A byte range in an archive: either a verified record or a gap with its first error in ``problem``."""

    start: int
    end: int
    record: WarcRecord | None = None
    problem: str | None = None


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every uncompressed or gzipped archive in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(archive_dir).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Stream each archive in the ``path`` column in its own task, returning one row per record or gap.

    Every row has its source ``archive`` and a byte ``offset`` and ``length``. Records have header ``fields``
    keyed by lowercase name and a ``payload``; gaps have a ``problem`` instead. Records in the same gzip member
    share that member's offset, and corruption within a member makes the rest of it unreadable.
    Empty files and empty input produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = resolve_filesystem(uri)
            with filesystem.open_input_file(path) as file:
                yield from _to_record_batches(
                    uri,
                    recover_entries(
                        io.BufferedReader(_RangeReader(file), BUFFER_BYTES)
                    ),
                    schema,
                )

    paths = archives.select("path").dropna()
    # Round-robin or hash partitioning would leave a third of the tasks idle and give others several archives.
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, ENTRY_SCHEMA
    )


def get_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the skipped byte ranges and the error for each."""
    return entries.where(F.col("problem").isNotNull()).select(
        "archive", "offset", "length", "problem"
    )


def extract_page_records(entries: DataFrame) -> DataFrame:
    """Select response and revisit records and extract their page metadata into columns."""
    fields = F.col("fields")
    return entries.where(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("original_id"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "payload",
    )


def resolve_revisits(records: DataFrame, content_col: str = "payload") -> DataFrame:
    """Join each revisit to its original response, copying ``content_col`` and the page id as ``refers_to``.

    Both are null if the response is missing. ``records`` is scanned more than once, so materialize it first.
    """
    is_response = F.col("record_type") == "response"
    revisits = records.where(~is_response).drop(content_col)
    originals = records.where(is_response).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        content_col,
    )
    originals = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    ).dropDuplicates(["original_id"])
    resolved = skew_join(revisits, originals, "original_id", "left")
    return records.where(is_response).unionByName(resolved, allowMissingColumns=True)


def recover_entries(file: BinaryIO) -> Iterator[ArchiveEntry]:
    """Yield the verified records of a seekable archive and the gaps between them, covering every byte."""
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    gap = None
    while offset < file_size:
        try:
            for entry in _read_records_at(file, offset):
                if gap:
                    yield gap._replace(end=offset)
                    gap = None
                yield entry
            offset = entry.end
        except WarcFormatError as error:
            gap = gap or ArchiveEntry(offset, file_size, problem=str(error))
            offset = _find_next_record_start(file, offset + 1, file_size)
    if gap:
        yield gap


def _read_records_at(file: BinaryIO, offset: int) -> Iterator[ArchiveEntry]:
    """Yield the uncompressed record at ``offset``, or all records in the gzip member that starts there."""
    file.seek(offset)
    is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(offset)
    if not is_gzip:
        record = parse_record(file)
        yield ArchiveEntry(offset, file.tell(), record)
        return
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, 8 * READ_CHUNK_BYTES)
    has_more = True
    while has_more:
        record = parse_record(stream)
        # Peek ahead so that the member's checksum is verified before its last record is yielded.
        has_more = stream.peek(1)
        yield ArchiveEntry(offset, member.position(), record)


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    while offset < file_size:
        file.seek(offset)
        match = RECORD_START_PATTERN.search(
            file.read(READ_CHUNK_BYTES + MAX_START_MARKER_BYTES)
        )
        if match:
            return offset + match.start()
        offset += READ_CHUNK_BYTES
    return file_size


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor for the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                READ_CHUNK_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcFormatError("bad gzip member") from error
            if not (compressed or data or self._inflater.eof):
                raise WarcFormatError("cut gzip member")
        buffer[: len(data)] = data
        return len(data)

    def position(self) -> int:
        """Return the file offset just past the compressed bytes consumed so far."""
        unconsumed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return self._file.tell() - len(unconsumed)


class _RangeReader(io.RawIOBase):
    """PyArrow file wrapper that allows seeking past EOF, as local files do."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = (
            self._file.read_at(len(buffer), self._position)
            if self._position < self._size
            else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _to_record_batches(
    archive_uri: str, entries: Iterator[ArchiveEntry], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for start, end, record, problem in entries:
        fields, payload = (
            (list(record.fields.items()), record.payload) if record else (None, None)
        )
        rows.append((archive_uri, start, end - start, problem, fields, payload))
        estimated_bytes += READ_CHUNK_BYTES + len(payload or b"")
        if estimated_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema)
            rows, estimated_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)
