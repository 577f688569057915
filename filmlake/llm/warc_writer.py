"""Write web pages to WARC archives, deduplicating identical payloads."""

import gzip
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm import arrays
from filmlake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    encode_base32,
    resolve_filesystem,
    format_record,
)
from filmlake.operators.relational import broadcast_if_small, skew_join
from filmlake.sources.files import Folder
from filmlake.workspace import release_staged, staged

BATCH_BYTES = 4 << 20
MANIFEST_SCHEMA = "path string, records long, bytes long"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new directory and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes the response record and the others become revisit records
    that refer to it. Each record is a separate gzip member, or uncompressed if ``gzip_level`` is None. Each task
    rolls over to a new archive after ``archive_bytes``. ``output_dir`` must be accessible to both Spark and PyArrow.

    Archives are committed atomically, and a retried task overwrites its own output. The manifest, also stored under
    ``_manifest``, lists the ``path``, ``records`` and ``bytes`` of each archive.

    Null ids sort last and are omitted from the headers, a null URL becomes ``about:blank``, and control characters
    in URLs are percent-encoded. Duplicate rows produce identical records. Empty input produces no archives, and
    extra columns are ignored.
    """
    spark = pages.sparkSession
    target = Folder(spark, output_dir)
    if target.count():
        raise FileExistsError(f"{output_dir} is not empty.")
    uri = target.create().uri()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in arrays.slice_by_text_bytes(batch["payload"], BATCH_BYTES)
        )
        records = (
            _record(page, warc_date) for chunk in chunks for page in chunk.to_pylist()
        )
        suffix = ".warc"
        if gzip_level is not None:
            records, suffix = (
                gzip.compress(record, gzip_level, mtime=0) for record in records
            ), ".warc.gz"
        for archive_index, first_record in enumerate(records):
            filename = f"part-{TaskContext.get().partitionId():05d}-{archive_index:03d}{suffix}"
            yield _write_archive(
                itertools.chain([first_record], records), uri, filename, archive_bytes
            )

    captures = _build_captures(pages)
    originals = staged(
        _find_duplicate_payloads(captures, min_revisit_bytes), "originals"
    )
    joined = skew_join(captures, broadcast_if_small(originals), "sha1", "left")
    joined.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{uri}/_manifest/archives"
    )
    release_staged(originals)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{uri}/_manifest/archives")


def _build_captures(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    url = F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url")
    captures = pages.select("page_id", url, payload).withColumn(
        "sha1", F.unhex(F.sha1("payload"))
    )
    return captures.withColumn(
        "identity", F.md5(F.to_json(F.struct("page_id", "url", "sha1")))
    )


def _find_duplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the first capture of each duplicated payload of at least ``min_bytes``."""
    first_capture = F.min(
        F.struct(
            F.col("page_id").isNull().alias("unnamed"), "page_id", "identity", "url"
        )
    ).alias("first")
    payloads = (
        captures.filter(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(first_capture, F.count("*").alias("pages"))
    )
    original_columns = [
        F.col("first.identity").alias("original"),
        F.col("first.url").alias("original_url"),
    ]
    return payloads.filter(F.col("pages") > 1).select("sha1", *original_columns)


def _record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["identity"])
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["identity"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(page['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": None if page["page_id"] is None else str(page["page_id"]),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_record_id(page["original"]),
            "WARC-Refers-To-Target-URI": page["original_url"],
            "WARC-Refers-To-Date": warc_date,
        }
    payload = page["payload"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(
        warc_headers, http_headers if is_revisit else http_headers + payload
    )


def _format_record_id(capture_hash: str) -> str:
    return f"<{uuid.UUID(capture_hash, version=3).urn}>"


def _write_archive(
    records: Iterator[bytes], output_dir: str, filename: str, archive_bytes: int
) -> pa.RecordBatch:
    """Write records to a hidden temporary file until they run out or it reaches ``archive_bytes``, then rename it."""
    filesystem, root = resolve_filesystem(output_dir)
    temp_path = f"{root}/_{filename}.{TaskContext.get().taskAttemptId()}"
    record_count = 0
    bytes_written = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        for record in records:
            file.write(record)
            record_count, bytes_written = record_count + 1, bytes_written + len(record)
            if bytes_written >= archive_bytes:
                break
    filesystem.move(temp_path, f"{root}/{filename}")
    return pa.record_batch(
        {
            "path": [f"{output_dir}/{filename}"],
            "records": [record_count],
            "bytes": [bytes_written],
        }
    )
