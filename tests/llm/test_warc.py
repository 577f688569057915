"""Test WARC round trips and corruption recovery. The pages and the archive corruption are synthetic."""

import gzip
import io
import itertools
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmlake.llm import queries, warc_reader
from filmlake.llm.warc_format import format_record
from filmlake.llm.warc_reader import recover_entries
from filmlake.llm.warc_writer import write_archives
from filmlake.operators.relational import create_literal_df
from tests.llm.corpora import run_reference_sql, prose, with_conflicting_columns
from tests.support import assert_same, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [prose(random.Random(i), 60 * i).encode() for i in range(8)]
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "pack", [bytes, gzip.compress], ids=["plain", "gzip"]
)


def record(payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return format_record(headers, payload)


def read(data: bytes) -> tuple[list[bytes], list[tuple[int, int]]]:
    """Return an archive's payloads and corrupt byte ranges, asserting that its entries cover every byte."""
    entries = list(recover_entries(io.BytesIO(data)))
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(data),
    ]
    corrupt_ranges = [(entry.start, entry.end) for entry in entries if entry.problem]
    return [entry.record.payload for entry in entries if entry.record], corrupt_ranges


@PARAMETRIZE_COMPRESSION
def test_archive_nested_in_payload_is_not_parsed(pack):
    payloads = [
        record(b"inner"),
        gzip.compress(record(b"inner")),
        b"",
        random.Random(0).randbytes(3_000_000),
    ]
    assert read(b"".join(pack(record(payload)) for payload in payloads)) == (
        payloads,
        [],
    )


@PARAMETRIZE_COMPRESSION
@pytest.mark.parametrize("victim", [0, 4, 7])
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: b"?" + data[1:],
        lambda data: data[:-6] + bytes([data[-6] ^ 1]) + data[-5:],
        lambda data: data[: len(data) // 2],
        lambda data: data[:32],
        lambda data: b"\x1f\x8b\x08 WARC/1.1\r\n" * 2_000,
    ],
    ids=["first byte", "one bit", "cut in half", "cut in the header", "false starts"],
)
def test_quarantines_only_the_corrupt_record(pack, victim, damage):
    records = [pack(record(payload)) for payload in PAYLOADS]
    records[victim] = damage(records[victim])
    offsets = [0, *itertools.accumulate(map(len, records))]
    assert read(b"".join(records)) == (
        PAYLOADS[:victim] + PAYLOADS[victim + 1 :],
        [(offsets[victim], offsets[victim + 1])],
    )


@PARAMETRIZE_COMPRESSION
@pytest.mark.parametrize("length", [b"3", b"7", b"999999999999", b"-5", b"five"])
def test_invalid_content_length_does_not_affect_next_record(pack, length):
    corrupt_record = pack(record(b"12345").replace(b"Length: 5", b"Length: " + length))
    assert read(corrupt_record + pack(record(b"next"))) == (
        [b"next"],
        [(0, len(corrupt_record))],
    )


@settings(deadline=None, max_examples=150)
@given(st.floats(0, 1), st.integers(0, 3_000), st.binary(max_size=50))
def test_recovers_records_outside_corrupt_range(start_fraction, size, replacement):
    records = [
        (gzip.compress if i % 2 else bytes)(record(payload))
        for i, payload in enumerate(PAYLOADS)
    ]
    data = b"".join(records)
    offsets = [0, *itertools.accumulate(map(len, records))]
    start = int(start_fraction * len(data))
    recovered, _ = read(data[:start] + replacement + data[start + size :])
    intact = [
        text
        for text, low, high in zip(PAYLOADS, offsets, offsets[1:])
        if high <= start or low >= start + size
    ]
    assert set(intact) <= set(recovered) <= set(PAYLOADS)


def test_reads_archive_compressed_as_single_gzip_member():
    entries = recover_entries(
        io.BytesIO(gzip.compress(b"".join(map(record, PAYLOADS))))
    )
    assert [entry.record.payload for entry in entries] == PAYLOADS


@pytest.mark.parametrize("gzip_level", [3, None])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level):
    long_page = "<p>é水🎬\r\n\r\n</p>" * 200_000
    rows = [
        (5, "http://a.test/5", long_page),
        (2, "http://a.test/2", long_page),
        (None, None, long_page),
    ]
    rows += [
        (7, "http://a.test/\r\nX: 1", None),
        (8, "http://a.test/8", ""),
        *[(9, "http://a.test/9", "twice")] * 2,
    ]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA)
    ).coalesce(1)
    manifest = write_archives(
        pages, f"{tmp_path}/new crawl", 1, gzip_level, archive_bytes=1_000
    )
    assert manifest.count() > 1 and sum(
        row.records for row in manifest.collect()
    ) == len(rows)

    records = warc_reader.extract_page_records(warc_reader.read_archives(manifest))
    resolved = warc_reader.resolve_revisits(records).select(
        "page_id", "url", "record_type", "refers_to", "payload"
    )
    assert rows_of(resolved) == [
        (None, "about:blank", "revisit", "2", long_page.encode()),
        ("2", "http://a.test/2", "response", None, long_page.encode()),
        ("5", "http://a.test/5", "revisit", "2", long_page.encode()),
        ("7", "http://a.test/%0D%0AX: 1", "response", None, b""),
        ("8", "http://a.test/8", "response", None, b""),
        *[("9", "http://a.test/9", "response", None, b"twice")] * 2,
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, f"{tmp_path}/new crawl")


def test_quarantined_ranges_report_archive_offset_and_length(spark, tmp_path):
    valid_record = gzip.compress(record(b"whole"))
    (tmp_path / "cut.warc.gz").write_bytes(valid_record + valid_record[:-3])
    (tmp_path / "long.warc").write_bytes(
        record(b"12345").replace(b"Length: 5", b"Length: 99999") + record(b"next")
    )
    (tmp_path / "empty.warc").touch()
    entries = warc_reader.read_archives(warc_reader.list_archives(spark, str(tmp_path)))
    assert [
        (Path(archive).name, *rest)
        for archive, *rest in rows_of(warc_reader.get_quarantined_ranges(entries))
    ] == [
        ("cut.warc.gz", len(valid_record), len(valid_record) - 3, "cut gzip member"),
        ("long.warc", 0, len(record(b"12345")) + 4, "wrong length"),
    ]
    assert rows_of(entries.select("payload").dropna()) == [(b"next",), (b"whole",)]


def test_reads_one_archive_per_partition(spark, tmp_path):
    for i in range(20):
        (tmp_path / f"{i}.warc").write_bytes(record(b"page"))
    entries = warc_reader.read_archives(warc_reader.list_archives(spark, str(tmp_path)))
    assert rows_of(entries.select(F.spark_partition_id())) == [
        (partition_id,) for partition_id in range(20)
    ]


@pytest.mark.parametrize("count", [300, 0])
def test_query_matches_reference_sql(spark, tmp_path, count):
    rows = [
        (-page, f"http://a.test/{page}", [None, "", "hot", f"é {page % 97}"][page % 4])
        for page in range(count)
    ]
    create_literal_df(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same(
        queries.archived_pages(spark, str(tmp_path)),
        run_reference_sql("archived_pages", str(tmp_path)),
    )
