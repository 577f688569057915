"""Tests for range partitioning, bucketing, batch tables and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from filmlake.operators.relational import create_literal_df
from filmlake.plans.queries import colocated_model_tables, range_layout
from filmlake.session import settings
from filmlake.sources.batch_table import BatchTable, UpsertTable
from filmlake.sources.files import Folder
from filmlake.sources.model_store import RANGE_KEYS
from filmlake.workspace import (
    CHECKPOINT_DIR_KEY,
    release_staged,
    create_scratch_folder,
    get_shared_root,
    staged,
)
from tests.support import final_plan, rows_of

STOCK_SCHEMA = "film string, copies int"


@pytest.mark.parametrize(
    "dataset", ["sample_dir", "awkward_dir", "golden_dir", "empty_dir"]
)
def test_range_partitions_are_ordered_balanced_and_match_report(
    spark, request, tmp_path, dataset
):
    layout = range_layout(
        spark, request.getfixturevalue(dataset), str(tmp_path)
    ).collect()
    report = {(row.table_name, row.range_no): row for row in layout}
    assert len(layout) == len(report) == 18

    for table, key_columns in RANGE_KEYS.items():
        partition_files = [
            (tmp_path / f"{table}.parquet" / f"range_no={range_no}").glob("*.parquet")
            for range_no in (1, 2, 3)
        ]
        partitions = [
            [
                row
                for file in files
                for row in rows_of(pq.read_table(file, columns=key_columns))
            ]
            for files in partition_files
        ]
        key_counts = Counter(row for rows in partitions for row in rows)
        sort_keys = [
            [[(value is not None, value) for value in row] for row in rows]
            for rows in partitions
            if rows
        ]
        assert all(
            max(lower) < min(upper) for lower, upper in zip(sort_keys, sort_keys[1:])
        )
        for range_no, rows in enumerate(partitions, start=1):
            assert len(rows) <= key_counts.total() / 2 + max(
                key_counts.values(), default=0
            )
            non_null_keys = [
                "/".join(row) for row in sorted(row for row in rows if None not in row)
            ] or [None]
            assert report[table, range_no][2:] == (
                len(rows),
                non_null_keys[0],
                non_null_keys[-1],
                key_counts.total(),
            )


def test_colocated_tables_shuffle_only_for_final_aggregation(
    spark, sample_dir, golden_dir
):
    colocated_model_tables(spark, golden_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(colocated_model_tables(spark, sample_dir))
    assert plan.count("Bucketed: true") == 3
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(genre") == 1


@pytest.mark.parametrize("compact_after", [2, 32])
def test_batch_upserts_are_idempotent(spark, tmp_path, compact_after):
    table = BatchTable(
        spark, str(tmp_path), STOCK_SCHEMA, keys=["film"], compact_after=compact_after
    )
    assert rows_of(table.read()) == []
    batches = {
        "a/b + c": [("Alpha", 1), ("Beta", 1), (None, 1)],
        "second": [("Beta", None), (None, 2)],
        "third": [],
        "s3a://bucket/" + "very long path/" * 40: [("Gamma", 4)],
    }
    assert all(
        table.write(label, create_literal_df(spark, rows, STOCK_SCHEMA))
        for label, rows in batches.items()
    )

    reopened = BatchTable(spark, str(tmp_path), STOCK_SCHEMA, keys=["film"])
    assert not any(
        reopened.write(label, create_literal_df(spark, [("Alpha", 9)], STOCK_SCHEMA))
        for label in batches
    )
    assert rows_of(reopened.read()) == [
        (None, 2),
        ("Alpha", 1),
        ("Beta", None),
        ("Gamma", 4),
    ]
    assert rows_of(
        reopened.lookup(create_literal_df(spark, [("Beta",), ("Eta",)], "film string"))
    ) == [("Beta", None)]
    bucket_dirs = {Path(file).parent for file in reopened.read().inputFiles()}
    assert (
        max(Counter(bucket_dir.name for bucket_dir in bucket_dirs).values())
        <= compact_after
    )


def test_small_batches_read_and_compact_only_affected_bucket_and_delete_superseded_files(
    spark, tmp_path
):
    table = BatchTable(
        spark, str(tmp_path), STOCK_SCHEMA, keys=["film"], compact_after=2
    )
    table.write(
        "all", spark.range(40_000).selectExpr("string(id) AS film", "0 AS copies")
    )
    initial_files = set(table.read().inputFiles())
    for copies in range(1, 6):
        table.write(
            f"restock {copies}", create_literal_df(spark, [("7", copies)], STOCK_SCHEMA)
        )

    matched_df = table.lookup(create_literal_df(spark, [("7",)], "film string"))
    assert rows_of(matched_df) == [("7", 5)] and table.read().count() == 40_000
    assert (
        len(initial_files) == 8
        and len(initial_files & set(matched_df.inputFiles())) == 1
    )
    assert initial_files < set(table.read().inputFiles())
    assert (
        len(list(tmp_path.glob("0*"))) == 4
        and len(list(tmp_path.glob("_commits/0*"))) == 10
    )


def test_upsert_replaces_all_rows_per_key_and_deletes_persist_after_compaction(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), STOCK_SCHEMA, "film", compact_after=2)
    table.write(
        "first",
        create_literal_df(
            spark, [("Alpha", 1), ("Alpha", 2), ("Beta", 1), (None, 1)], STOCK_SCHEMA
        ),
    )
    deleted_keys_df = create_literal_df(spark, [("Beta",)], "film string")
    for label in ("second", "third"):
        table.write(
            label,
            create_literal_df(spark, [("Alpha", 3)] * 2, STOCK_SCHEMA),
            deleted_keys_df,
        )
    assert rows_of(table.read()) == [(None, 1), ("Alpha", 3), ("Alpha", 3)]


def test_only_staged_copies_are_deleted(spark, golden_dir):
    source_df = spark.read.parquet(f"{golden_dir}/site_links.parquet")
    staged_df = staged(source_df)
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, staged_df)]
    release_staged(source_df, staged_df)
    assert [file.exists() for file in files] == [True, False]
    with pytest.raises(PermissionError):
        Folder(spark, golden_dir).discard()


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), STOCK_SCHEMA)
    batch_df = create_literal_df(spark, [("Alpha", 1)] * 2, STOCK_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mark", lambda folder, name: None)
        table.write("monday", batch_df)
    assert rows_of(table.read()) == []
    assert table.write("monday", batch_df)
    assert rows_of(table.read()) == [("Alpha", 1)] * 2


def test_scratch_folder_is_created_under_configured_root(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_shared_root(spark)
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_child_rejects_existing_folder(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).temporary_child("precious")
