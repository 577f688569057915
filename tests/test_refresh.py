"""Tests for the data quality checks and full refresh. The invalid source rows are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from filmlake.model.tables import build_model
from filmlake.operators.relational import create_literal_df
from filmlake.plans.refresh import refresh_model
from filmlake.quality.checks import QualityError, check_model, enforce_checks
from filmlake.sources.delimited import read_delimited_sources
from filmlake.sources.files import Folder
from filmlake.sources.model_store import MODEL_SCHEMAS, ModelStore, UnfinishedRefresh
from filmlake.sources.tables import read_parquet_sources
from tests.datasets import GOLDEN_TABLES, write_delimited_sources, write_parquet
from tests.support import assert_same, read_file_contents, rows_of


def create_sources_with_bad_rows(spark, source_dir, table, *bad_rows):
    source_dir.mkdir(exist_ok=True)
    return read_parquet_sources(
        spark,
        write_parquet(
            GOLDEN_TABLES | {table: [*GOLDEN_TABLES[table], *bad_rows]}, source_dir
        ),
    )


@pytest.mark.parametrize(
    ("table", "rows", "failing"),
    [
        ("title_basics", [], set()),
        ("title_basics", [{"tconst": "tt", "titletype": "movie"}], {"movie_null_key"}),
        (
            "title_basics",
            [{"tconst": None, "titletype": "movie"}] * 2,
            {"movie_null_key"},
        ),
        ("title_basics", GOLDEN_TABLES["title_basics"][:1], {"movie_unique_key"}),
        (
            "site_links",
            [{"movieid": "9", "imdbid": "0000001"}],
            {"movie_unique_key", "movie_count"},
        ),
        ("name_basics", [{"nconst": "nm"}], {"name_null_key"}),
        ("name_basics", [{"nconst": "xx0000001"}], {"name_unique_key"}),
    ],
)
def test_bad_rows_fail_expected_checks(spark, tmp_path, table, rows, failing):
    sources = create_sources_with_bad_rows(spark, tmp_path, table, *rows)
    report = check_model(build_model(sources), sources).collect()
    assert len(report) == 6
    assert {check.check_name for check in report if not check.passed} == failing


def test_count_mismatch_reports_observed_and_expected_counts(spark, golden_dir):
    sources = read_parquet_sources(spark, golden_dir)
    tables = build_model(sources)
    with pytest.raises(
        QualityError, match="name_count, failed: observed 1, expected 2"
    ):
        enforce_checks(check_model(tables | {"name": tables["name"].limit(1)}, sources))


def test_failed_check_leaves_stored_model_unchanged(spark, golden_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path / "model"))
    refresh_model(read_parquet_sources(spark, golden_dir), store)
    original_contents = read_file_contents(tmp_path / "model")

    with pytest.raises(QualityError, match="Check 2, movie_unique_key"):
        refresh_model(
            create_sources_with_bad_rows(
                spark,
                tmp_path / "sources",
                "site_links",
                {"movieid": "9", "imdbid": "0000001"},
            ),
            store,
        )
    assert read_file_contents(tmp_path / "model") == original_contents
    assert store.read("movie").count() == 7


def test_failed_write_leaves_previous_model_readable(spark, golden_dir, tmp_path):
    sources = read_parquet_sources(spark, golden_dir)
    store = ModelStore(spark, str(tmp_path / "model"))
    previous_sources = create_sources_with_bad_rows(
        spark, tmp_path / "older", "site_links", {"movieid": "9", "imdbid": "9999999"}
    )
    refresh_model(previous_sources, store)

    def fail_after_name_table(table):
        if table == "name":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        refresh_model(
            sources, store, one_at_a_time=True, on_stored=fail_after_name_table
        )
    assert_same(store.read("moviegenre"), build_model(previous_sources)["moviegenre"])

    refresh_model(sources, store)
    for name, expected_df in build_model(sources).items():
        assert_same(store.read(name), expected_df)


@pytest.mark.parametrize("renames", [1, 2])
def test_interrupted_table_swap_fails_reads_until_next_write(
    spark, tmp_path, monkeypatch, renames
):
    def write_genre(genre: str) -> None:
        store.write(
            {
                "moviegenre": create_literal_df(
                    spark, [("1", genre)], MODEL_SCHEMAS["moviegenre"]
                )
            }
        )

    def move_then_fail(folder: Folder, target: Folder) -> None:
        completed_moves.append(original_move_to(folder, target))
        if len(completed_moves) == renames:
            raise InterruptedError

    store = ModelStore(spark, str(tmp_path))
    original_move_to = Folder.move_to
    completed_moves = []
    write_genre("old")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_then_fail)
        write_genre("stopped")
    with pytest.raises(UnfinishedRefresh):
        store.read("moviegenre")
    write_genre("new")
    assert rows_of(store.read("moviegenre")) == [("1", "new")]


def test_single_gzip_inputs_are_written_in_parallel_with_disjoint_key_ranges(
    spark, tmp_path
):
    ids = [f"{number:07d}" for number in random.Random(0).sample(range(10**6), 3_000)]
    people = [
        GOLDEN_TABLES["name_basics"][0] | {"nconst": f"nm{name_id}"} for name_id in ids
    ]
    credits = [
        GOLDEN_TABLES["title_principals"][0] | {"tconst": f"tt{imdb_id}"}
        for imdb_id in ids
    ]
    source_dir = write_delimited_sources(
        GOLDEN_TABLES | {"name_basics": people, "title_principals": credits}, tmp_path
    )
    refresh_model(
        read_delimited_sources(spark, source_dir, source_dir),
        ModelStore(spark, f"{tmp_path}/model"),
    )

    for table, key in (("name", "name_id"), ("castcrew", "imdb_id")):
        part_files = list(
            (tmp_path / "model" / f"{table}.parquet").rglob("part-*.parquet")
        )
        assert len({path.name.split("-")[1] for path in part_files}) >= 3
        keys_per_file = sorted(
            pq.ParquetFile(path).read()[key].to_pylist() for path in part_files
        )
        assert [value for file_keys in keys_per_file for value in file_keys] == sorted(
            ids
        )
