"""Tests for idempotency, failure recovery and late-arriving data in the daily and weekly jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from filmlake.definitions import build_definition_sql
from filmlake.model.movies import (
    BLEND_INPUT_COLUMNS,
    blended_rating,
    build_rating_inputs,
    cast_site_count_to_int,
)
from filmlake.plans import rating_archive
from filmlake.plans.campaigns import find_campaign_accounts, purge_accounts
from filmlake.plans.dashboard import Dashboard
from filmlake.plans.live_model import IncrementalModel
from filmlake.plans.rating_archive import RatingArchive
from filmlake.plans.rating_ledger import RatingLedger
from filmlake.plans.title_changes import TitleCatalogue, build_title_history
from filmlake.plans.validation import validate_ratings
from filmlake.sources.files import Folder
from filmlake.sources.tables import read_parquet_sources
from tests.support import assert_same, read_file_contents, rows_of, run_sql, source_rows


def interrupt(*_):
    raise InterruptedError


def test_merge_interrupted_between_table_writes_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = read_parquet_sources(spark, awkward_dir)
    is_daily = (F.col("userid") < 5) | (F.col("movieid") == 3)
    daily_df = sources["site_ratings"].filter(is_daily)
    interrupted_ledger = RatingLedger(spark, str(tmp_path))
    interrupted_ledger.open(
        sources.replacing(site_ratings=sources["site_ratings"].filter(~is_daily))
    )
    monkeypatch.setattr(interrupted_ledger.movies, "write", interrupt)
    with pytest.raises(InterruptedError):
        interrupted_ledger.merge("monday", daily_df)

    ledger = RatingLedger(spark, str(tmp_path))
    assert ledger.merge("monday", daily_df)
    assert not ledger.merge("monday", daily_df)
    expected_df = build_rating_inputs(sources).select(
        "imdb_id", *BLEND_INPUT_COLUMNS, blended_rating()
    )
    assert_same(ledger.ratings(), cast_site_count_to_int(expected_df))


def test_merge_raises_without_initial_state(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Open the ledger"):
        RatingLedger(spark, str(tmp_path)).merge(
            "monday", source_rows(spark, "site_ratings", [])
        )
    with pytest.raises(RuntimeError, match="Open the catalogue"):
        TitleCatalogue(spark, str(tmp_path)).merge(
            "monday", source_rows(spark, "title_updates", [])
        )


def test_title_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    sources = read_parquet_sources(spark, awkward_dir)
    catalogue = TitleCatalogue(spark, str(tmp_path))
    updates_df = sources["title_updates"]
    catalogue.open(sources["title_basics"])
    catalogue.merge_deliveries(
        updates_df.filter(F.col("delivered") == date(2018, 12, 17))
    )
    catalogue.merge_deliveries(updates_df)
    assert not catalogue.merge("2018-12-17", updates_df)
    assert catalogue.merge("nothing new", updates_df.limit(0))

    assert_same(
        catalogue.movies(),
        run_sql(build_definition_sql("weekly_title_upsert"), awkward_dir),
    )
    rejected_df = updates_df.filter(
        F.col("tconst").isNull() | (F.col("tconst") == "tt")
    )
    assert not rejected_df.isEmpty()
    assert_same(catalogue.quarantine.read(), rejected_df)


def test_title_history_is_unchanged_when_skewed_keys_are_split(spark, awkward_dir):
    sources = read_parquet_sources(spark, awkward_dir)
    history_df = build_title_history(
        sources["title_basics"], sources["title_updates"], max_rows=2
    )
    assert_same(history_df, run_sql(build_definition_sql("title_history"), awkward_dir))


def rated(spark, rating: str, epoch_days: list[int | None], user_id: int = 1):
    return source_rows(
        spark,
        "site_ratings",
        [(user_id, 2, rating, day and str(day * 86_400)) for day in epoch_days],
    )


def test_republish_reads_trailing_week_and_overwrites_only_target_day(
    spark, golden_dir, tmp_path
):
    dashboard = Dashboard(spark, f"{tmp_path}/dashboard")
    archive = RatingArchive(spark, f"{tmp_path}/archive")
    dashboard.use_genres(read_parquet_sources(spark, golden_dir))
    dashboard.publish_all(rated(spark, "2.0", [29, 30, 31, 60]))
    archive.append("corrected", rated(spark, "4.0", [23, 24, 30, 30, 31]))
    for day_outside_window in ("1970-01-24", "1970-02-01"):
        (
            tmp_path / "archive" / f"day={day_outside_window}" / "unreadable.parquet"
        ).write_text("made-up damage")

    dashboard.publish_day(archive, date(1970, 1, 31))
    dashboard.publish_day(archive, date(1970, 3, 2))
    january_rows = [
        (date(1970, 1, 30), "Drama", 1, 1, 2.0, 1, 2.0),
        (date(1970, 1, 31), "Drama", 2, 1, 4.0, 3, 4.0),
    ]
    assert rows_of(dashboard.read()) == [
        *january_rows,
        (date(1970, 2, 1), "Drama", 1, 1, 2.0, 3, 2.0),
    ]


def test_append_interrupted_after_writing_files_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    archive = RatingArchive(spark, str(tmp_path))
    original_mark = Folder.mark
    archive.append("monday", rated(spark, "4.0", [1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Folder,
            "mark",
            lambda folder, name: (interrupt if "ended" in name else original_mark)(
                folder, name
            ),
        )
        archive.append("tuesday", rated(spark, "4.0", [1, 2]))
    assert archive.append("tuesday", rated(spark, "4.0", [1, 2]))
    assert_same(archive.read().drop("day"), rated(spark, "4.0", [1, 1, 2]))


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    archive = RatingArchive(spark, str(tmp_path))
    assert archive.append("monday", rated(spark, "4.0", [1, 2, 2, None]))
    assert archive.append("tuesday", rated(spark, "n/a", [2, None]))
    assert not archive.append("tuesday", rated(spark, "n/a", [2, None]))
    rows_before = rows_of(archive.read())
    first_day_files = read_file_contents(tmp_path / "day=1970-01-02")

    def truncate_partition_and_fail(df, path, partition_col):
        df.drop(partition_col).limit(0).write.parquet(
            f"{path}/day=1970-01-03", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rating_archive, "replace_partitions", truncate_partition_and_fail)
        archive.compact()
    RatingArchive(spark, str(tmp_path)).compact()
    assert (
        rows_of(archive.read()) == rows_before
        and read_file_contents(tmp_path / "day=1970-01-02") == first_day_files
    )
    assert rows_of(archive.files_by_day()) == [
        (None, 2, 1),
        (date(1970, 1, 2), 1, 1),
        (date(1970, 1, 3), 3, 1),
    ]


def test_purge_deletes_all_campaign_account_rows_and_is_idempotent(
    spark, golden_dir, tmp_path
):
    campaign_rows = [(user_id, 2, "0.5", "864000") for user_id in range(100, 119)] + [
        (100, 3, "n/a", None),
        (101, 2, "1.0", "5"),
    ]
    legitimate_rows = [
        (1, 1, "4.0", "864000"),
        (1, 2, "5.0", "864000"),
        (2, 2, "5.0", "0"),
    ]
    ratings_df = source_rows(spark, "site_ratings", campaign_rows + legitimate_rows)
    archive = RatingArchive(spark, f"{tmp_path}/archive")
    ledger = RatingLedger(spark, f"{tmp_path}/ledger")
    archive.append("all", ratings_df)
    ledger.open(
        read_parquet_sources(spark, golden_dir).replacing(site_ratings=ratings_df)
    )

    accounts_df = find_campaign_accounts(ratings_df)
    purge_accounts(accounts_df, archive, ledger)
    assert rows_of(archive.read().drop("day")) == legitimate_rows and not list(
        tmp_path.glob("archive/_rewrite*")
    )
    assert rows_of(ledger.ratings())[1:3] == [
        ("0000002", 9.0, 10, 5.0, 2, 9.2),
        ("0000003", *[None] * 5),
    ]
    files_before = read_file_contents(tmp_path)
    purge_accounts(accounts_df, archive, ledger)
    assert read_file_contents(tmp_path) == files_before


def test_interrupted_model_batch_applies_inserts_and_deletes_exactly_once(
    spark, golden_dir, tmp_path, monkeypatch
):
    def make_title_update(update_id: int, tconst: str, title_type: str) -> tuple:
        record = tconst, title_type, "New", None, "0", "2018", None, "9", "War"
        return update_id, date(2018, 12, 3), datetime(2018, 12, 1), *record

    updates_df = source_rows(
        spark,
        "title_updates",
        [
            make_title_update(1, "tt0000001", "short"),
            make_title_update(2, "tt0000005", "movie"),
        ],
    )
    ratings_df = source_rows(
        spark, "site_ratings", [(1, 5, "5.0", "1"), (1, 3, "0.5", "1")]
    )
    interrupted_model = IncrementalModel(spark, str(tmp_path))
    interrupted_model.open(read_parquet_sources(spark, golden_dir))
    monkeypatch.setattr(interrupted_model.moviegenre, "write", interrupt)
    with pytest.raises(InterruptedError):
        interrupted_model.apply("monday", updates_df, ratings_df)

    model = IncrementalModel(spark, str(tmp_path))
    assert model.apply("monday", updates_df, ratings_df) and not model.apply(
        "monday", updates_df, ratings_df
    )
    rating_by_id = {
        row.imdb_id: row.average_rating for row in model.movie.read().collect()
    }
    assert "0000001" not in rating_by_id and (
        rating_by_id["0000005"],
        rating_by_id["0000003"],
        len(rating_by_id),
    ) == (7.8, 3.0, 7)
    genres_df = model.moviegenre.read().filter(
        F.col("imdb_id").isin("0000001", "0000005")
    )
    assert [genre for _, genre in rows_of(genres_df)] == [
        "Comedy",
        "Romance",
        "Animation",
        "War",
    ]


def test_every_rating_is_either_valid_or_quarantined_after_rerun(
    spark, awkward_dir, tmp_path
):
    ratings_df = read_parquet_sources(spark, awkward_dir)["site_ratings"]
    validate_ratings(ratings_df, str(tmp_path))
    outputs = validate_ratings(ratings_df, str(tmp_path))
    assert outputs["valid"].dtypes[2:] == [
        ("rating", "double"),
        ("rated_at", "timestamp"),
    ]
    key_dfs = [
        df.select("userid", "movieid")
        for df in (outputs["valid"], outputs["quarantine"], ratings_df)
    ]
    assert_same(key_dfs[0].union(key_dfs[1]), key_dfs[2])
