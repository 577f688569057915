"""Tests for how streaming jobs handle post-write failures, late data and duplicates."""

import inspect
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from filmlake.definitions import build_definition_sql
from filmlake.sources.batch_table import BatchTable
from filmlake.sources.tables import read_parquet_sources
from filmlake.streaming.job import replay
from filmlake.streaming.ratings import (
    CurrentRatings,
    DailyFilmRatings,
    GenreTrends,
    RatingBlend,
)
from filmlake.streaming.sessions import RatingSessions
from filmlake.streaming.tags import TagRatingPairs, UserTagIngest
from tests.support import assert_same, rows_of, run_sql, source_rows

JOBS = {
    "stream_rating_blend": RatingBlend,
    "stream_usertag_ingest": UserTagIngest,
    "stream_current_ratings": CurrentRatings,
    "stream_daily_film_ratings": DailyFilmRatings,
    "stream_genre_trends": GenreTrends,
    "stream_rating_sessions": RatingSessions,
}
SECONDS_PER_DAY = 86_400


def write_inbox_and_run_job(job, inbox, **rows_by_table: list[tuple]) -> list[tuple]:
    """Append ``(userid, movieid, value, epoch_seconds)`` rows to the inbox, run the job and return its result."""
    for table in job.inputs:
        rows = [(*row[:3], str(row[3])) for row in rows_by_table.get(table, [])]
        source_rows(job.spark, table, rows).coalesce(1).write.parquet(
            f"{inbox}/{table}", mode="append"
        )
    job.start(str(inbox)).awaitTermination()
    return rows_of(job.result())


@pytest.mark.parametrize("name", JOBS)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    sources = read_parquet_sources(spark, awkward_dir)
    inbox = str(tmp_path / "inbox")
    static_source_args = (
        [sources] if "sources" in inspect.signature(JOBS[name]).parameters else []
    )
    (table,) = JOBS[name].inputs
    sources[table].repartition(3).write.parquet(f"{inbox}/{table}")
    original_write = BatchTable.write

    def write_then_fail(self, label, rows):
        written = original_write(self, label, rows)
        if label == "batch 1":
            raise ConnectionError
        return written

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", write_then_fail)
        JOBS[name](spark, str(tmp_path / "job"), *static_source_args).start(
            inbox, max_files=1
        ).awaitTermination()

    restarted_job = JOBS[name](spark, str(tmp_path / "job"), *static_source_args)
    query = restarted_job.start(inbox, max_files=1)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert_same(
        restarted_job.result(), run_sql(build_definition_sql(name), awkward_dir)
    )


def test_unlinked_tags_are_quarantined(spark, golden_dir, tmp_path):
    sources = read_parquet_sources(spark, golden_dir)
    job = UserTagIngest(spark, str(tmp_path), sources)
    assert replay(job, sources).count() == 5
    assert rows_of(job.unlinked.read()) == [(2, 9, "lost", "1500000400")]


def test_late_ratings_merge_sessions_and_extend_session_start(spark, tmp_path):
    job = RatingSessions(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    initial_ratings = [
        (1, 1, "2.0", 10_000),
        (1, 2, "4.0", 13_600),
        (1, 3, "5.0", 15_401),
    ]
    assert len(write_inbox_and_run_job(job, inbox, site_ratings=initial_ratings)) == 3
    last_session = (1, 15_401, 15_401, 1, 5.0)
    assert write_inbox_and_run_job(
        job, inbox, site_ratings=[(1, 4, "3.0", 11_800)]
    ) == [(1, 10_000, 13_600, 3, 3.0), last_session]
    assert write_inbox_and_run_job(job, inbox, site_ratings=[(1, 5, "1.0", 8_200)]) == [
        (1, 8_200, 13_600, 4, 2.5),
        last_session,
    ]


def test_current_ratings_keep_latest_valid_rating(spark, tmp_path):
    job = CurrentRatings(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    assert write_inbox_and_run_job(
        job, inbox, site_ratings=[(1, 7, "2.0", 100), (2, 7, "4.0", 100)]
    ) == [(7, 2, 3.0, 100)]
    assert write_inbox_and_run_job(
        job, inbox, site_ratings=[(1, 7, "5.0", 99), (2, 7, "5.0", 100)]
    ) == [(7, 2, 3.5, 100)]
    assert write_inbox_and_run_job(
        job, inbox, site_ratings=[(1, 7, "1.0", 200), (2, 7, "n/a", 300)]
    ) == [(7, 2, 3.0, 200)]


def test_watermark_drops_only_rows_beyond_max_lateness(spark, tmp_path):
    job = DailyFilmRatings(spark, str(tmp_path / "job"), max_lateness="5 days")
    inbox = tmp_path / "inbox"
    write_inbox_and_run_job(
        job, inbox, site_ratings=[(1, 7, "4.0", 20 * SECONDS_PER_DAY)]
    )
    late_ratings = [
        (1, 7, "4", 20 * SECONDS_PER_DAY),
        (2, 7, "3.0", 17 * SECONDS_PER_DAY),
        (3, 7, "1.0", 2 * SECONDS_PER_DAY),
    ]
    assert write_inbox_and_run_job(job, inbox, site_ratings=late_ratings) == [
        (7, date(1970, 1, 18), 1, 3.0),
        (7, date(1970, 1, 21), 1, 4.0),
    ]


@pytest.mark.parametrize("max_lateness", [None, "1 day"])
def test_tags_join_ratings_within_one_hour_across_batches(
    spark, tmp_path, max_lateness
):
    job = TagRatingPairs(spark, str(tmp_path / "job"), max_lateness=max_lateness)
    inbox = tmp_path / "inbox"
    assert write_inbox_and_run_job(job, inbox, site_tags=[(1, 7, "epic", 50_000)]) == []
    ratings = [
        (1, 7, "4.0", 50_000 + offset) for offset in (-3_601, -3_600, 3_600, 3_601)
    ]
    pairs = write_inbox_and_run_job(
        job, inbox, site_ratings=[*ratings, (2, 7, "4.0", 50_000)]
    )
    assert pairs == [
        (1, 7, "epic", 50_000, 4.0, 46_400),
        (1, 7, "epic", 50_000, 4.0, 53_600),
    ]
