"""Test that rating log partitions stay bounded when writing the dashboard and its archive."""

import re

import pytest
from pyspark.sql import functions as F

from filmlake.operators.relational import create_literal_df
from filmlake.plans.dashboard import compute_genre_activity
from filmlake.plans.rating_archive import RatingArchive
from filmlake.session import settings
from tests.support import final_plan


@pytest.fixture
def log(spark, monkeypatch):
    """Return ratings for one film over 60 days, sized to fill 30 tasks."""
    monkeypatch.setattr("filmlake.session.ROWS_PER_TASK", 200, raising=False)
    epoch_seconds = (F.col("id") % 60 * 86_400).cast("string")
    ratings = spark.range(6_000).select(
        "id", F.floor(F.col("id") / 6_000), F.lit("4.0"), epoch_seconds
    )
    return ratings.toDF("userid", "movieid", "rating", "timestamp")


def test_ratings_are_repartitioned_before_any_sort_or_aggregation(spark, log):
    genres = create_literal_df(
        spark, [(0, "Drama"), (0, "Crime")], "movieid bigint, genre string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = compute_genre_activity(log, genres)
        plan_sections = re.split(
            r"Exchange hashpartitioning\(day#\d+, userid#\d+L, 30\)", final_plan(result)
        )
    assert [(row.ratings, row.raters) for row in result.collect()] == [(100, 100)] * 120
    assert len(plan_sections) == 2 and not re.search("Aggregate|Sort", plan_sections[1])


def test_large_batch_is_written_by_more_tasks_than_session_default(
    spark, log, tmp_path
):
    archive = RatingArchive(spark, str(tmp_path))
    archive.append("all", log)
    assert len({path.name.split("-")[1] for path in tmp_path.rglob("part-*")}) > 16
    assert [(row.row_count, row.files) for row in archive.files_by_day().collect()] == [
        (100, 1)
    ] * 60
