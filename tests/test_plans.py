"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from filmlake.registry import discover_queries
from filmlake.session import settings
from tests.support import final_plan

QUERIES = discover_queries()
MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "filmlake.model.queries"
]


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a query's final plan, with auto-broadcast disabled to simulate large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield lambda name: final_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_queries_avoid_python_udfs_and_forced_broadcasts(plan_of, name):
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan_of(name))


@pytest.mark.parametrize(
    "name", ["split_title_year", "name_table", "castcrew_table", "explode_genres"]
)
def test_cleaning_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_movie_table_uses_filter_pushdown_column_pruning_and_partial_aggregation(
    plan_of,
):
    plan = plan_of("movie_table")
    assert "EqualTo(titletype,movie)" in plan
    assert (
        plan.count("site_ratings.parquet")
        == plan.count("ReadSchema: struct<movieid:bigint,rating:string>")
        == 1
    )
    assert "partial_sum" in plan


def test_top_movies_pushes_down_year_filter_and_avoids_global_sort(plan_of):
    plan = plan_of("top_movies")
    assert (
        "EqualTo(release_year,2017)" in plan
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "name",
    ["yearly_film_charts", "trending_films", "co_liked_films", "genre_signature_tags"],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(name))


def test_point_lookup_pushes_id_filter_down_to_scans(plan_of):
    plan = plan_of("point_lookup")
    assert plan.count("EqualTo(tconst,tt0000001)") == 2


def test_key_checks_do_not_scan_site_ratings(plan_of):
    assert "site_ratings" not in plan_of("quality_report")
