"""Tests for the model tables and ranking reports against a hand-computed golden dataset."""

import math

import pytest
from pyspark.sql.types import StructType

from filmlake.analysis import rankings
from filmlake.model.actions import get_latest_ratings
from filmlake.model.movies import build_movie
from filmlake.model.tables import build_model
from filmlake.operators.relational import create_literal_df
from filmlake.sources.delimited import read_delimited_sources
from filmlake.sources.model_store import MODEL_SCHEMAS
from filmlake.sources.tables import Sources, read_parquet_sources
from tests.datasets import GOLDEN_TABLES, write_delimited_sources
from tests.support import assert_same, final_plan, rows_of


@pytest.fixture(scope="module", params=["parquet", "delimited"])
def model(spark, golden_dir, tmp_path_factory, request):
    if request.param == "parquet":
        return build_model(read_parquet_sources(spark, golden_dir))
    source_dir = write_delimited_sources(
        GOLDEN_TABLES, tmp_path_factory.mktemp("delivery")
    )
    return build_model(read_delimited_sources(spark, source_dir, source_dir))


def test_tables_match_declared_schemas(model):
    for name, schema in MODEL_SCHEMAS.items():
        assert (
            model[name].schema.simpleString()
            == StructType.fromDDL(schema).simpleString()
        )


def test_movie_combines_ratings_from_both_sources(model):
    assert rows_of(model["movie"]) == [
        ("0000001", "Alpha", "2017", "90", "0", 8.3),  # 8.25, rounded half up
        ("0000002", "Beta", "2017", "\\N", "0", 9.0),
        (
            "0000003",
            "Gamma",
            "2017",
            "101",
            "0",
            4.3,
        ),  # Site ratings only, so on the five-point scale
        ("0000004", "Delta", "\\N", "80", "1", None),
        (
            "0000006",
            "Zeta",
            "2016",
            "120",
            "0",
            9.2,
        ),  # The linked film is missing from site_movies
        (
            "0000008",
            "Theta",
            "2017",
            "88",
            "0",
            None,
        ),  # Has a site rating count but a null mean
        ("10000007", "Eta", "2017", "95", "0", 9.0),
    ]


def test_genres_from_both_sources_are_merged(model):
    assert rows_of(model["moviegenre"]) == [
        ("0000001", "Comedy"),
        ("0000001", "Drama"),
        ("0000001", "Romance"),
        ("0000002", "Drama"),
        ("0000003", "Comedy"),
        ("0000004", "Horror"),
        ("0000005", "Animation"),
        ("0000006", "Action"),
        ("0000008", "Western"),
        ("10000007", "Action"),
    ]


def test_name_and_castcrew_preserve_all_rows(model):
    assert rows_of(model["name"]) == [
        ("0000001", "Ari Example", "1950", "\\N"),
        ("0000002", "Bo Sample", "1900", "1980"),
    ]
    assert rows_of(model["castcrew"]) == [
        ("0000001", "0000001", "director"),
        ("0000001", "0000005", "director"),
        ("0000002", "0000001", "composer"),
    ]


def test_user_tags_require_link_and_genome_scores_also_require_label(model):
    assert [tag for _, tag, _ in rows_of(model["usertag"])] == [
        "funny",
        "epic",
        "epic",
        "Epic",
        "epic",
    ]
    assert rows_of(model["genometag"]) == [
        ("0000001", "moody", 0.5),
        ("0000001", "spying", 0.25),
    ]


def test_rankings_are_sorted(model):
    top_movies_df = rankings.get_top_movies(model["movie"], 2017, 3)
    assert [movie.imdb_id for movie in top_movies_df.collect()] == [
        "0000002",
        "10000007",
        "0000001",
    ]
    assert rankings.get_top_genres(
        model["movie"], model["moviegenre"], 20
    ).collect() == [
        ("Action", 9.1),
        ("Drama", 8.65),
        ("Romance", 8.3),
        ("Comedy", 6.3),
        ("Horror", None),
        ("Western", None),
    ]
    assert rankings.get_top_genres(
        model["movie"], model["moviegenre"], 20, year=2016
    ).collect() == [("Action", 9.2)]
    assert rankings.count_top_movie_tags(
        model["movie"], model["usertag"]
    ).collect() == [("epic", 3), ("Epic", 1)]


def test_rating_rescaling_affects_only_site_only_movies(spark, golden_dir):
    sources = read_parquet_sources(spark, golden_dir)
    changed_df = build_movie(sources, one_scale=True).exceptAll(build_movie(sources))
    assert rows_of(changed_df.select("imdb_id", "average_rating")) == [("0000003", 8.5)]


def test_model_is_independent_of_input_partitioning(spark, awkward_dir):
    sources = read_parquet_sources(spark, awkward_dir)
    repartitioned_model = build_model(
        Sources(lambda name: sources[name].repartition(5))
    )
    for name, expected_df in build_model(sources).items():
        assert_same(repartitioned_model[name], expected_df)


def test_latest_ratings_preserve_full_precision_without_sorting(spark):
    max_timestamp = 9_999_999_999
    next_float = math.nextafter(0.5, 1)
    rows = [
        *((1, 1, rating, max_timestamp) for rating in (0.5, next_float, 0.5)),
        (1, 1, 5.0, max_timestamp - 1),
        (2, 1, 0.5, 1),
        (2, 1, 5.0, 0),
    ]
    latest_df = get_latest_ratings(
        create_literal_df(
            spark, rows, "userid bigint, movieid bigint, rating double, rated_at bigint"
        )
    )
    assert rows_of(latest_df) == [(1, 1, next_float, max_timestamp), (2, 1, 0.5, 1)]
    assert "Sort" not in final_plan(latest_df)
