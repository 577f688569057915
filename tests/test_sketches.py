"""Tests that compare sketch-based approximate reports with exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.analysis import queries, sketches
from filmlake.definitions import build_definition_sql, with_dependency_ctes
from tests.support import rows_of, run_sql, source_rows

EXACT_REACH_SQL = """
-- uses: valid_ratings, site_genres
SELECT genre, coalesce(month, 'all') AS period, count(*) AS ratings, count(DISTINCT userid) AS raters
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM valid_ratings JOIN site_genres USING (movieid))
GROUP BY genre, ROLLUP (month)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, data_dir):
    estimated = rows_of(queries.approx_audience_reach(spark, data_dir))
    exact = rows_of(run_sql(with_dependency_ctes(EXACT_REACH_SQL), data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_reach_sketches_stay_small_at_high_cardinality(spark):
    ratings_df = (
        spark.range(300_000)
        .select("id", F.lit(1), F.lit(0))
        .toDF("userid", "movieid", "rated_at")
    )
    sketches_df = sketches.build_reach_sketches(
        ratings_df, source_rows(spark, "site_movies", [(1, "Alpha", "Drama|Drama|")])
    )
    assert len(sketches_df.first().viewers) < 10_000
    assert [
        row.raters for row in sketches.reach(sketches_df).collect()
    ] == pytest.approx([300_000] * 2, rel=0.05)


def assert_quantiles(report, scores_by_tag):
    assert {row.tagid for row in report} == set(scores_by_tag)
    for row in report:
        values = np.array(scores_by_tag[row.tagid])
        assert row.scores == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                (values < row[name]).mean() - 0.005
                <= probability
                <= (values <= row[name]).mean() + 0.005
            )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    scores_by_tag = defaultdict(list)
    for _, tagid, score, _ in rows_of(
        run_sql(build_definition_sql("parsed_scores"), data_dir)
    ):
        if score is not None:
            scores_by_tag[tagid].append(score)
    assert_quantiles(
        queries.approx_relevance_quantiles(spark, data_dir).collect(), scores_by_tag
    )


def test_quantiles_stay_accurate_after_merging_many_sketches(spark):
    values = np.random.default_rng(0).beta(1, 6, 100_000).round(6).tolist()
    scores_df = source_rows(
        spark,
        "genome_scores",
        [(movieid, 1, str(value)) for movieid, value in enumerate(values)],
    )
    report_df = sketches.estimate_relevance_quantiles(
        scores_df.repartition(20), source_rows(spark, "genome_tags", [])
    )
    assert_quantiles(report_df.collect(), {1: values})


def assert_frequent_tags(report, tags):
    counts = Counter(tag for tag in tags if tag is not None)
    total_uses = counts.total()
    assert {row.tag for row in report} >= {
        tag for tag in counts if counts[tag] >= 0.005 * total_uses
    }
    for row in report:
        assert (
            counts[row.tag] >= 0.004 * total_uses
            and abs(row.uses - counts[row.tag]) <= 0.001 * total_uses
        )
        assert row.total_uses == total_uses


def test_finds_all_frequent_tags(spark, data_dir):
    tags = run_sql("SELECT tag FROM site_tags", data_dir)["tag"].to_pylist()
    assert_frequent_tags(queries.approx_frequent_tags(spark, data_dir).collect(), tags)


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_size(spark):
    tags = (
        ["hot"] * 60_000
        + ["just enough 🎬"] * 1_000
        + [""] * 1_000
        + ["just short"] * 799
    )
    tags += [f"rare {i}" for i in range(200_000 - len(tags))] + [None] * 5_000
    random.Random(0).shuffle(tags)
    site_tags_df = source_rows(spark, "site_tags", [(1, 1, tag, None) for tag in tags])
    assert_frequent_tags(
        sketches.estimate_frequent_tags(site_tags_df.repartition(4)).collect(), tags
    )
