"""Tests for the ML models: holdout accuracy, data leakage and valid output on edge-case input."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from filmlake.definitions import build_definition_sql
from filmlake.functions.scales import SITE_SCALE, parse_site_rating
from filmlake.functions.times import parse_epoch_seconds
from filmlake.learning import queries
from filmlake.learning.attributes import estimate_scores
from filmlake.learning.prerelease import predict_ratings, get_rated_movies
from filmlake.learning.profiles import (
    cluster_films,
    build_film_profiles,
    find_similar_films,
    predict_genres,
)
from filmlake.learning.recommend import contenders
from filmlake.learning.tastes import fit_matrix_factorisation
from filmlake.learning.topics import infer_film_topics
from filmlake.operators.relational import create_literal_df
from filmlake.sources.tables import read_parquet_sources, read_source
from tests.datasets import write_parquet
from tests.support import assert_same, rows_of, run_sql, source_rows

DATASETS = ["sample_dir", "awkward_dir", "golden_dir", "empty_dir"]
WITH_SCORE_DATASETS = pytest.mark.parametrize(
    "data_dir", [*DATASETS, "sparse_dir"], indirect=True
)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    """Write sparse genome scores for ten clusters of films, each film scored on a few of thousands of tags."""
    rng, scores = random.Random(0), []
    for film in range(1_500):
        film_scores = {tagid: 0.2 for tagid in rng.sample(range(100, 3_000), 12)}
        film_scores |= {
            film % 10 * 8 + tag_offset: rng.uniform(0.5, 1) for tag_offset in range(8)
        }
        scores += [
            {"movieid": film, "tagid": tagid, "relevance": f"{score:.3f}"}
            for tagid, score in film_scores.items()
        ]
    return write_parquet({"genome_scores": scores}, tmp_path_factory.mktemp("sparse"))


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_definition(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_definition_sql(name), data_dir).to_pandas()


def split_ratings_by_time(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = run_definition("current_ratings", data_dir)
    is_train = ratings.rated_at < queries.SPLIT_EPOCH_SECONDS
    return ratings[is_train], ratings[~is_train]


def build_expected_vectors(data_dir: str) -> pd.DataFrame:
    return (
        run_definition("parsed_scores", data_dir)
        .pivot(index="movieid", columns="tagid", values="score")
        .fillna(0)
    )


def error(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def test_user_rating_predictions_beat_mean_baseline(spark, data_dir, sample_dir):
    train, holdout = split_ratings_by_time(data_dir)
    result = queries.predict_user_ratings(spark, data_dir).toArrow()
    assert [row[:3] for row in rows_of(result)] == sorted(
        zip(holdout.userid, holdout.movieid, holdout.rating)
    )
    result = result.to_pandas()
    assert result.predicted.between(0.5, 5).all()
    if data_dir == sample_dir:
        assert error(result.rating, result.predicted) <= 0.9 * error(
            result.rating, train.rating.mean()
        )


def test_matrix_factorisation_learns_preferences_not_explained_by_biases(spark):
    rng = random.Random(0)
    ratings = [
        (2**40 + user, film, 5.0 if (user + film) % 2 else 1.0)
        for user in range(60)
        for film in range(30)
    ]
    rng.shuffle(ratings)
    schema = "userid bigint, movieid bigint, rating double"
    train_df = create_literal_df(spark, ratings[300:], schema)
    holdout_df = create_literal_df(spark, ratings[:300], schema)
    result = fit_matrix_factorisation(train_df).predict(holdout_df).toPandas()
    assert error(result.rating, result.predicted) < 0.5


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    train, holdout = split_ratings_by_time(data_dir)
    seen = {
        user: set(films)
        for user, films in train.groupby("userid").movieid
        if len(films) >= 5
    }
    rating_counts = Counter(train.movieid)
    result = queries.recommend_films(spark, data_dir).toPandas().sort_values("position")
    assert set(result.userid) == set(seen)
    for user, recommendations in result.groupby("userid"):
        unseen = rating_counts.keys() - seen[user]
        assert list(recommendations.position) == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert (
            recommendations.movieid.is_unique and set(recommendations.movieid) <= unseen
        )
        assert recommendations.score.is_monotonic_decreasing

    if data_dir == sample_dir:
        liked = set(
            zip(
                holdout.userid[holdout.rating >= 4],
                holdout.movieid[holdout.rating >= 4],
            )
        )
        popular = sorted(rating_counts, key=lambda film: (-rating_counts[film], film))
        baseline = {
            (user, film)
            for user in seen
            for film in [f for f in popular if f not in seen[user]][:10]
        }
        assert len(liked & set(zip(result.userid, result.movieid))) > 1.05 * len(
            liked & baseline
        )


@pytest.mark.parametrize(
    "query", [queries.predict_user_ratings, queries.recommend_films]
)
def test_holdout_user_ratings_do_not_leak(spark, awkward_dir, tmp_path, query):
    ratings_df = read_source(spark, awkward_dir, "site_ratings")
    is_holdout = (
        parse_epoch_seconds("timestamp") >= queries.SPLIT_EPOCH_SECONDS
    ) & parse_site_rating("rating").between(*SITE_SCALE)
    perturbed_df = ratings_df.withColumn(
        "rating", F.when(is_holdout, "0.5").otherwise(F.col("rating"))
    )
    perturbed_df.write.parquet(f"{tmp_path}/site_ratings.parquet")
    before = query(spark, awkward_dir).drop("rating").toArrow()
    assert len(before) and not ratings_df.where(is_holdout).isEmpty()
    assert_same(query(spark, str(tmp_path)).drop("rating"), before)


def test_film_rating_predictions_beat_mean_baseline(spark, data_dir, sample_dir):
    sources = read_parquet_sources(spark, data_dir)
    movies = (
        get_rated_movies(sources["title_basics"], sources["title_ratings"])
        .toArrow()
        .to_pandas()
    )
    is_holdout = movies.tconst.str.endswith(("0", "5"))
    result = queries.predict_film_rating(spark, data_dir).toPandas()
    assert sorted(zip(result.tconst, result.actual)) == sorted(
        zip(movies.tconst[is_holdout], movies.actual[is_holdout])
    )
    assert result.predicted.between(1, 10).all()
    if data_dir == sample_dir:
        assert error(result.actual, result.predicted) <= 0.93 * error(
            result.actual, movies.actual[~is_holdout].mean()
        )


def test_holdout_film_ratings_do_not_leak(spark, sample_dir):
    sources = read_parquet_sources(spark, sample_dir)
    is_holdout = F.col("tconst").endswith("3")
    movies_df = get_rated_movies(sources["title_basics"], sources["title_ratings"])
    perturbed_df = movies_df.withColumn(
        "actual", F.when(is_holdout, 1.0).otherwise(F.col("actual"))
    )
    before_df, after_df = (
        predict_ratings(df, sources["title_principals"], is_holdout)
        for df in (movies_df, perturbed_df)
    )
    assert_same(before_df.drop("actual"), after_df.drop("actual"))


def test_genre_predictions_beat_majority_class_baseline(spark, data_dir, sample_dir):
    films = set(build_expected_vectors(data_dir).index)
    labels = {
        pair
        for pair in rows_of(run_sql(build_definition_sql("site_genres"), data_dir))
        if pair[0] in films
    }
    labels = {(film, genre) for film, genre in labels if genre != queries.NO_GENRE}
    train_labels = {(film, genre) for film, genre in labels if film % 5}
    result = rows_of(queries.infer_film_genre(spark, data_dir))
    films_to_predict = sorted(films - dict(train_labels).keys())
    assert [row[:2] for row in result] == [
        (film, film in dict(labels)) for film in films_to_predict
    ]
    assert {row[2] for row in result} <= {genre for _, genre in train_labels}

    if data_dir == sample_dir:
        ((majority_genre, _),) = Counter(
            genre for _, genre in train_labels
        ).most_common(1)
        gains = [
            ((film, genre) in labels) - ((film, majority_genre) in labels)
            for film, is_holdout, genre in result
            if is_holdout
        ]
        assert np.mean(gains) >= 0.3


def test_holdout_genres_do_not_leak(spark):
    profiles = build_film_profiles(
        source_rows(spark, "genome_scores", [(1, 1, "0.5"), (2, 1, "0.5")])
    )
    genres_df = create_literal_df(spark, [(1, "Drama")], "movieid bigint, genre string")
    assert rows_of(predict_genres(profiles, genres_df, F.col("movieid") == 1)) == [
        (1, True, None),
        (2, False, None),
    ]
    assert rows_of(predict_genres(profiles, genres_df, F.lit(False))) == [
        (2, False, "Drama")
    ]


def test_genre_classifier_supports_hundreds_of_classes(spark):
    films = range(900)
    profiles = build_film_profiles(
        source_rows(
            spark, "genome_scores", [(film, film // 3, "0.9") for film in films]
        )
    )
    genres_df = create_literal_df(
        spark,
        [(film, f"genre {film // 3}") for film in films],
        "movieid bigint, genre string",
    )
    predictions_df = predict_genres(profiles, genres_df, F.col("movieid") % 3 == 0)
    assert rows_of(predictions_df) == [
        (film, True, f"genre {film // 3}") for film in films[::3]
    ]


@WITH_SCORE_DATASETS
def test_similar_films_report_exact_cosine_similarity(spark, data_dir):
    vectors = build_expected_vectors(data_dir)
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    top_k = min(10, len(unit_vectors) - 1)
    np.fill_diagonal(similarities, -np.inf)

    result = find_similar_films(
        build_film_profiles(read_source(spark, data_dir, "genome_scores"))
    ).toPandas()
    result = result.sort_values(
        ["movieid", "similarity", "other_movieid"], ascending=[True, False, True]
    )
    assert list(result.position) == list(range(1, top_k + 1)) * len(unit_vectors)
    film_idx = vectors.index.get_indexer(result.movieid)
    neighbour_idx = vectors.index.get_indexer(result.other_movieid)
    assert list(result.similarity) == pytest.approx(
        similarities[film_idx, neighbour_idx], abs=1e-9
    )
    if len(unit_vectors):
        assert (
            result.similarity >= np.sort(similarities)[film_idx, -top_k] - 1e-9
        ).mean() >= 0.9


@WITH_SCORE_DATASETS
def test_clusters_report_exact_centroid_distances_and_have_low_inertia(spark, data_dir):
    vectors = build_expected_vectors(data_dir)
    result = cluster_films(
        build_film_profiles(read_source(spark, data_dir, "genome_scores"))
    ).toPandas()
    result = result.set_index("movieid").sort_index()
    assert list(result.index) == list(vectors.index)
    centroids = vectors.groupby(result.cluster).mean()
    expected_distances = np.linalg.norm(
        vectors.to_numpy() - centroids.loc[result.cluster].to_numpy(), axis=1
    )
    assert list(result.distance) == pytest.approx(expected_distances, abs=1e-9)

    if len(vectors) >= 100:
        assert list(centroids.index) == list(range(10))
        nearest_cluster = np.argmin(
            [
                np.linalg.norm(vectors - centroid, axis=1)
                for centroid in centroids.to_numpy()
            ],
            axis=0,
        )
        assert (nearest_cluster == result.cluster).mean() >= 0.95
        assert (expected_distances**2).sum() <= 0.6 * (
            (vectors - vectors.mean()) ** 2
        ).to_numpy().sum()


def test_no_cluster_is_empty_with_duplicate_vectors(spark):
    scores_df = source_rows(
        spark, "genome_scores", [(film, 1, str(film % 3)) for film in range(120)]
    )
    result = cluster_films(build_film_profiles(scores_df)).toPandas()
    assert set(result.cluster) == set(range(10)) and result.distance.max() == 0


def test_every_tagged_film_has_topic_distribution(spark, data_dir):
    tags = run_sql("SELECT movieid, tag FROM site_tags WHERE tag IS NOT NULL", data_dir)
    result = queries.tag_topics(spark, data_dir, topics=4).toPandas()
    assert Counter(result.movieid) == {
        film: 4 for film, tag in rows_of(tags) if tag.strip()
    }
    assert all(
        weight == pytest.approx(1) for weight in result.groupby("movieid").weight.sum()
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    topic_names = ["space", "romance", "heist"]
    tags = [
        (user, film, f"{topic_names[film % 3]} {rng.randrange(8)}", None)
        for film in range(90)
        for user in range(10)
    ]
    tags += [(user, 0, "SPACE  1", None) for user in range(500)] + [
        (1, 99, "unheard of", None),
        (1, 98, None, None),
    ]
    topics_df, reversed_input_topics_df = (
        infer_film_topics(source_rows(spark, "site_tags", rows), topics=3)
        for rows in (tags, tags[::-1])
    )
    assert_same(topics_df, reversed_input_topics_df)
    result = topics_df.toPandas()

    dominant_topics = result[(result.weight > 0.7) & (result.movieid < 90)]
    assert sorted(dominant_topics.movieid) == list(range(90))
    for film, topic_label in zip(dominant_topics.movieid, dominant_topics.theme):
        assert {tag.split()[0] for tag in topic_label.split("|")} == {
            topic_names[film % 3]
        }
    assert set(result.movieid) == {*range(90), 99}


def test_topic_model_finds_rare_tag_topic_in_large_vocabulary(spark):
    def generate_tags(films: range, num_tags: int, films_per_tag: int, topic_name: str):
        tag_id = F.floor(F.col("id") / films_per_tag)
        film = films.start + F.pmod(F.xxhash64("id"), F.lit(len(films)))
        return spark.range(num_tags * films_per_tag).select(
            "id", film, F.concat(F.lit(f"{topic_name} "), tag_id)
        )

    tags_df = generate_tags(range(40), 21_000, 8, "common").union(
        generate_tags(range(40, 50), 12_000, 3, "rare")
    )
    result = (
        infer_film_topics(tags_df.toDF("userid", "movieid", "tag"), topics=2)
        .where(F.col("weight") > 0.6)
        .collect()
    )
    topics_by_film = {
        row.movieid: {tag.split()[0] for tag in row.theme.split("|")} for row in result
    }
    assert topics_by_film == {
        film: {"common" if film < 40 else "rare"} for film in range(50)
    }


def test_score_estimates_cover_all_non_training_films_and_beat_mean_baseline(
    spark, data_dir, sample_dir
):
    films = {
        film
        for (film,) in rows_of(run_sql("SELECT movieid FROM site_movies", data_dir))
    }
    known_tag_ids = {
        tagid
        for (tagid,) in rows_of(run_sql("SELECT tagid FROM genome_tags", data_dir))
    }
    scores = run_definition("parsed_scores", data_dir)
    scores = scores[
        scores.score.between(0, 1)
        & scores.movieid.isin(films)
        & scores.tagid.isin(known_tag_ids)
    ]
    train = scores[scores.movieid % 5 != 0]
    actual_scores = dict(zip(zip(scores.movieid, scores.tagid), scores.score))
    expected_pairs = itertools.product(
        sorted(films - set(train.movieid)), sorted(set(train.tagid))
    )

    result = queries.estimate_genome_scores(spark, data_dir).toArrow()
    assert [row[:3] for row in rows_of(result)] == [
        (*pair, actual_scores.get(pair)) for pair in expected_pairs
    ]
    result = result.to_pandas()
    assert result.predicted.between(0, 1).all()
    if data_dir == sample_dir:
        holdout = result.dropna()
        baseline = holdout.tagid.map(train.groupby("tagid").score.mean())
        assert error(holdout.actual, holdout.predicted) <= 0.9 * error(
            holdout.actual, baseline
        )


def test_holdout_scores_do_not_leak(spark, awkward_dir):
    sources = read_parquet_sources(spark, awkward_dir)
    is_holdout = F.col("movieid") % 5 == 0
    perturbed_df = sources["genome_scores"].withColumn(
        "relevance", F.when(is_holdout, "0").otherwise(F.col("relevance"))
    )
    before_df, after_df = (
        estimate_scores(tables, is_holdout)
        for tables in (sources, sources.replacing(genome_scores=perturbed_df))
    )
    assert_same(before_df.drop("actual"), after_df.drop("actual"))


@pytest.mark.parametrize("depth", [1, 40, 5_000])
def test_candidates_include_top_k_per_segment_and_exclude_low_scores(spark, depth):
    skewed_scores = np.random.default_rng(0).pareto(1.0, 3_000).tolist()
    scores_by_segment = {0: skewed_scores, 1: [7.0] * 100 + [0.0] * 100, 2: [0.0] * 50}
    rows = [
        (segment, score)
        for segment, scores in scores_by_segment.items()
        for score in scores
    ]
    candidates = rows_of(
        contenders(create_literal_df(spark, rows, "segment int, score double"), depth)
    )
    for segment, scores in scores_by_segment.items():
        cutoff = sorted(scores, reverse=True)[:depth][-1]
        candidate_scores = sorted(
            score
            for candidate_segment, score in candidates
            if candidate_segment == segment
        )
        assert [score for score in candidate_scores if score >= cutoff] == sorted(
            score for score in scores if score >= cutoff
        )
        assert min(candidate_scores) >= 0.95 * cutoff
