"""Tests for reports on small synthetic tables against hand-computed results, covering ties, nulls and boundaries."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from filmlake.registry import discover_queries
from filmlake.sources.tables import SCHEMAS, SOURCE_TABLES, parse_column_names
from tests.datasets import GOLDEN_TABLES, Tables, table, write_parquet
from tests.support import rows_of

Case = tuple[Tables, list[tuple]]

CASES: dict[str, Callable[[], Case]] = {}
SECONDS_PER_DAY = 86_400


def case(build: Callable[[], Case]) -> Callable[[], Case]:
    """Register a function that returns the input tables and ordered expected rows for the query of the same name."""
    CASES[build.__name__] = build
    return build


def rows(**tables: list[tuple]) -> Tables:
    """Build tables by mapping each tuple to the leading columns of the table's schema."""
    return {
        name: [dict(zip(parse_column_names(SCHEMAS[name]), row)) for row in records]
        for name, records in tables.items()
    }


def movies(*movie_specs: tuple) -> Tables:
    """Build source tables for linked movies from (year, catalogue genres, rating, votes) tuples, with IDs from 1."""
    indexed_specs = list(enumerate(movie_specs, start=1))
    titles = [
        (f"tt{n}", "movie", f"M{n}", None, "0", year, None, "90", genres)
        for n, (year, genres, *_) in indexed_specs
    ]
    return rows(
        title_basics=titles,
        title_ratings=[
            (f"tt{n}", rating, str(votes))
            for n, (_, _, rating, votes) in indexed_specs
            if rating
        ],
        site_movies=[(n,) for n, _ in indexed_specs],
        site_links=[(n, str(n)) for n, _ in indexed_specs],
    )


def noon(day: int) -> datetime:
    return datetime(2018, 12, day, 12, tzinfo=UTC)


def make_change_record(update_id: int, day: int, *fields: str | None) -> tuple:
    return update_id, date(2018, 12, 24), noon(day), *fields


@case
def current_ratings() -> Case:
    first_user_ratings = [
        (1, 1, "2.0", "10"),
        (1, 1, "4", "20"),
        (1, 1, "4.0", "020"),
        (1, 1, "3.0", "20"),
        (1, 1, "5.5", "30"),
    ]
    boundary_ratings = [
        (2, 1, "0.5", "9999999999"),
        (2, 1, "5", "10000000000"),
        (3, 1, "0.4", "1"),
    ]
    return rows(site_ratings=first_user_ratings + boundary_ratings), [
        (1, 1, 4.0, 20, 3),
        (2, 1, 0.5, 9_999_999_999, 1),
    ]


@case
def typed_movie_table() -> Case:
    return GOLDEN_TABLES, [
        ("0000001", "Alpha", 2017, 90, False, 8.3, 8),
        ("0000002", "Beta", 2017, None, False, 9.0, 10),
        ("0000003", "Gamma", 2017, 101, False, 8.5, 2),
        ("0000004", "Delta", None, 80, True, None, None),
        ("0000006", "Zeta", 2016, 120, False, 9.2, 50),
        ("0000008", "Theta", 2017, 88, False, None, None),
        ("10000007", "Eta", 2017, 95, False, 9.0, 4),
    ]


@case
def typed_name_table() -> Case:
    people = [("nm01", "\\N", "0950", "19??"), ("nm02", "", " 1950", "\\N")]
    return rows(name_basics=people), [("01", None, 950, None), ("02", "", None, None)]


@case
def typed_usertag_table() -> Case:
    tags = [
        (1, 1, "a", str(SECONDS_PER_DAY + 1)),
        (1, 1, None, "1500000000000"),
        (1, 2, "unlinked", "1"),
    ]
    expected = [
        ("07", None, None),
        ("07", "a", datetime(1970, 1, 2, 0, 0, 1, tzinfo=UTC)),
    ]
    return rows(site_tags=tags, site_links=[(1, "07")]), expected


@case
def source_profile() -> Case:
    profile = {
        (source, name): (0, 0, 0, 0, None)
        for source in SOURCE_TABLES
        for name in parse_column_names(SCHEMAS[source])
    }
    profile |= {
        ("site_links", "movieid"): (5, 0, 0, 5, 4),
        ("site_links", "imdbid"): (5, 1, 2, 3, 3),
    }
    links = [(1, "\\N"), (2, "\\N"), (3, None), (4, "🎬🎬🎬"), (-100, "\\n")]
    return rows(site_links=links), sorted(
        (*column, *metrics) for column, metrics in profile.items()
    )


@case
def key_violations() -> Case:
    tables = rows(
        title_basics=[("tt1",), ("x1y",), ("tt01",), ("tt",), ("none",)],
        name_basics=[("nm1",)],
        site_links=[(1, None), (2, "1"), (3, "x1"), (4, " ")],
    )
    title_violations = [
        ("title_basics", "", "blank", 2),
        ("title_basics", "1", "repeated", 2),
    ]
    return tables, [("site_links", None, "null", 1), *title_violations]


@case
def orphan_report() -> Case:
    return GOLDEN_TABLES | {
        "site_links": [*GOLDEN_TABLES["site_links"], {"movieid": "9"}]
    }, [
        ("castcrew.imdb_id", 3, 1, 1),
        ("castcrew.name_id", 3, 0, 0),
        ("genome_scores.movieid", 4, 0, 0),
        ("genome_scores.tagid", 4, 1, 1),
        ("genometag.imdb_id", 3, 1, 0),
        ("moviegenre.imdb_id", 11, 2, 1),
        ("site_ratings.movieid", 7, 0, 0),
        ("site_tags.movieid", 6, 0, 0),
        ("usertag.imdb_id", 6, 1, 0),
    ]


@case
def crew_credit_coverage() -> Case:
    credits = [
        ("tt1", "1", "a", "director"),
        ("tt1", "2", "a", "director"),
        ("tt1", "3", "b", "director"),
    ]
    tables = rows(
        title_basics=[("tt1", "movie"), ("tt2", None)],
        title_crew=[("tt1", "a,a,, b", "\\N"), ("tt2", None, "c")],
        title_principals=[
            *credits,
            ("tt1", "4", "c", "Writer"),
            ("tt3", "1", "c", "writer"),
        ],
    )
    return tables, [(None, "writer", 0, 1, 1), ("movie", "director", 1, 1, 1)]


@case
def link_agreement_audit() -> Case:
    titles = table("""
        tconst;titletype;primarytitle;startyear
        tt1;movie;The Mill;2000
        zz1;short;Other;1990
        tt2;short;Mill;19??
    """)
    films = [
        (1, " MILL, The (Le Moulin) (2000)"),
        (2, "Mill (2001)"),
        (3, "Míll (2001)"),
    ]
    films += [(4, "A Mill (2001)"), (5, None)]
    links = [(1, "1"), (2, "1"), (3, "1"), (4, "2"), (5, "1"), (6, "1"), (7, "01")]
    return rows(site_movies=films, site_links=links) | {"title_basics": titles}, [
        (1, "tt1", "agrees"),
        (2, "tt1", "year_differs"),
        (3, "tt1", "title_differs"),
        (4, "tt2", "not_a_movie"),
        (5, "tt1", "title_differs"),
        (6, "tt1", "no_site_film"),
        (7, None, "no_title"),
    ]


@case
def match_unlinked_films() -> Case:
    titles = table("""
        tconst;titletype;primarytitle;startyear
        tt9;movie;The Mill;2001
        tt10;movie;Mill;1999
        tt2;movie;Mall;2000
        tt3;movie;Mill;2002
        tt4;short;Mill;2000
        tt5;movie;Malls;2000
    """)
    films = [(1, "Mill (2000)"), (2, "Mil🎬l (2003)"), (3, "Mill (2000)"), (4, "Mill")]
    tables = rows(site_movies=films, site_links=[(2, None), (3, "9")]) | {
        "title_basics": titles
    }
    return tables, [(1, "tt10", 0, 1, 3), (2, "tt3", 1, 1, 1)]


@case
def title_history() -> Case:
    updates = [
        make_change_record(1, 5, "tt1", "movie", "Old"),
        make_change_record(2, 1, "tt1", "movie", "Old", "not versioned"),
    ]
    updates += [
        make_change_record(3, 2, "tt1", "movie", "Loser"),
        *[make_change_record(4, 2, "tt1", "movie", None)] * 2,
    ]
    updates += [
        make_change_record(5, 3, "tt2", "short", "New"),
        make_change_record(6, 3, "tt", "movie", "No id"),
    ]
    return rows(title_basics=[("tt1", "movie", "Old")], title_updates=updates), [
        ("tt1", 1, "movie", "Old", None, None, None, None, noon(2)),
        ("tt1", 2, "movie", None, None, None, None, noon(2), noon(5)),
        ("tt1", 3, "movie", "Old", None, None, None, noon(5), None),
        ("tt2", 1, "short", "New", None, None, None, noon(3), None),
    ]


@case
def catalogue_changes() -> Case:
    snapshot = [
        ("tt1", "movie", "A"),
        ("tt2", "movie", "B"),
        ("tt3", "short", "C"),
        ("tt4", "movie", "D"),
    ]
    updates = [
        make_change_record(2, 1, "tt1", "movie", "Z"),
        make_change_record(1, 2, "tt1", "movie", "A"),
        make_change_record(3, 1, "tt2", "Movie", "B"),
    ]
    updates += [
        make_change_record(4, 1, "tt3", "movie", "C"),
        make_change_record(5, 1, "tt4", "movie", "d", None, "\\N"),
    ]
    expected = [
        ("tt2", "removed", None),
        ("tt3", "added", None),
        ("tt4", "changed", "title,is_adult"),
    ]
    return rows(title_basics=snapshot, title_updates=updates), expected


@case
def film_mart_export() -> Case:
    tables = movies(("2000", "b,Z", "7.0", 5), ("\\N", "\\N", None, 0)) | rows(
        name_basics=[("nm1", "ann"), ("nm2", "Bo"), ("nm3", "Bo"), ("nm4", "Cy")],
        title_principals=[
            ("tt1", str(n), f"nm{n}", "director" if n < 4 else "actor")
            for n in range(5)
        ],
        site_tags=[(1, 1, tag) for tag in ("b", "b", "a", "a", "A", None, None, None)],
        genome_tags=list(enumerate("vwxyz")),
        genome_scores=[
            (1, 0, "n/a"),
            (1, 1, "0.5"),
            (1, 2, "0.5"),
            (1, 3, "0.5"),
            (1, 4, "0.9"),
        ],
    )
    populated_row = ("1", "M1", 2000, 7.0, 5, "Z|b", "Bo|ann", 8, "a", "z|w|x")
    return tables, [
        populated_row,
        ("2", "M2", None, None, None, None, None, 0, None, None),
    ]


@case
def yearly_film_charts() -> Case:
    tables = movies(
        *[("2000", None, "7.0", 100)] * 10,
        ("2000", None, "7.0", 101),
        ("2000", None, "9.9", 99),
    )
    ranked_ids = [11, 1, 10, 2, 3, 4, 5, 6, 7, 8]
    return tables, [
        (2000, rank, str(n), f"M{n}", 7.0, 100 + (n == 11))
        for rank, n in enumerate(ranked_ids, start=1)
    ]


@case
def genre_year_trends() -> Case:
    first_year_movies = [
        ("2000", "A,B", "7.1", 1),
        *[("2000", "A,B", "7.0", 1)] * 3,
        ("2000", "C", "6.0", 1),
    ]
    return movies(
        *first_year_movies,
        ("2001", "A", "5.0", 1),
        ("2002", "B", "4.0", 1),
        ("2001", "B", None, 0),
    ), [
        ("A", 2000, 4, 7.03, 1, None),
        ("A", 2001, 1, 5.0, 1, 7.03),
        ("B", 2000, 4, 7.03, 1, None),
        ("B", 2002, 1, 4.0, 1, None),
        ("C", 2000, 1, 6.0, 3, None),
    ]


@case
def genre_decade_totals() -> Case:
    return movies(
        ("1999", "A,B", "8.0", 10), ("2000", "A", "5.0", 1), ("\\N", "\\N", None, 0)
    ), [
        ("all", None, None, 3, 11, 6.5),
        ("decade", None, None, 1, 0, None),
        ("decade", None, 1990, 1, 10, 8.0),
        ("decade", None, 2000, 1, 1, 5.0),
        ("genre", None, None, 1, 0, None),
        ("genre", "A", None, 2, 11, 6.5),
        ("genre", "B", None, 1, 10, 8.0),
        ("genre_decade", None, None, 1, 0, None),
        ("genre_decade", "A", 1990, 1, 10, 8.0),
        ("genre_decade", "A", 2000, 1, 1, 5.0),
        ("genre_decade", "B", 1990, 1, 10, 8.0),
    ]


@case
def source_rating_gap() -> Case:
    tables = movies(
        (None, "A,B", "2.0", 1),
        (None, "A,B", "4.0", 900),
        (None, "A", "6.0", 1),
        (None, "A", "9.0", 1),
    )
    ratings = rows(
        site_ratings=[(1, 1, "1.0"), (1, 2, "3.0"), (1, 3, "1.0"), (2, 3, "3.0")]
    )
    return tables | ratings, [
        ("A", 3, 4.0, 4.0, 4 / 3, 0.5),
        ("B", 2, 3.0, 4.0, 1.0, None),
    ]


@case
def genre_crosswalk() -> Case:
    tables = movies(
        (None, "Y,X,Wide", None, 0),
        (None, "Wide", None, 0),
        (None, "Wide,\\N", None, 0),
    )
    films = rows(
        site_movies=[
            (1, "M1", "one|one||two"),
            (2, "M2", "two"),
            (3, "M3"),
            (4, "M4", "one|unlinked"),
        ]
    )
    return tables | films, [("one", "X", 1, 1.0), ("two", "Wide", 2, 2 / 3)]


@case
def person_careers() -> Case:
    tables = movies(
        ("1990", None, "8.0", 1),
        ("\\N", None, "8.0", 1),
        ("2001", None, "5.0", 1),
        ("\\N", None, None, 0),
    )
    credits = [
        (f"tt{n}", str(ordering), "nm1", "actor")
        for ordering, n in enumerate([2, 1, 1, 3, 4, 5])
    ]
    people = rows(
        title_principals=[*credits, ("tt4", "9", "nm2", None)],
        name_basics=[("nm1", "bo"), ("x1", "Cy")],
    )
    expected = [
        ("1", "actor", "Cy", 4, 1990, 2001, 7.0, "1"),
        ("2", None, None, 1, None, None, None, None),
    ]
    return tables | people, expected


@case
def frequent_collaborators() -> Case:
    tables = movies(
        (None, None, "8.0", 1), (None, None, "5.0", 1), (None, None, None, 0)
    )
    casts = {"tt1": ["nm1", "nm2", "nm3"], "tt2": ["nm2", "nm4", "nm4"], "tt3": ["nm2"]}
    credits = [
        (title, str(n), person, "actress")
        for title, cast in casts.items()
        for n, person in enumerate(cast)
    ]
    credits += [(title, "9", "nm1", "director") for title in casts]
    duplicate_link_tables = rows(
        title_principals=credits, site_links=[(1, "1"), (2, "1")]
    )
    return tables | duplicate_link_tables, [("1", "2", 4, 7.0), ("1", "3", 2, 8.0)]


@case
def tag_vocabulary() -> Case:
    tags = [
        (1, 1, "so slow"),
        (1, 1, "so slow"),
        (2, 1, "SO\t slow "),
        (1, 2, "SO\t slow "),
        (3, 1, " so slow"),
    ]
    tags += [(1, 1, "É"), (1, 1, "e"), (1, 1, " \n"), (1, 1, None)]
    expected = [
        ("e", "e", 1, 1, 1, 1),
        ("so slow", "SO\t slow ", 3, 5, 2, 3),
        ("é", "É", 1, 1, 1, 1),
    ]
    return rows(site_tags=tags), expected


@case
def genre_signature_tags() -> Case:
    tables = movies(
        *[(None, "A", None, 0)] * 4,
        (None, "B", None, 0),
        (None, "B", None, 0),
        (None, "\\N", None, 0),
    )
    films_by_tag = {
        "wide": [1, 2, 3, 4],
        "b": [1, 2, 3, 3, 7],
        "a": [2, 3, 4],
        "all": [1, 2, 3, 4, 5],
    }
    films_by_tag |= {"rare": [1, 2, 2], None: [6]}
    tags = rows(
        site_tags=[
            (1, film, tag) for tag, films in films_by_tag.items() for film in films
        ]
    )
    expected = [
        ("A", 1, "wide", 4, 1.25),
        ("A", 2, "a", 3, 1.25),
        ("A", 3, "b", 3, 1.25),
        ("A", 4, "all", 4, 1.0),
    ]
    return tables | tags, expected


@case
def tag_sentiment() -> Case:
    ratings = [
        (1, 1, "1.0", "10"),
        (1, 1, "4.0", "20"),
        (1, 1, "2.0", "20"),
        (1, 1, "9", "15"),
        (2, 2, "5.0", "1"),
    ]
    tags = [(1, 1, "a", "19"), (1, 1, "a", "19"), (1, 1, "a", "20"), (1, 1, "a", "9")]
    tags += [(1, 2, "b", "30"), (1, 1, "c", "x")]
    return rows(site_ratings=ratings, site_tags=tags), [
        ("a", 3, 2, 2.5),
        ("b", 1, 0, None),
    ]


@case
def genome_rating_drivers() -> Case:
    tables = movies(
        (None, None, "7.0", 1),
        (None, None, "8.0", 1),
        (None, None, "9.0", 1),
        (None, None, None, 0),
    )
    scores_by_tag = {
        0: ["0.25", "0.75", "0.5", "1"],
        1: ["0.5", "0.5", "0.5"],
        2: ["0", "1", "n/a"],
    }
    genome = rows(
        genome_tags=[(0, "varied"), (1, "constant"), (2, "few")],
        genome_scores=[
            (film, tag, score)
            for tag, scores in scores_by_tag.items()
            for film, score in enumerate(scores, 1)
        ],
    )
    return tables | genome, [
        ("constant", 3, None, 0.5, 0.5),
        ("few", 2, None, None, 0.5),
        ("varied", 3, 0.5, 0.5, 0.5),
    ]


@case
def film_rating_history() -> Case:
    ratings = [
        *[(1, 1, "1.0", str(31 * SECONDS_PER_DAY - 1))] * 2,
        (1, 1, "4.0", str(31 * SECONDS_PER_DAY)),
        (1, 1, "5.0", str(90 * SECONDS_PER_DAY)),
    ]
    return rows(site_ratings=[*ratings, (1, 1, "0", str(60 * SECONDS_PER_DAY))]), [
        (1, date(1970, 1, 1), 2, 1.0, 2, 1.0),
        (1, date(1970, 2, 1), 1, 4.0, 3, 2.0),
        (1, date(1970, 4, 1), 1, 5.0, 4, 2.75),
    ]


@case
def trending_films() -> Case:
    sunday = str(11 * SECONDS_PER_DAY - 1)
    monday = str(11 * SECONDS_PER_DAY)
    two_weeks_later = str(25 * SECONDS_PER_DAY)
    events = [
        (1, sunday),
        (1, monday),
        (2, sunday),
        (2, monday),
        (2, monday),
        (3, monday),
        (3, monday),
        (2, two_weeks_later),
    ]
    return rows(
        site_ratings=[(1, film, "3.0", timestamp) for film, timestamp in events],
        site_movies=[(2, "Two (1999)")],
    ), [
        (date(1970, 1, 5), 1, 1, None, 1, 0, 3.0),
        (date(1970, 1, 5), 2, 2, "Two (1999)", 1, 0, 3.0),
        (date(1970, 1, 12), 1, 3, None, 2, 0, 3.0),
        (date(1970, 1, 12), 2, 2, "Two (1999)", 2, 1, 3.0),
        (date(1970, 1, 26), 1, 2, "Two (1999)", 1, 0, 3.0),
    ]


@case
def rating_bursts() -> Case:
    # Daily rating counts per film. A count of 20 is exactly 5x the daily mean of 112 ratings over 28 days.
    counts_by_film = {1: {1: 500, 2: 112, 30: 20}, 2: {2: 113, 30: 20}, 3: {30: 19}}
    daily_counts = [
        (film, day, count)
        for film, by_day in counts_by_film.items()
        for day, count in by_day.items()
    ]
    ratings = [
        (film * (n > 0), film, "2.0", str(day * SECONDS_PER_DAY))
        for film, day, count in daily_counts
        for n in range(count)
    ]
    return rows(site_ratings=[*ratings, (1, 3, "n/a", str(30 * SECONDS_PER_DAY))]), [
        (1, date(1970, 1, 2), 500, 0, 2.0, 499),
        (1, date(1970, 1, 3), 112, 500, 2.0, 111),
        (1, date(1970, 1, 31), 20, 112, 2.0, 19),
        (2, date(1970, 1, 3), 113, 0, 2.0, 112),
    ]


@case
def person_influence() -> Case:
    # The scores of a and b sum to 2, so each iteration updates b's score from x to 0.15 + 0.85 * (1 / 2 + x / 4).
    fixed_point = 0.575 / (1 - 0.2125)
    b_score = fixed_point + (1 - fixed_point) * 0.2125**10
    credits = [
        ("t1", "1", "a"),
        ("t1", "2", "b"),
        ("t1", "3", "b"),
        ("t2", "1", "a"),
        ("t3", "1", "c"),
    ]
    return rows(title_principals=credits), [
        ("a", 2, 2 - b_score),
        ("b", 1, b_score),
        ("c", 1, 1.0),
    ]


@case
def rater_adjusted_ratings() -> Case:
    # Both latest ratings are 2 from the mean, so each iteration updates a film's bias from x to (2 - (2 - x) / 6) / 6.
    film_bias = 2 / 7 + (1 / 3 - 2 / 7) / 36**4
    ratings = [(1, 1, "0.5", "1"), (1, 1, "5.0", "2"), (2, 2, "1.0", "1")]
    return rows(site_ratings=ratings), [
        (1, 1, 5.0, 3 + film_bias),
        (2, 1, 1.0, 3 - film_bias),
    ]


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because tiny Spark jobs are mostly idle."""

    def run_query(name: str, data_dir: str) -> list[tuple]:
        return rows_of(discover_queries()[name](spark.newSession(), data_dir))

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        data_dirs = {
            name: write_parquet(CASES[name]()[0], tmp_path_factory.mktemp(name))
            for name in case_names
        }
        yield {
            name: pool.submit(run_query, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    def approx_if_float(value):
        return (
            pytest.approx(value, abs=1e-12, rel=0)
            if isinstance(value, float)
            else value
        )

    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in CASES[name]()[1]
    ]
