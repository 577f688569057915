"""End-to-end CLI tests, from raw source files to output tables and printed reports."""

import pytest

from filmlake.cli import main
from filmlake.plans.dashboard import Dashboard
from filmlake.plans.live_model import IncrementalModel
from filmlake.plans.rating_ledger import RatingLedger
from filmlake.plans.title_changes import TitleCatalogue
from filmlake.registry import discover_queries
from filmlake.session import SPARK_CONFIG, settings
from filmlake.sources.tables import SOURCE_TABLES, read_parquet_sources, read_source
from filmlake.streaming.tags import UserTagIngest
from tests.datasets import GOLDEN_TABLES, write_delimited_sources
from tests.support import assert_same, read_file_contents, rows_of


@pytest.fixture(autouse=True)
def restore_settings(spark):
    """Restore the Spark config after each test, since CLI commands modify the shared session."""
    with settings(
        spark,
        {
            key: value
            for key, value in SPARK_CONFIG.items()
            if spark.conf.isModifiable(key)
        },
    ):
        yield


def run_cli_on_files(command: str, tables: dict, work_dir) -> int:
    source_dir = write_delimited_sources(tables, work_dir)
    return main(
        [
            command,
            "--catalogue",
            source_dir,
            "--site",
            source_dir,
            "--output",
            str(work_dir / "out"),
        ]
    )


@pytest.mark.parametrize(
    ("file", "first"),
    [("title.ratings.tsv.gz", "|tt0000001|8.0 "), ("links.csv", "|0000001|")],
)
def test_preview_shows_first_rows_of_tsv_and_csv(spark, tmp_path, capsys, file, first):
    assert (
        main(
            [
                "preview",
                f"{write_delimited_sources(GOLDEN_TABLES, tmp_path)}/{file}",
                "--show",
                "1",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert first in stdout and "0000002" not in stdout


def test_sql_and_analyse_query_refreshed_model_without_sources(spark, tmp_path, capsys):
    assert run_cli_on_files("refresh", GOLDEN_TABLES, tmp_path) == 0
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 6
    statement = "SELECT name, average_rating FROM movie JOIN castcrew USING (imdb_id) JOIN name USING (name_id)"
    assert main(["sql", "--model", str(tmp_path / "out"), statement]) == 0
    assert "|Ari Example|8.3" in capsys.readouterr().out

    for source_file in tmp_path.glob("*.*"):
        source_file.write_bytes(b"")
    files_before = read_file_contents(tmp_path / "out")
    assert (
        main(
            [
                "analyse",
                "top_movies",
                "--model",
                str(tmp_path / "out"),
                "--set",
                "year=2016",
            ]
        )
        == 0
    )
    assert "|0000006|Zeta |2016" in capsys.readouterr().out
    assert read_file_contents(tmp_path / "out") == files_before


def test_refresh_reports_first_failed_check_and_writes_nothing(spark, tmp_path, capsys):
    assert (
        run_cli_on_files(
            "refresh",
            GOLDEN_TABLES | {"site_links": GOLDEN_TABLES["site_links"] * 2},
            tmp_path,
        )
        == 1
    )
    assert "movie_unique_key" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_refresh_reports_missing_file(spark, tmp_path, capsys):
    assert (
        run_cli_on_files(
            "refresh",
            {
                name: GOLDEN_TABLES[name]
                for name in GOLDEN_TABLES
                if name != "site_tags"
            },
            tmp_path,
        )
        == 1
    )
    assert "/tags.csv" in capsys.readouterr().err


def test_convert_writes_parquet_tables(spark, golden_dir, tmp_path):
    assert run_cli_on_files("convert", GOLDEN_TABLES, tmp_path) == 0
    for name in SOURCE_TABLES:
        assert_same(
            spark.read.parquet(f"{tmp_path}/out/{name}.parquet"),
            read_source(spark, golden_dir, name),
        )


def test_query_accepts_parameters_and_saves_result(spark, golden_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "top_movies",
                "--tables",
                golden_dir,
                "--set",
                "year=2016",
                "--save",
                f"{tmp_path}/top",
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/top")) == [
        ("0000006", "Zeta", "2016", 9.2)
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["top_films"], "no query top_films"),
        (["top_movies", "--set", "decade=1990"], "it takes year, limit"),
        (["top_movies", "--set", "year=soon"], "takes a number"),
    ],
)
def test_query_reports_invalid_arguments(golden_dir, capsys, arguments, complaint):
    assert main(["query", *arguments, "--tables", golden_dir]) == 1
    assert complaint in capsys.readouterr().err


def test_queries_lists_all_registered_queries(capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_merge_ratings_deduplicates_files_by_content_not_name(
    spark, golden_dir, tmp_path
):
    (tmp_path / "daily.csv").write_text(
        "userId,movieId,rating,timestamp\n7,3,0.5,1600000000\n"
    )
    (tmp_path / "copy.csv").write_text(
        "movieId,userId,rating,timestamp\n3,7,0.5,1600000000\n"
    )
    command = [
        "merge-ratings",
        "--tables",
        golden_dir,
        "--output",
        f"{tmp_path}/out",
        f"{tmp_path}/daily.csv",
    ]
    assert main([*command, f"{tmp_path}/copy.csv"]) == 0
    assert ("0000003", None, None, 3.0, 3, 3.0) in rows_of(
        RatingLedger(spark, f"{tmp_path}/out").ratings()
    )

    (tmp_path / "daily.csv").write_text(
        "userId,movieId,rating,timestamp\n8,3,1.0,1600086400\n"
    )
    assert main(command) == 0
    assert ("0000003", None, None, 2.5, 4, 2.5) in rows_of(
        RatingLedger(spark, f"{tmp_path}/out").ratings()
    )


def test_update_model_applies_rating_file_to_movie_table(spark, golden_dir, tmp_path):
    (tmp_path / "daily.csv").write_text("movieId,rating\n3,0.5\n")
    assert (
        main(
            [
                "update-model",
                "--tables",
                golden_dir,
                "--output",
                f"{tmp_path}/out",
                f"{tmp_path}/daily.csv",
            ]
        )
        == 0
    )
    assert ("0000003", "Gamma", "2017", "101", "0", 3.0) in rows_of(
        IncrementalModel(spark, f"{tmp_path}/out").movie.read()
    )


def test_merge_titles_writes_catalogue(spark, golden_dir, tmp_path):
    assert (
        main(["merge-titles", "--tables", golden_dir, "--output", f"{tmp_path}/titles"])
        == 0
    )
    assert TitleCatalogue(spark, f"{tmp_path}/titles").movies().count() == 7


def test_archive_purge_and_publish_dashboard_for_single_day(
    spark, golden_dir, tmp_path
):
    archive_args = ["--archive", f"{tmp_path}/archive"]
    assert (
        main(
            [
                "archive-ratings",
                *archive_args,
                *[f"{write_delimited_sources(GOLDEN_TABLES, tmp_path)}/ratings.csv"]
                * 2,
            ]
        )
        == 0
    )
    assert (
        main(["purge-campaigns", *archive_args, "--ledger", f"{tmp_path}/ledger"]) == 0
    )
    command = [
        "publish-dashboard",
        *archive_args,
        "--tables",
        golden_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main([*command, "--day", "2017-07-14"]) == 0
    published_df = Dashboard(spark, f"{tmp_path}/out").read().select("genre", "ratings")
    assert rows_of(published_df) == [
        ("Action", 1),
        ("Comedy", 4),
        ("Drama", 2),
        ("Romance", 2),
    ]


def test_stream_processes_all_available_input(spark, golden_dir, tmp_path):
    sources = read_parquet_sources(spark, golden_dir)
    sources["site_tags"].write.parquet(f"{tmp_path}/inbox/site_tags")
    command = [
        "stream",
        "usertag-ingest",
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command) == 1
    assert main([*command, "--tables", golden_dir]) == 0
    assert UserTagIngest(spark, f"{tmp_path}/out", sources).result().count() == 5
