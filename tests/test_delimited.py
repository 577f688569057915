"""Tests for reading and writing the source TSV and CSV formats. The malformed lines are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from filmlake.operators.relational import create_literal_df
from filmlake.quality.profiling import unpivot_to_cells
from filmlake.sources import delimited
from filmlake.sources.delimited import (
    CATALOGUE_TSV,
    SITE_CSV,
    MissingColumns,
    peek,
    read_delimited,
    write_delimited,
)
from tests.datasets import TITLE_NAMES, TAGS
from tests.support import final_plan, rows_of


@pytest.mark.parametrize("dialect", [CATALOGUE_TSV, SITE_CSV], ids=["tsv", "csv"])
def test_round_trip_preserves_values(spark, tmp_path, dialect):
    edge_cases = [
        '"',
        '""',
        '"a"',
        ' "a" ',
        '\\"',
        ",",
        "first",
        "NA",
        "\u2028",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "a\rb",
    ]
    rows = [
        (text, str(index), text)
        for index, text in enumerate([*TITLE_NAMES, *TAGS, *edge_cases, "x" * 50_000])
    ]
    path = str(tmp_path / "table")
    write_delimited(
        create_literal_df(
            spark, rows, "first string, place string, last string"
        ).repartition(3),
        path,
        dialect,
    )

    unwritable_to_space = str.maketrans(dict.fromkeys(dialect.unwritable, " "))
    expected = {
        tuple((value or "").translate(unwritable_to_space) or None for value in row)
        for row in rows
    }
    actual = rows_of(read_delimited(spark, path, dialect))
    assert len(actual) == len(rows) and set(actual) == expected


def test_catalogue_files_are_gzipped_and_unquoted(spark, tmp_path):
    df = create_literal_df(
        spark, [("#1", None, '"Open')], "a string, b string, c string"
    )
    write_delimited(df, str(tmp_path / "table"), CATALOGUE_TSV)
    (part_file,) = (tmp_path / "table").glob("part-*.gz")
    assert gzip.decompress(part_file.read_bytes()) == b'a\tb\tc\n#1\t\t"Open\n'


def test_short_lines_are_padded_and_extra_fields_dropped(spark, tmp_path):
    (tmp_path / "links.csv").write_bytes(
        b"movieId,imdbId\r\n1\r\n2,0000002,surplus\r\n"
    )
    links_df = read_delimited(spark, str(tmp_path / "links.csv"), SITE_CSV)
    assert links_df.dtypes == [("movieid", "string"), ("imdbid", "string")]
    assert rows_of(links_df) == [("1", None), ("2", "0000002")]


def test_columns_are_resolved_by_name_not_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("movieId,imdbId\n1,0000001\n")
    (tmp_path / "b.csv").write_text("imdbId,movieId\n0000002,2\n")
    expected = [("1", "0000001"), ("2", "0000002")]
    assert (
        rows_of(
            read_delimited(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], SITE_CSV)
        )
        == expected
    )
    (tmp_path / "c [late] 100%.csv").write_text(
        "\nimdbId,note,movieId\n0000003,extra,3\n"
    )
    (tmp_path / "d.csv").touch()
    combined_df = read_delimited(spark, str(tmp_path), SITE_CSV).select(
        "movieid", "imdbid"
    )
    assert rows_of(combined_df) == [*expected, ("3", "0000003")]


def test_large_gzip_file_is_repartitioned(spark, tmp_path):
    lines = [
        "tconst",
        *(random.Random(index).randbytes(300).hex() for index in range(30_000)),
    ]
    (tmp_path / "titles.tsv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode(), 1)
    )
    df = read_delimited(spark, str(tmp_path / "titles.tsv.gz"), CATALOGUE_TSV)
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and sum(partition_sizes) == 30_000


def test_peek_reads_first_rows_of_truncated_file(spark, tmp_path):
    lines = [
        "Id\tNote.text",
        "1\t\\N",
        "2\t",
        *(f"{index}\t{random.Random(index).random()}" for index in range(200_000)),
    ]
    (tmp_path / "cut.tsv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())[:-1_000]
    )
    expected = [
        (1, 1, "id", "1"),
        (1, 2, "note.text", "\\N"),
        (2, 1, "id", "2"),
        (2, 2, "note.text", None),
    ]
    assert (
        rows_of(unpivot_to_cells(peek(spark, str(tmp_path / "cut.tsv.gz"), 2)))
        == expected
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "links.csv").write_text("movieId\n1\n")
    with pytest.raises(MissingColumns, match="imdbid"):
        read_delimited(
            spark, str(tmp_path / "links.csv"), SITE_CSV, required=["movieid", "imdbid"]
        )


def test_backslash_quoting_reads_default_spark_csv_output(spark, tmp_path):
    rows = [('Say "when", then', "1")]
    create_literal_df(spark, rows, "title string, id string").write.csv(
        str(tmp_path / "table"), header=True
    )
    assert (
        rows_of(
            read_delimited(
                spark, str(tmp_path / "table"), SITE_CSV.with_backslash_quoting()
            )
        )
        == rows
    )


def test_gzip_repartition_balances_identical_rows_without_sorting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "GZIP_SHARE", 0)
    (tmp_path / "table.tsv.gz").write_bytes(
        gzip.compress(b"a\tb\n" + b"1\t2\n" * 8_000)
    )
    df = read_delimited(spark, f"{tmp_path}/table.tsv.gz", CATALOGUE_TSV)
    partition_sizes = [
        count
        for _, count in rows_of(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 1_150
    assert "RoundRobin" not in final_plan(df)
