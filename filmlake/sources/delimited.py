"""Read and write the raw source formats: gzipped TSV catalogue files and CSV rating site files."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.session import get_shuffle_partitions, run_concurrently
from filmlake.sources.files import Folder, read_first_lines
from filmlake.sources.tables import CATALOGUE_SCHEMAS, SOURCE_TABLES, Sources

# Up to this size in bytes, processing a gzip file in a single task is faster than repartitioning it.
GZIP_SHARE = 8 << 20


@dataclass(frozen=True)
class Dialect:
    """A publisher's delimited file format. ``unwritable`` lists the characters that values cannot contain."""

    separator: str
    quote: str
    escape: str
    unwritable: str
    compression: str

    def options(self) -> dict[str, str]:
        return {
            "header": "true",
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def with_backslash_quoting(self) -> "Dialect":
        """Return a copy with Spark's default quoting, for files that Spark wrote with default options.

        This loses data on the publishers' original files: a title that starts with a quote consumes the
        following fields, and doubled quotes are not unescaped.
        """
        return replace(self, quote='"', escape="\\")


# Spark treats an empty quote option as NUL. A character that cannot occur in a line fully disables quoting.
DISABLED_CHAR = "\r"

CATALOGUE_TSV = Dialect(
    separator="\t",
    quote=DISABLED_CHAR,
    escape=DISABLED_CHAR,
    unwritable="\t\r\n",
    compression="gzip",
)
SITE_CSV = Dialect(
    separator=",", quote='"', escape='"', unwritable="\r\n", compression="none"
)

# The publisher's file name for each table.
FILE_NAMES = {
    "title_basics": "title.basics.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
    "title_principals": "title.principals.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "name_basics": "name.basics.tsv.gz",
    "site_movies": "movies.csv",
    "site_links": "links.csv",
    "site_ratings": "ratings.csv",
    "site_tags": "tags.csv",
    "genome_scores": "genome-scores.csv",
    "genome_tags": "genome-tags.csv",
}

# Columns required to build the model. Files may have extra columns, and column order does not matter.
REQUIRED_COLUMNS = {
    "title_basics": [
        "tconst",
        "titletype",
        "primarytitle",
        "isadult",
        "startyear",
        "runtimeminutes",
        "genres",
    ],
    "title_ratings": ["tconst", "averagerating", "numvotes"],
    "title_principals": ["tconst", "nconst", "category"],
    "title_crew": ["tconst"],
    "name_basics": ["nconst", "primaryname", "birthyear", "deathyear"],
    "site_movies": ["movieid", "title", "genres"],
    "site_links": ["movieid", "imdbid"],
    "site_ratings": ["movieid", "rating"],
    "site_tags": ["movieid", "tag", "timestamp"],
    "genome_scores": ["movieid", "tagid", "relevance"],
    "genome_tags": ["tagid", "tag"],
}


class MissingColumns(ValueError):
    """Raised when a file's header is missing a required column."""


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    dialect: Dialect,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read delimited files with headers into string columns with lower-case names.

    Empty fields are null, short lines are padded with nulls and extra fields are dropped. Each path can be a
    file, a folder of part files or a glob, and column order may differ between part files.

    Gzip is not splittable, so each gzip file is decompressed by a single task. If the input is a few large gzip
    files, it is repartitioned right after the scan so that downstream stages run in parallel.
    """
    df = _read_grouped_by_header(
        spark, [paths] if isinstance(paths, str) else paths, dialect, required
    )
    gzip_files = [unquote(file) for file in df.inputFiles() if file.endswith(".gz")]
    if 0 < len(gzip_files) < get_shuffle_partitions(spark) and any(
        Folder(spark, file).size() > GZIP_SHARE for file in gzip_files
    ):
        # Round-robin repartitioning would first sort the whole file in one task. Row IDs are stable across retries.
        return df.repartition(
            get_shuffle_partitions(spark), F.monotonically_increasing_id()
        )
    return df


def peek(spark: SparkSession, path: str, count: int) -> DataFrame:
    """Return up to ``count`` arbitrary rows from a file or folder of unknown schema, stopping the scan early.

    The dialect is inferred from the extension: catalogue TSV for ``.tsv`` and ``.tsv.gz``, otherwise site CSV.
    """
    is_catalogue = path.rstrip("/").endswith((".tsv", ".tsv.gz"))
    df = _read_grouped_by_header(
        spark, [path], CATALOGUE_TSV if is_catalogue else SITE_CSV
    )
    columns = list(zip(*df.take(count))) or [[]] * len(df.columns)
    return spark.createDataFrame(
        pa.table([pa.array(values, pa.string()) for values in columns], df.columns)
    )


def write_delimited(df: DataFrame, path: str, dialect: Dialect) -> None:
    """Write part files with headers to a new folder, with nulls as empty fields and unwritable characters as spaces."""

    def sanitise_column(name: str) -> Column:
        value = F.col(name)
        for character in dialect.unwritable:
            value = F.replace(value, F.lit(character), F.lit(" "))
        return value

    sanitised_df = df.withColumns(
        {name: sanitise_column(name) for name, dtype in df.dtypes if dtype == "string"}
    )
    sanitised_df.write.options(
        **dialect.options(),
        emptyValue="",
        comment=DISABLED_CHAR,
        compression=dialect.compression,
    ).csv(path)


def read_delimited_sources(
    spark: SparkSession,
    catalogue_folder: str,
    site_folder: str,
    *,
    backslash_quoting: bool = False,
) -> Sources:
    """Open all eleven source files eagerly to fail fast on a missing file or column."""

    def read_table(name: str) -> DataFrame:
        path, dialect = _locate_source(name, catalogue_folder, site_folder)
        if backslash_quoting:
            dialect = dialect.with_backslash_quoting()
        return read_delimited(spark, path, dialect, REQUIRED_COLUMNS[name])

    tables = run_concurrently(spark, read_table, SOURCE_TABLES)
    return Sources(lambda name: tables[name])


def export_sources(
    spark: SparkSession, sources: Sources, catalogue_folder: str, site_folder: str
) -> None:
    """Write all eleven source tables using the publishers' file names and formats."""

    def export_table(name: str) -> None:
        write_delimited(
            sources[name], *_locate_source(name, catalogue_folder, site_folder)
        )

    run_concurrently(spark, export_table, SOURCE_TABLES)


def _locate_source(
    name: str, catalogue_folder: str, site_folder: str
) -> tuple[str, Dialect]:
    folder, dialect = (
        (catalogue_folder, CATALOGUE_TSV)
        if name in CATALOGUE_SCHEMAS
        else (site_folder, SITE_CSV)
    )
    return f"{folder}/{FILE_NAMES[name]}", dialect


def _read_grouped_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    dialect: Dialect,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read part files that share a header in a single scan, then union the scans by column name."""
    dfs = []
    for path in paths:
        files = [unquote(file) for file in spark.read.text(path).inputFiles()]
        files_by_header = defaultdict(list)
        for file, header in zip(files, read_first_lines(spark, files)):
            if header is not None:
                files_by_header[header].append(re.sub(r"([\\*?\[\]{}])", r"\\\1", file))
        for file_group in (
            files_by_header.values() if len(files_by_header) > 1 else [path]
        ):
            df = spark.read.options(**dialect.options()).csv(file_group)
            column_names = [name.lower() for name in df.columns]
            if missing_columns := [
                name for name in required if name not in column_names
            ]:
                raise MissingColumns(
                    f"{path} has no column {', '.join(missing_columns)}."
                )
            dfs.append(df.toDF(*column_names))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
