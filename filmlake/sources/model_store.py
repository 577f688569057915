"""Storage for the film model: one Parquet folder, ``<table>.parquet``, for each of its six tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from filmlake.session import get_shuffle_partitions, run_concurrently
from filmlake.sources.files import Folder
from filmlake.sources.layout import (
    RANGE_COLUMN,
    describe_ranges,
    write_bucketed_table,
    write_range_partitioned,
)
from filmlake.workspace import staged

MODEL_SCHEMAS = {
    "movie": (
        "imdb_id string, title string, release_year string, length_minutes string, is_adult string, "
        "average_rating double"
    ),
    "moviegenre": "imdb_id string, genre string",
    "name": "name_id string, name string, birth_year string, death_year string",
    "castcrew": "name_id string, imdb_id string, category string",
    "usertag": "imdb_id string, tag string, timestamp string",
    "genometag": "imdb_id string, tag string, relevance float",
}

RANGE_KEYS = {
    "movie": ["imdb_id"],
    "moviegenre": ["imdb_id"],
    "name": ["name_id"],
    "castcrew": ["imdb_id", "name_id"],
    "usertag": ["imdb_id"],
    "genometag": ["imdb_id"],
}

DEFAULT_NUM_RANGES = 3


class UnfinishedRefresh(RuntimeError):
    """Raised when a refresh is unfinished, so the folder may contain tables from two different builds."""


class ModelStore:
    """Reads and writes the model tables in a folder.

    A new model is written to ``_standby`` while the live model stays readable. Once the write completes, the
    two are swapped, leaving the previous model in ``_standby``. The swap is not atomic, so a journal of marker
    files records its start and end, and reads are rejected in between. To recover from a failure at any point,
    rerun the write.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ranges: int = DEFAULT_NUM_RANGES
    ):
        self.spark = spark
        self.folder = folder
        self.ranges = ranges
        self._journal = Folder(spark, f"{folder}/_journal")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def holds(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def write(
        self,
        tables: Mapping[str, DataFrame],
        *,
        one_at_a_time: bool = False,
        on_stored: Callable[[str], None] = lambda table: None,
    ) -> None:
        """Overwrite the tables, partitioned by key range, and call ``on_stored`` after each is written.

        Each input is scanned several times, so materialise them with ``stage_tables`` first.
        """

        def write_standby(name: str) -> None:
            write_range_partitioned(
                tables[name], self._places(name)[1].path, RANGE_KEYS[name], self.ranges
            )
            on_stored(name)

        for name in tables:
            self._finish_exchange(name)
        if one_at_a_time:
            for name in tables:
                write_standby(name)
        else:
            run_concurrently(self.spark, write_standby, tables)

        self._record("begun")
        for name in tables:
            live, standby, outgoing = self._places(name)
            if live.exists():
                live.move_to(outgoing)
            standby.move_to(live)
            self._finish_exchange(name)
        self._record("ended")

    def read(self, table: str) -> DataFrame:
        return self._read_with_range(table).drop(RANGE_COLUMN)

    def describe_ranges(self, table: str) -> DataFrame:
        """Compute statistics for each key range from the table's stored files."""
        return describe_ranges(
            self._read_with_range(table), RANGE_KEYS[table], self.ranges
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement with the six model tables registered as temporary views."""
        return run_sql_on_tables(
            self.spark, {table: self.read(table) for table in MODEL_SCHEMAS}, statement
        )

    def _read_with_range(self, table: str) -> DataFrame:
        entries = self._journal.names()
        if entries and entries[-1].endswith("begun"):
            raise UnfinishedRefresh(
                f"A refresh of {self.folder} is running, or stopped and must be run again."
            )
        return self.spark.read.schema(
            f"{MODEL_SCHEMAS[table]}, {RANGE_COLUMN} int"
        ).parquet(self.path(table))

    def _places(self, table: str) -> list[Folder]:
        """Return a table's live folder, its standby folder and the temporary folder used to swap them."""
        relative_paths = [
            f"{table}.parquet",
            f"_standby/{table}.parquet",
            f"_standby/{table}.outgoing",
        ]
        return [Folder(self.spark, f"{self.folder}/{path}") for path in relative_paths]

    def _finish_exchange(self, table: str) -> None:
        live, standby, outgoing = self._places(table)
        if outgoing.exists():
            outgoing.move_to(standby if live.exists() else live)

    def _record(self, event: str) -> None:
        self._journal.mark(f"{len(self._journal.names()):09d}-{event}")


def run_sql_on_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register each table as a temporary view under its name and run the statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def write_colocated_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    prefix: str = "colocated_",
    num_buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the catalog tables ``<prefix><name>``, identically bucketed by ``imdb_id``, and return them by name.

    The bucket count defaults to the number of shuffle partitions and limits the parallelism of downstream joins.
    """

    def write_table(name: str) -> DataFrame:
        write_bucketed_table(
            tables[name],
            prefix + name,
            f"{folder}/{name}",
            "imdb_id",
            num_buckets or get_shuffle_partitions(spark),
        )
        return spark.table(prefix + name)

    return run_concurrently(spark, write_table, tables)


def stage_tables(spark: SparkSession, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently to scratch storage as Parquet and return the staged DataFrames by name."""
    return run_concurrently(spark, lambda name: staged(tables[name], name), tables)
