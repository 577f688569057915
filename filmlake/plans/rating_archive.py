"""Day-partitioned rating archive with batch appends, small-file compaction and account deletion."""

import math
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.aggregates import total
from filmlake.functions.scales import SITE_SCALE, parse_site_rating
from filmlake.functions.times import parse_epoch_seconds, utc_day
from filmlake.operators.relational import broadcast_if_small, create_literal_df
from filmlake.session import get_partition_count_for_rows, get_shuffle_partitions
from filmlake.sources.batch_table import make_commit_name
from filmlake.sources.files import Folder
from filmlake.sources.parquet import replace_partitions, overwrite_table
from filmlake.sources.tables import SCHEMAS, conform_to_schema

# Directory name Spark uses for a null partition value.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SCHEMA = f"{SCHEMAS['site_ratings']}, _delivery string, day date"
ROWS_PER_FILE = 10_000_000


class RatingArchive:
    """Raw, unmodified ratings partitioned by UTC event date. Rows without a timestamp go to the null partition.

    Partitions are rewritten from a hidden staging copy, tracked in a journal until the rewrite completes. The
    next write first replays any interrupted rewrite from that copy, so no rows are lost or duplicated. A staging
    copy is deleted only by the run that created it. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self._root = Folder(spark, path)
        self._deliveries, self._journal = self._root.child(
            "_deliveries"
        ), self._root.child("_journal")

    def append(self, batch_label: str, site_ratings: DataFrame) -> bool:
        """Append a batch to its day partitions. Return False without appending if the label is already committed.

        Rows are tagged with their batch's commit name, so any left by an interrupted attempt are deleted first.
        """
        self.finish_stopped_rewrite()
        commit_name = make_commit_name(batch_label)
        if self._deliveries.existing([f"{commit_name}+ended"]):
            return False
        if self._deliveries.existing([f"{commit_name}+begun"]):
            self._delete(
                create_literal_df(self.spark, [(commit_name,)], "_delivery string")
            )
        else:
            self._deliveries.mark(f"{commit_name}+begun")
        metadata_cols = {
            "_delivery": F.lit(commit_name),
            "day": utc_day(parse_epoch_seconds("timestamp")),
        }
        batch_df = conform_to_schema(site_ratings, "site_ratings").withColumns(
            metadata_cols
        )
        self._in_files(batch_df).write.partitionBy("day").parquet(
            self._root.path, "append"
        )
        self._deliveries.mark(f"{commit_name}+ended")
        return True

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read ratings with their ``day`` column. If ``days`` is given, list and read only those partitions."""
        return self._stored(days).drop("_delivery")

    def files_by_day(self) -> DataFrame:
        """Return ``row_count`` and the number of ``files`` per day. Result size is bounded by the date range."""
        file_row_counts = self._stored().groupBy("day", "_metadata.file_name").count()
        return file_row_counts.groupBy("day").agg(
            F.sum("count").alias("row_count"), F.count("*").alias("files")
        )

    def describe(self) -> DataFrame:
        """Return the ``files_by_day`` stats plus distinct ``films`` and ``raters`` and the sum of in-range ratings."""
        valid_rating = F.when(F.col("stars").between(*SITE_SCALE), F.col("stars"))
        ratings = self._stored().select(
            "*", "_metadata.file_name", parse_site_rating("rating").alias("stars")
        )
        return ratings.groupBy("day").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("movieid").alias("films"),
            F.count_distinct("userid").alias("raters"),
            total(valid_rating).alias("rating_sum"),
            F.count_distinct("file_name").alias("files"),
        )

    def compact(self) -> DataFrame:
        """Compact partitions that have more files than needed and return the pre-compaction ``files_by_day``."""
        self.finish_stopped_rewrite()
        partition_stats = self.files_by_day().collect()
        if days := [
            day
            for day, num_rows, num_files in partition_stats
            if num_files > math.ceil(num_rows / self.rows_per_file)
        ]:
            self._rewrite(days, self._stored(days))
        return create_literal_df(
            self.spark, partition_stats, "day date, row_count bigint, files bigint"
        )

    def delete_accounts(self, accounts: DataFrame) -> None:
        """Delete all rows for the materialized ``userid`` values, rewriting only the affected partitions."""
        self.finish_stopped_rewrite()
        self._delete(accounts.select("userid"))

    def finish_stopped_rewrite(self) -> None:
        """Complete the journal's pending rewrite, if any, by overwriting its partitions from the staging copy."""
        entries = self._journal.names()
        if not entries or not entries[-1].endswith("begun"):
            return
        staging_path = self._root.child(entries[-1].split("+")[1]).path
        staged_df = self.spark.read.schema(SCHEMA).parquet(f"{staging_path}/rows")
        replace_partitions(self._in_files(staged_df), self._root.path, "day")
        days = self.spark.read.schema("day date").parquet(f"{staging_path}/days")
        for (empty_day,) in days.subtract(staged_df.select("day").distinct()).collect():
            overwrite_table(
                staged_df.drop("day").limit(0),
                f"{self._root.path}/day={empty_day or NULL_DAY_PARTITION}",
            )
        self._journal.mark(f"{len(entries):09d}+ended")

    def _stored(self, days: Collection[date | None] | None = None) -> DataFrame:
        reader = self.spark.read.schema(SCHEMA).option("basePath", self._root.path)
        if days is None:
            return reader.parquet(self._root.path)
        return reader.parquet(
            *self._root.existing(f"day={day or NULL_DAY_PARTITION}" for day in days)
        )

    def _delete(self, values: DataFrame) -> None:
        values = broadcast_if_small(values)
        affected_days = (
            self._stored()
            .join(values, values.columns, "left_semi")
            .select("day")
            .distinct()
        )
        if days := [day for (day,) in affected_days.collect()]:
            self._rewrite(
                days, self._stored(days).join(values, values.columns, "left_anti")
            )

    def _in_files(self, df: DataFrame) -> DataFrame:
        """Repartition to write the fewest files per day, splitting large days into one task per file."""
        # Safe to collect: ten-digit epoch seconds span fewer than 116,000 days.
        row_counts = dict(df.groupBy("day").count().collect())
        file_counts = [
            (day, math.ceil(count / self.rows_per_file))
            for day, count in row_counts.items()
        ]
        file_counts_df = create_literal_df(
            self.spark, file_counts, "_day date, _files bigint"
        )
        joined_df = df.join(
            F.broadcast(file_counts_df), F.col("day").eqNullSafe(F.col("_day"))
        )
        file_index = F.pmod(F.xxhash64(*df.columns), "_files")
        num_partitions = max(
            get_shuffle_partitions(self.spark),
            get_partition_count_for_rows(self.spark, sum(row_counts.values())),
        )
        return joined_df.repartition(num_partitions, "day", file_index).select(
            df.columns
        )

    def _rewrite(self, days: list[date | None], df: DataFrame) -> None:
        staging_name = f"_rewrite-{uuid.uuid4().hex}"
        staging_dir = self._root.new_child(staging_name)
        df.write.parquet(f"{staging_dir.path}/rows")
        create_literal_df(
            self.spark, [(day,) for day in days], "day date"
        ).write.parquet(f"{staging_dir.path}/days")
        self._journal.mark(f"{self._journal.count():09d}+{staging_name}+begun")
        self.finish_stopped_rewrite()
        staging_dir.discard()
