"""Parquet tables with exactly-once appends and upserts of labelled batches."""

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.relational import skew_join
from filmlake.session import get_shuffle_partitions
from filmlake.sources.files import Folder
from filmlake.sources.tables import parse_column_names

# Name used for compaction commits.
MERGED = "merged"


class Commit(NamedTuple):
    """Fields of a commit marker's file name. In the buckets it writes, a commit supersedes versions >= ``since``."""

    version: int
    since: int
    buckets: int
    folder: str
    name: str


class BatchTable:
    """A table that writes each batch to its own directory and commits it with an empty marker file.

    An interrupted write leaves an uncommitted directory that readers ignore, so it is safe to retry.
    With ``keys``, a row supersedes earlier rows with the same key, and an upsert writes only the changed
    rows. Keyed tables are hash-bucketed on the first key, with the bucket count fixed at the first writer's
    shuffle partition count. A lookup scans only its keys' buckets, and a bucket is compacted once it has more
    than ``compact_after`` live commits. Only one writer at a time is supported. It deletes the directories that
    it wrote itself once compaction has superseded them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._columns = parse_column_names(schema)
        self._root = Folder(spark, path)
        self._markers = self._root.child("_commits")
        self._known: list[Commit] = []
        self._live: dict[int, list[Commit]] = defaultdict(list)
        self._written: dict[Commit, Folder] = {}

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return make_commit_name(label) in (commit.name for commit in self._commits())

    def write(self, label: str, df: DataFrame) -> bool:
        """Commit a batch, which must have at most one row per key. Skip it and return False if the label exists."""
        if self.has(label):
            return False
        self._release_replaced()
        self._commit(make_commit_name(label), df, since=len(self._known))
        if self.keys:
            self._compact()
        return True

    def read(self) -> DataFrame:
        """Return the current snapshot. It excludes the next write and may be invalidated by the one after."""
        self._commits()
        return self._newest(self._versions(self._live))

    def lookup(self, keys_df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must be table keys and include the first key.

        ``keys_df`` is evaluated twice. ``predicate`` is pushed down to the scan, so once it is true for a row it
        must be true for all later versions.
        """
        self._commits()
        buckets = (
            keys_df.select(self._bucket()).distinct().collect() if self._live else []
        )
        versions = self._versions(bucket for (bucket,) in buckets)
        versions = versions if predicate is None else versions.filter(predicate)
        return self._newest(skew_join(versions, keys_df, keys_df.columns, "left_semi"))

    def _bucket_count(self) -> int:
        return (
            self._known[0].buckets
            if self._known
            else get_shuffle_partitions(self.spark)
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(self._bucket_count())
        ).alias("_bucket")

    def _part(self, commit: Commit, bucket: int) -> str:
        return f"{self._root.path}/{commit.folder}/_bucket={bucket}"

    def _versions(self, buckets: Iterable[int], since: int = 0) -> DataFrame:
        parts = [
            (commit, bucket)
            for bucket in buckets
            for commit in self._live[bucket]
            if commit.version >= since
        ]
        return self.spark.read.schema(f"{self.schema}, _version int").parquet(
            *[self._part(*part) for part in parts]
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        if self.keys and len(self._known) > 1:
            value_columns = [name for name in self._columns if name not in self.keys]
            versions = versions.groupBy(self.keys).agg(
                *[F.max_by(name, "_version").alias(name) for name in value_columns]
            )
        return versions.select(self._columns)

    def _commit(self, name: str, df: DataFrame, since: int) -> None:
        version = len(self._commits())
        commit = Commit(
            version,
            since,
            self._bucket_count(),
            f"{version:09d}-{uuid.uuid4().hex[:12]}",
            name,
        )
        df = df.select(*self._columns, F.lit(version).alias("_version"))
        if self.keys:
            df = df.select("*", self._bucket()).hint("rebalance", "_bucket")
            df = df.sortWithinPartitions("_bucket", *self.keys)
        else:
            df = df.withColumn("_bucket", F.lit(0))
        folder = self._root.new_child(commit.folder)
        df.write.partitionBy("_bucket").parquet(folder.path, "append")
        self._written[commit] = folder
        self._markers.mark("+".join([f"{version:09d}", *map(str, commit[1:])]))

    def _commits(self) -> list[Commit]:
        """Load new commit markers, update each bucket's live commits, and return the full commit log."""
        if len(self._known) != self._markers.count():
            for marker in self._markers.names()[len(self._known) :]:
                *numeric_fields, folder, name = marker.split("+")
                self._known.append(
                    commit := Commit(*map(int, numeric_fields), folder, name)
                )
                for bucket in self._root.child(folder).partitions("_bucket"):
                    retained_commits = [
                        prior
                        for prior in self._live[int(bucket)]
                        if prior.version < commit.since
                    ]
                    self._live[int(bucket)] = [*retained_commits, commit]
        return self._known

    def _compact(self) -> None:
        """Compact buckets over the threshold, rewriting the oldest part only once newer parts total half its size."""
        self._commits()
        buckets_by_start_version = defaultdict(list)
        for bucket, commits in self._live.items():
            if len(commits) > self.compact_after:
                base_size, *delta_sizes = (
                    Folder(self.spark, self._part(commit, bucket)).size()
                    for commit in commits
                )
                buckets_by_start_version[
                    commits[0].version + 1 if base_size > 2 * sum(delta_sizes) else 0
                ].append(bucket)
        for since, buckets in buckets_by_start_version.items():
            self._commit(MERGED, self._newest(self._versions(buckets, since)), since)

    def _release_replaced(self) -> None:
        for commit in self._written.keys() - {
            commit for commits in self._live.values() for commit in commits
        }:
            self._written.pop(commit).discard()


class LogTable(BatchTable):
    """An append-only table. Keys only determine the data layout for lookups and compaction, not deduplication."""

    def _newest(self, versions: DataFrame) -> DataFrame:
        return versions.select(self._columns)


class UpsertTable:
    """A table in which each batch replaces or deletes all rows for the key values it contains."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        compact_after: int = 32,
    ):
        self._table = _UpsertGroups(
            spark, path, f"{schema}, _vacant boolean", [key], compact_after
        )

    def has(self, label: str) -> bool:
        return self._table.has(label)

    def write(
        self, label: str, df: DataFrame, replaced_keys: DataFrame | None = None
    ) -> bool:
        """Replace all rows for the keys in ``df`` and delete keys found only in ``replaced_keys``. Null keys append."""
        df = df.withColumn("_vacant", F.lit(False))
        if replaced_keys is not None:
            df = df.unionByName(
                replaced_keys.withColumn("_vacant", F.lit(True)),
                allowMissingColumns=True,
            )
        return self._table.write(label, df)

    def read(self) -> DataFrame:
        return self._table.read().filter(~F.col("_vacant")).drop("_vacant")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        return self._table.lookup(keys_df).filter(~F.col("_vacant")).drop("_vacant")


class _UpsertGroups(BatchTable):
    def _newest(self, versions: DataFrame) -> DataFrame:
        if len(self._known) > 1:
            latest = (
                versions.filter(F.col("_version") > 0)
                .groupBy(self.keys)
                .agg(F.max("_version").alias("_newest"))
            )
            versions = skew_join(versions, latest, self.keys, "left")
            versions = versions.filter(
                F.col("_version") >= F.coalesce("_newest", F.lit(0))
            )
        return versions.select(self._columns)


def make_commit_name(label: str) -> str:
    """Build a short, filesystem-safe name from the label's sanitized suffix and a hash of the full label."""
    return f"{re.sub('[^A-Za-z0-9]+', '-', label)[-40:]}-{hashlib.sha256(label.encode()).hexdigest()[:32]}"


def compute_content_label(df: DataFrame) -> str:
    """Compute a batch label from a content hash, independent of batch name, row order and column order."""
    row_json = F.to_json(F.struct(*(F.col(f"`{name}`") for name in sorted(df.columns))))
    checksums = [
        F.sum(F.xxhash64(F.lit(salt), row_json).cast("decimal(28)"))
        for salt in range(2)
    ]
    return "{} rows with digest {} {}".format(*df.agg(F.count("*"), *checksums).first())
