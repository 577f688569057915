"""Weekly catalogue title updates: upserts, SCD Type 2 history and change detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.parsing import digits
from filmlake.model.cleaning import MOVIE_TITLE_TYPE, filter_titles_by_type
from filmlake.model.movies import MOVIE_COLUMN_MAPPING
from filmlake.operators.relational import top_n_per_group
from filmlake.operators.timelines import MAX_SLICE_ROWS, Timelines
from filmlake.session import run_concurrently
from filmlake.sources.batch_table import BatchTable
from filmlake.sources.tables import SCHEMAS, TITLE_SCHEMA, conform_to_schema

# Movie columns to compare, mapped from source name to model name.
COMPARED_FIELDS = {**MOVIE_COLUMN_MAPPING, "genres": "genres"}

# A change to any of these columns creates a new version of a title.
VERSIONED_FIELDS = [
    "titletype",
    "primarytitle",
    "startyear",
    "runtimeminutes",
    "genres",
]

# Epoch microseconds earlier than any change, so that a title's original record sorts first.
INITIAL_CHANGE_SENTINEL = -(2**62)

INITIAL_BATCH_LABEL = "full catalogue"


class TitleCatalogue:
    """Stored titles, each with the timestamp and update ID of its last applied change.

    A change is applied only if it is newer than the stored record, so late and duplicate changes are safe
    and batches can be merged in any order. Changes without a valid ID go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        schema = f"imdb_id string, {TITLE_SCHEMA}, changed timestamp, updateid bigint"
        self.titles = BatchTable(
            spark, f"{base_dir}/titles", schema, keys=["imdb_id", "tconst"]
        )
        self.quarantine = BatchTable(
            spark, f"{base_dir}/quarantine", SCHEMAS["title_updates"]
        )

    def open(self, title_basics: DataFrame) -> None:
        """Load the initial catalogue snapshot. Does nothing if it is already loaded."""
        null_metadata = {
            "changed": F.lit(None).cast("timestamp"),
            "updateid": F.lit(None).cast("bigint"),
        }
        titles = conform_to_schema(title_basics, "title_basics").withColumn(
            "imdb_id", digits("tconst")
        )
        self.titles.write(INITIAL_BATCH_LABEL, titles.withColumns(null_metadata))

    def merge(self, batch_label: str, updates: DataFrame) -> bool:
        """Upsert a batch of updates. Return False without writing if the label was already merged."""
        if not self.titles.has(INITIAL_BATCH_LABEL):
            raise RuntimeError("Open the catalogue before merging into it.")
        incoming = get_latest_changes(updates).withColumn("imdb_id", digits("tconst"))
        version = F.struct("changed", "updateid")
        keys = updates.select(digits("tconst").alias("imdb_id"), "tconst")
        existing = self.titles.lookup(keys.distinct()).select(
            "tconst", version.alias("held")
        )
        upserts = incoming.join(existing, "tconst", "left").filter(
            F.col("held.changed").isNull() | (version > F.col("held"))
        )
        batches = {
            self.titles: upserts,
            self.quarantine: updates.filter(~has_valid_id()),
        }
        return any(
            run_concurrently(
                self.spark,
                lambda table: table.write(batch_label, batches[table]),
                batches,
            ).values()
        )

    def merge_deliveries(self, title_updates: DataFrame) -> None:
        """Merge a change feed as one batch per ``delivered`` date, skipping dates already merged."""
        for day in list_delivery_dates(title_updates):
            if not (
                self.titles.has(day.isoformat())
                and self.quarantine.has(day.isoformat())
            ):
                self.merge(
                    day.isoformat(), title_updates.filter(F.col("delivered") == day)
                )

    def movies(self) -> DataFrame:
        """Return the titles currently classified as movies, each with its last applied update ID."""
        columns = [
            F.col(source).alias(target) for source, target in COMPARED_FIELDS.items()
        ]
        return filter_titles_by_type(self.titles.read()).select(
            "tconst", *columns, "updateid"
        )


def list_delivery_dates(title_updates: DataFrame) -> list[date]:
    """Return the sorted distinct delivery dates. Collects one row per week, regardless of catalogue size."""
    return sorted(
        day for (day,) in title_updates.select("delivered").distinct().collect()
    )


def has_valid_id() -> Column:
    """Check that ``tconst`` contains a digit; otherwise it would become a blank key in the model."""
    return F.col("tconst").isNotNull() & F.col("tconst").rlike("[0-9]")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each valid title ID, breaking ties by the highest ``updateid``."""
    return top_n_per_group(
        updates.filter(has_valid_id()),
        ["tconst"],
        [F.desc("changed"), F.desc("updateid")],
        1,
    )


def build_title_history(
    title_basics: DataFrame, title_updates: DataFrame, max_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 dimension with every title version and its validity period.

    Changes are ordered by event time, not delivery date, and create a version only if a versioned field
    differs. A title with more than ``max_rows`` changes is split across tasks.
    """
    changes = top_n_per_group(
        title_updates.filter(has_valid_id()),
        ["tconst", "changed"],
        [F.desc("updateid")],
        1,
    )
    record = F.struct(*VERSIONED_FIELDS).alias("record")
    records = (
        changes.select("tconst", record, F.col("changed").alias("valid_from"))
        .unionByName(title_basics.select("tconst", record), allowMissingColumns=True)
        .withColumn(
            "time",
            F.coalesce(F.unix_micros("valid_from"), F.lit(INITIAL_CHANGE_SENTINEL)),
        )
    )
    change_times = title_updates.filter(has_valid_id()).withColumn(
        "time", F.unix_micros("changed")
    )
    timelines = Timelines(change_times, ["tconst"], "time", max_rows)
    with_previous = timelines.with_preceding(records, "previous", F.col("record"))
    versions = with_previous.filter(
        ~F.col("record").eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions = timelines.with_position(versions, "version_no")
    versions = timelines.with_following(versions, "valid_to", F.col("valid_from"))
    return versions.select(
        "tconst", F.col("version_no").cast("int"), "record.*", "valid_from", "valid_to"
    )


def find_changed_movies(title_basics: DataFrame, title_updates: DataFrame) -> DataFrame:
    """Return the movies added, removed or changed by the updates, with the changed fields.

    Only updated titles can differ, so the latest changes are compared directly with the catalogue,
    without building the merged catalogue.
    """

    def select_movie_record(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "tconst",
            F.when(
                F.col("titletype") == MOVIE_TITLE_TYPE, F.struct(*COMPARED_FIELDS)
            ).alias(alias),
        )

    before, after = F.col("before"), F.col("after")
    titles = select_movie_record(get_latest_changes(title_updates), "after")
    titles = titles.join(
        select_movie_record(filter_titles_by_type(title_basics), "before"),
        "tconst",
        "left",
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    diffs = [
        F.when(~before[source].eqNullSafe(after[source]), target)
        for source, target in COMPARED_FIELDS.items()
    ]
    return titles.filter(~before.eqNullSafe(after)).select(
        "tconst",
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *diffs)).alias(
            "changed_fields"
        ),
    )
