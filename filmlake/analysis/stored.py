"""Standard analyses over a stored model. They neither read source tables nor write to the model store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.analysis import rankings
from filmlake.functions.scales import TOP_RATED_THRESHOLD
from filmlake.operators.numbering import numbered
from filmlake.operators.relational import union_with_labels
from filmlake.quality.profiling import count_table_rows
from filmlake.session import run_concurrently
from filmlake.sources.model_store import ModelStore

REPORT_SCHEMA = "analysis string, position int, item string, title string, rating double, row_count bigint"
COUNTED_TABLES = ["usertag", "movie", "name"]


def top_movies(store: ModelStore, year: int = 2017, limit: int = 100) -> DataFrame:
    """Return the top-rated movies of a year."""
    return rankings.get_top_movies(store.read("movie"), year, limit)


def top_genres(
    store: ModelStore, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the genres with the highest mean movie rating."""
    return rankings.get_top_genres(
        store.read("movie"), store.read("moviegenre"), limit, year
    )


def top_rated_tags(
    store: ModelStore, min_rating: float = TOP_RATED_THRESHOLD
) -> DataFrame:
    """Count each tag's uses on top-rated movies."""
    return rankings.count_top_movie_tags(
        store.read("movie"), store.read("usertag"), min_rating
    )


def table_counts(store: ModelStore) -> DataFrame:
    """Count the rows in the ``usertag``, ``movie`` and ``name`` tables."""
    return count_table_rows({table: store.read(table) for table in COUNTED_TABLES})


ANALYSES = {
    analysis.__name__: analysis
    for analysis in (top_movies, top_genres, top_rated_tags, table_counts)
}


def build_combined_report(store: ModelStore) -> DataFrame:
    """Union all analyses into one table of ``analysis``, ``position`` within it, ``item`` and measures."""
    table_order = F.array_position(F.lit(COUNTED_TABLES), F.col("item"))
    output_specs: dict[str, tuple[list[str], list[Column | str]]] = {
        "top_movies": (
            ["item", "title", "release_year", "rating"],
            [F.desc("rating"), "item", "title"],
        ),
        "top_genres": (["item", "rating"], [F.desc("rating"), "item"]),
        "top_rated_tags": (["item", "row_count"], [F.desc("row_count"), "item"]),
        "table_counts": (["item", "row_count"], [table_order]),
    }

    def build_section(name: str) -> DataFrame:
        columns, order_by = output_specs[name]
        ranked, _ = numbered(ANALYSES[name](store).toDF(*columns), "place", order_by)
        missing_cols = {
            column: F.lit(None)
            for column in ("title", "rating", "row_count")
            if column not in columns
        }
        position = (F.col("place") + 1).cast("int").alias("position")
        return ranked.withColumns(missing_cols).select(
            position, "item", "title", "rating", "row_count"
        )

    return union_with_labels(
        "analysis", run_concurrently(store.spark, build_section, ANALYSES)
    )
