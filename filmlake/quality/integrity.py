"""Referential integrity checks and reconciliation of the crew and credits files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import total
from filmlake.functions.parsing import NULL_MARKER, split_set
from filmlake.model.cleaning import CATALOGUE_LIST_DELIMITER
from filmlake.operators.relational import union_all

# Maps each foreign key to the parent column it references. The build drops orphan rows for the last four.
FOREIGN_KEYS = {
    "moviegenre.imdb_id": "movie.imdb_id",
    "castcrew.imdb_id": "movie.imdb_id",
    "usertag.imdb_id": "movie.imdb_id",
    "genometag.imdb_id": "movie.imdb_id",
    "castcrew.name_id": "name.name_id",
    "site_ratings.movieid": "site_links.movieid",
    "site_tags.movieid": "site_links.movieid",
    "genome_scores.movieid": "site_links.movieid",
    "genome_scores.tagid": "genome_tags.tagid",
}

# Maps the credit categories that also appear in the crew file to their columns there.
CREW_COLUMN_BY_ROLE = {"director": "directors", "writer": "writers"}


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Count child rows, orphan rows and distinct orphan keys for each ``table.column`` foreign key.

    Child rows are pre-aggregated by key before the join, so a hot key joins as a single row.
    """

    def select_keys(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return tables[table].select(F.col(column).alias("key"))

    join_results = []
    for parent in dict.fromkeys(foreign_keys.values()):
        child_keys = union_all(
            select_keys(child).withColumn("relation", F.lit(child))
            for child in foreign_keys
            if foreign_keys[child] == parent
        )
        parent_keys = select_keys(parent).distinct().withColumn("found", F.lit(True))
        joined = (
            child_keys.groupBy("relation", "key")
            .count()
            .join(parent_keys, "key", "left")
        )
        join_results.append(
            joined.select(
                "relation", "count", "found", F.col("key").isNotNull().alias("has_key")
            )
        )

    all_relations = (
        join_results[0]
        .sparkSession.tvf.explode(F.lit(list(foreign_keys)))
        .toDF("relation")
    )
    is_orphan = F.col("found").isNull()
    return (
        union_all(join_results)
        .unionByName(all_relations, allowMissingColumns=True)
        .groupBy("relation")
        .agg(
            total("count").alias("child_rows"),
            total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan & F.col("has_key")).alias("orphan_keys"),
        )
    )


def compare_crew_with_credits(
    title_crew: DataFrame, title_principals: DataFrame, title_basics: DataFrame
) -> DataFrame:
    """Count the director and writer credits found in both files or in only one, by title type and role.

    The model uses only the credits file, so ``crew_only`` counts the credits that it omits.
    """
    crew_dfs = [
        title_crew.select(
            "tconst",
            F.explode(
                split_set(crew_column, CATALOGUE_LIST_DELIMITER, NULL_MARKER)
            ).alias("nconst"),
            F.lit(role).alias("role"),
            F.lit(True).alias("listed"),
        )
        for role, crew_column in CREW_COLUMN_BY_ROLE.items()
    ]
    credits = title_principals.filter(
        F.col("category").isin(*CREW_COLUMN_BY_ROLE)
    ).select(
        "tconst",
        "nconst",
        F.col("category").alias("role"),
        F.lit(False).alias("listed"),
    )
    in_crew = F.col("in_crew")
    in_credits = F.col("in_credits")
    coverage = (
        union_all([*crew_dfs, credits])
        .groupBy("tconst", "nconst", "role")
        .agg(
            F.bool_or("listed").alias("in_crew"),
            F.bool_or(~F.col("listed")).alias("in_credits"),
        )
    )
    return (
        coverage.join(title_basics.select("tconst", "titletype"), "tconst", "left")
        .groupBy("titletype", "role")
        .agg(
            F.count_if(in_crew & in_credits).alias("in_both"),
            F.count_if(~in_credits).alias("crew_only"),
            F.count_if(~in_crew).alias("credits_only"),
        )
    )
