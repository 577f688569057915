"""Primary key and row count checks that must pass before the model is written."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmlake.functions.aggregates import total
from filmlake.model.cleaning import filter_titles_by_type
from filmlake.operators.relational import union_with_labels, union_all
from filmlake.sources.tables import Sources

PRIMARY_KEYS = {"movie": "imdb_id", "name": "name_id"}

# A check's number is its 1-based position in this list.
CHECKS = [
    "movie_null_key",
    "movie_unique_key",
    "name_null_key",
    "name_unique_key",
    "movie_count",
    "name_count",
]


class QualityError(ValueError):
    """Raised when a check fails. ``report`` holds all results in order, and ``failure`` the first failed one."""

    def __init__(self, report: list[Row]):
        self.report = report
        self.failure = next(check for check in report if not check.passed)
        check_no, check_name, observed, expected, _ = self.failure
        super().__init__(
            f"Check {check_no}, {check_name}, failed: observed {observed}, expected {expected}."
        )


def find_invalid_keys(keys_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank and duplicate keys with their row counts, given one DataFrame of string keys per source."""
    all_keys = union_with_labels(
        "source", {name: df.toDF("key_value") for name, df in keys_by_source.items()}
    )
    counts = all_keys.groupBy("source", "key_value").agg(
        F.count("*").alias("row_count")
    )
    violation_type = (
        F.when(F.col("key_value").isNull(), "null")
        .when(F.col("key_value") == "", "blank")
        .when(F.col("row_count") > 1, "repeated")
    )
    classified_keys = counts.select(
        "source", "key_value", violation_type.alias("problem"), "row_count"
    )
    return classified_keys.filter(F.col("problem").isNotNull())


def blank_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with the counts of total rows, null keys and empty keys."""
    return rows.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col(key) == "").alias("empty_keys"),
    )


def key_summary(rows: DataFrame, key: str) -> DataFrame:
    """Return one row counting total rows, blank-key rows, distinct keys and duplicate keys in a single pass.

    Null keys count as blank but never as duplicates; the empty string can count as both.
    """
    has_key = F.col(key).isNotNull()
    rows_per_key = F.col("count")
    return (
        rows.groupBy(key)
        .count()
        .agg(
            total(rows_per_key).alias("row_count"),
            total(F.when(~has_key | (F.col(key) == ""), rows_per_key)).alias(
                "blank_rows"
            ),
            F.count(key).alias("distinct_keys"),
            F.count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
        )
    )


def get_source_rows(sources: Sources) -> dict[str, DataFrame]:
    """Map each checked table to the source DataFrame whose row count it must match."""
    return {
        "movie": filter_titles_by_type(sources["title_basics"]),
        "name": sources["name_basics"],
    }


def compare_row_counts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row comparing target and source row counts, to detect join fan-out."""
    combined = union_all(
        [
            target_df.select(F.lit(True).alias("built")),
            source_df.select(F.lit(False).alias("built")),
        ]
    )
    counts = combined.agg(
        F.count_if("built").alias("row_count"),
        F.count_if(~F.col("built")).alias("source_rows"),
    )
    return counts.withColumn("passed", F.col("row_count") == F.col("source_rows"))


def check_model(tables: Mapping[str, DataFrame], sources: Sources) -> DataFrame:
    """Return the results of all six checks on ``movie`` and ``name``, scanning each table once."""
    results = []
    for table, source_df in get_source_rows(sources).items():
        check_specs = {
            "null_key": ("blank_rows", F.lit(0)),
            "unique_key": ("repeated_keys", F.lit(0)),
            "count": ("row_count", source_df.agg(F.count("*")).scalar()),
        }
        checks = [
            F.struct(
                F.lit(CHECKS.index(f"{table}_{check_type}") + 1).alias("check_no"),
                F.lit(f"{table}_{check_type}").alias("check_name"),
                F.col(observed).alias("observed"),
                expected.cast("bigint").alias("expected"),
            )
            for check_type, (observed, expected) in check_specs.items()
        ]
        summary = key_summary(tables[table], PRIMARY_KEYS[table])
        results.append(
            summary.select(F.array(*checks).alias("checks")).select(F.inline("checks"))
        )
    return union_all(results).withColumn(
        "passed", F.col("observed") == F.col("expected")
    )


def enforce_checks(report: DataFrame) -> list[Row]:
    """Return the six rows of ``check_model`` in order, or raise ``QualityError`` if any check failed."""
    results = sorted(report.collect(), key=lambda check: check.check_no)
    if not all(check.passed for check in results):
        raise QualityError(results)
    return results
