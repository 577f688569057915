"""Helpers for starting Spark, comparing results and inspecting query plans."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from filmlake.operators.relational import create_literal_df
from filmlake.sources.tables import SCHEMAS


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a small local session in a time zone far from UTC to expose any dependence on the session time zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Compilation dominates the suite's thousands of tiny queries; these two settings let them share the codegen cache.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows, expected_rows = map(rows_of, tables)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_is_close, left, right))
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; {mismatches[:3]}"


def final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def max_output_rows(result: DataFrame) -> int:
    """Return the largest output row count of any plan node. The result must already have been collected."""

    def get_subtree_max(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_subtree_max(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_subtree_max(node.plan())
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_max_rows = [
            get_subtree_max(children.apply(index)) for index in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_max_rows])

    return get_subtree_max(result._jdf.queryExecution().executedPlan())


def source_rows(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given source table."""
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def evaluate_expressions(
    spark: SparkSession, texts: list[str | None], *expressions: Column
) -> list[tuple]:
    """Evaluate the expressions against a ``text`` column holding ``texts`` and return the results in input order."""
    df = create_literal_df(
        spark, list(enumerate(texts)), "place int, text string"
    ).repartition(1)
    return [
        tuple(row[1:]) for row in sorted(df.select("place", *expressions).collect())
    ]


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def _type_name(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> list:
    nulls_first_key = [(value is not None, value) for value in row]
    return [
        (is_not_null, round(value, 7) if isinstance(value, float) else value)
        for is_not_null, value in nulls_first_key
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left.timestamp() == right.timestamp()
    return left == right
