"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.definitions import build_definition_sql
from filmlake.operators.relational import create_literal_df

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "row_key",
        "label",
        "count",
        "score",
        "words",
        "spans",
        "node",
        "rank",
        "group",
        "hash",
        "range",
    ),
    *(
        "length",
        "position",
        "kept",
        "shard",
        "slot",
        "lang_pred",
        "good",
        "quality",
        "payload",
        "digest",
        "sha1",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 345",
    "\x00",
    "İ ẞ ΟΔΟΣ 水 🎬 é x",
    "﻿a b c d e f",
]


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def prose(rng: random.Random, count: int, language: str = "aeiou klmnst") -> str:
    """Generate sentences with Zipf-distributed words. ``language`` has the form ``"<vowels> <consonants>"``."""
    vowels, consonants = language.split()
    vocab_rng = random.Random(language)
    vocab = [
        "".join(
            vocab_rng.choice(consonants) + vocab_rng.choice(vowels)
            for _ in range(1 + rank % 4)
        )
        for rank in range(400)
    ]
    sampled_words = rng.choices(vocab, [1 / rank for rank in range(1, 401)], k=count)
    return " ".join(
        word + (".\n" if i % 12 == 11 else "") for i, word in enumerate(sampled_words)
    )


def junk(rng: random.Random, count: int) -> str:
    return " ".join(
        word.upper() + rng.choice(["!!", "$$$", " |"])
        for word in prose(rng, count).split()
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return create_literal_df(
        spark,
        list(zip(ids or range(len(texts)), texts, strict=True)),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
            )
        return connection.sql(build_definition_sql(query_name)).to_arrow_table()


def reference_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node id to the smallest id in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node_id: min(component) for node_id, component in components.items()}
