"""Test winnowing-based matching against a brute-force n-gram comparison."""

import itertools
import random
import re

import pytest

from filmlake.llm import decontamination, queries
from filmlake.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from filmlake.operators.relational import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same, final_plan, rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_ngram_overlap(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, tokens in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            item_ids_by_ngram.setdefault(tokens[start : start + ngram_size], set()).add(
                item_id
            )
    results = []
    for doc_id, tokens in enumerate(map(split, texts)):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        runs = [
            list(run)
            for _, run in itertools.groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        spans = [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
                spans,
            )
        )
    return results


@pytest.mark.parametrize("size", [13, 4])
def test_overlap_matches_brute_force(spark, size):
    rng = random.Random(size)
    long_item = words(rng, 40)
    long_text = words(rng, 60_000)
    # A two-word vocabulary forces frequent fingerprint ties and collisions.
    items = [
        (length, " ".join(rng.choices(["yes", "no"], k=length)))
        for length in (7, 8, 9, 12, 13, 14, 30)
    ]
    items += [
        (100, " ".join(long_item)),
        (20, " ".join(long_item[:20])),
        (20, "Zebra"),
        (None, "two Words"),
    ]
    items += [(1, None), (2, " ... "), (3, "ÉTÉ à 水"), (4, "la " * 20), items[0]]

    texts = [
        " ".join(rng.choices(["yes", "no"], k=rng.randint(1, 400))) for _ in range(40)
    ]
    for start, length in itertools.product((0, 9, 27), (size - 1, size, size + 3)):
        passage = "-".join(long_item[start : start + length]).upper()
        texts += [
            passage,
            f"{' '.join(words(rng, 3))}, {passage}.",
            f"{passage} {' '.join(words(rng, 19 * size))}",
        ]
    texts += [
        " ".join(long_item[:size] + words(rng, 19 * size + 1)),
        " ".join(long_text + long_item),
    ]
    texts += [
        "zebra",
        "zebras",
        "TWO_words",
        "ÉtÉ à 水",
        "été à 水",
        "la " * 500,
        *EDGE_CASE_TEXTS,
    ]

    benchmark = with_conflicting_columns(create_literal_df(spark, items, ITEMS_SCHEMA))
    result = compute_benchmark_overlap(
        with_conflicting_columns(documents(spark, texts)), benchmark, size
    )
    assert rows_of(result.drop("row_key")) == brute_force_ngram_overlap(
        texts, items, size
    )


def test_drops_only_contaminated_rows_with_null_and_duplicate_ids(spark):
    docs = documents(
        spark,
        ["a zebra", "clean", "a zebra", "clean", "clean", None],
        [None, None, 1, 1, 1, 2],
    )
    clean_docs = drop_contaminated(
        with_conflicting_columns(docs),
        create_literal_df(spark, [(1, "zebra")], ITEMS_SCHEMA),
    )
    assert clean_docs.dtypes == with_conflicting_columns(docs).dtypes
    assert [row[:2] for row in rows_of(clean_docs)] == [
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_empty_benchmark_has_no_overlap(spark):
    result = compute_benchmark_overlap(
        documents(spark, ["some words"]), create_literal_df(spark, [], ITEMS_SCHEMA)
    )
    assert rows_of(result.drop("row_key")) == [(0, 2, 0, [], False, [])]


def test_query_matches_reference_sql_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_staged = decontamination.staged

    def record_plan_and_stage(rows, purpose):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_staged(rows, purpose)

    monkeypatch.setattr(decontamination, "staged", record_plan_and_stage)
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_same(result, run_reference_sql("benchmark_contamination", sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, final_plan(result)]),
    )
