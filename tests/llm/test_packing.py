"""Test tokenized pieces against the tokenizer, and the histogram packing plan against best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmlake.llm import queries
from filmlake.llm.corpus import read_table
from filmlake.llm.packing import assemble_sequences, pack_pieces, plan_slots
from filmlake.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from filmlake.operators.relational import create_literal_df
from filmlake.session import SHUFFLE_PARTITIONS_KEY
from filmlake.session import settings as spark_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def expected_pieces(
    rows: list[tuple], tokenizer_name: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        chunks = [
            (start, ids[start : start + max_length])
            for start in range(0, len(ids), max_length)
        ]
        pieces += [
            (doc_id, start // max_length, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return pieces


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def gapless_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert that the (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25), max_size=12))
def test_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(histogram, 30):
        ranks[slots.length] += range(slots.first_rank, slots.first_rank + slots.pieces)
        for sequence, position in (
            divmod(i, slots.per_sequence) for i in range(slots.pieces)
        ):
            offset = slots.first_offset + position * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert gapless_loads(placements) == best_fit_loads(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2_049)}
    plan = plan_slots(histogram, 2_048)
    assert (
        sum(slots.pieces for slots in plan) == sum(histogram.values())
        and len(plan) < 20_000
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_tokenizer_ids(spark, name, word_by_word):
    rng = random.Random(0)
    fragments = [
        *"aBs1 .,!'\"*)<|\n\x0b\x1c",
        "'ll",
        "<|endoftext|>",
        "́",
        "̸",
        " ",
        "Σ",
        "…",
        "水",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "z" * 20_000, prose(rng, 30_000)]
    pieces = tokenize_documents(
        with_conflicting_columns(documents(spark, texts)),
        resolve_tokenizer_path(name),
        16,
        0,
        word_by_word,
    )
    assert rows_of(pieces) == expected_pieces(list(enumerate(texts)), name, 16)


def test_packing_is_deterministic_with_skewed_lengths_and_null_or_duplicate_keys(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, rng.choice([7, rng.randint(1, 50)])) for doc_id in range(900)
    ] + [(None, 0, 7), (1, 1, 9)] * 3
    pieces = create_literal_df(
        spark, rows, "doc_id bigint, piece int, length int"
    ).withColumn("offset", F.lit("stale"))
    packed = pack_pieces(with_conflicting_columns(pieces), 50)
    result = rows_of(
        packed.select("sequence_id", "offset", "length", "doc_id", "piece", "rank")
    )
    assert Counter(
        (doc_id, piece, length) for _, _, length, doc_id, piece, _ in result
    ) == Counter(rows)
    assert gapless_loads([row[:3] for row in result]) == best_fit_loads(
        [row[2] for row in rows], 50
    )
    with spark_settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        repacked = pack_pieces(with_conflicting_columns(pieces).repartition(5), 50)
        assert (
            rows_of(
                repacked.select(
                    "sequence_id", "offset", "length", "doc_id", "piece", "rank"
                )
            )
            == result
        )


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 50"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length int"
            ),
            50,
        )


def test_sequences_are_assembled_in_offset_order(spark):
    rows = [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbcccc"), (3, 0, 3, b"ddddeeeeffff")]
    packed = pack_pieces(
        create_literal_df(
            spark, rows, "doc_id bigint, piece int, length int, ids binary"
        ),
        3,
    )
    assert rows_of(assemble_sequences(packed)) == [
        (0, b"ddddeeeeffff", [3], [0]),
        (1, b"bbbbccccaaaa", [2, 1], [0, 2]),
    ]


def test_query_packs_every_corpus_token(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = rows_of(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(docs, queries.TOKENIZER_FILENAME, 2_048)
    ]
    result = rows_of(queries.packed_pieces(spark, data_dir))
    assert [row[:5] for row in result] == expected
    loads = gapless_loads([(row[5], row[6], row[3]) for row in result])
    assert loads == best_fit_loads([row[3] for row in result], 2_048)
