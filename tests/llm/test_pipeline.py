"""Test the corpus pipeline on injected cases. The junk text, benchmark and email address are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from filmlake.llm.corpus import read_table
from filmlake.llm.queries import TOKENIZER_FILENAME
from filmlake.llm.tokenizing import resolve_tokenizer_path
from filmlake.operators.relational import create_literal_df
from filmlake.workspace import staged
from tests.llm.corpora import documents, junk, prose, with_conflicting_columns
from tests.support import rows_of

CLEAN, JUNK = range(40), range(40, 60)
EXACT_COPY, NEAR_COPY, CONTAMINATED, PERSONAL, LONG, NULL, EMPTY = range(60, 67)


def write_corpus(
    spark, output_dir, texts: list, ids: list, labels: list, benchmark_items: list
) -> str:
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = with_conflicting_columns(
        documents(spark, texts, ids).withColumns(metadata_columns)
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_literal_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture
def planted_dir(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = prose(rng, 40)
    texts = [prose(rng, 300) for _ in CLEAN] + [junk(rng, 300) for _ in JUNK]
    texts += [
        texts[0],
        texts[1] + " one more",
        f"{prose(rng, 200)} {benchmark_text}",
        f"{prose(rng, 300)} ann@mail.test",
    ]
    texts += [prose(rng, 1_500), None, "", texts[2]]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN[::2], *JUNK[::2]]]
    return write_corpus(
        spark, tmp_path, texts, [*range(EMPTY + 1), 2], labels, [(1, benchmark_text)]
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents")
    input_dtypes = docs.dtypes
    remaining_ids = set(range(EMPTY + 1))
    removed_by_stage = {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = staged(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_dtypes
        removed_by_stage[name] = remaining_ids - {row.doc_id for row in docs.collect()}
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "quality": {*JUNK, NULL, EMPTY},
        "near_duplicates": {EXACT_COPY, NEAR_COPY},
        "decontamination": {CONTAMINATED},
        "pii": set(),
    }

    original_texts = dict(
        read_table(spark, planted_dir, "documents").select("doc_id", "text").collect()
    )
    expected_texts = {
        doc_id: original_texts[doc_id].replace("ann@mail.test", "<EMAIL>")
        for doc_id in [*CLEAN, PERSONAL, LONG]
    }
    assert rows_of(docs.select("doc_id", "text", "n_chars")) == [
        (*row, len(row[1])) for row in expected_texts.items()
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    pieces = sorted(pack_stage(spark, docs, planted_dir).collect())
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == tokenizer.encode(
            text, add_special_tokens=False
        ).ids + [0]
    assert max(piece.offset + piece.length for piece in pieces) == 2_048


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        rows_of(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [], []))
        )
        == []
    )
