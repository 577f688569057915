"""Test cross-parsing against a naive greedy parse, and language identification on held-out text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.corpus import read_table
from filmlake.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from filmlake.llm.suffix_automaton import LANE_SYMBOLS, SuffixAutomaton
from filmlake.operators.relational import create_literal_df
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import final_plan, rows_of

LANGUAGE_ALPHABETS = {
    "one": "aeiou klmnst",
    "two": "aeiou klmprv",
    "three": "аеио бвгдк",
}
LABELLED_SCHEMA = "text string, lang string"


def greedy_starts(data: bytes, reference: bytes) -> list[int]:
    starts, position = [], 0
    while position < len(data):
        starts.append(position)
        position += 1
        while position < len(data) and data[starts[-1] : position + 1] in reference:
            position += 1
    return starts


@pytest.mark.parametrize("shape", ["random", "periodic", "the reference itself"])
def test_vectorised_parse_matches_naive_greedy_parse(shape):
    rng = random.Random(0)
    reference = bytes(rng.choices(b"abc", k=3_000))
    data = {
        "random": bytes(rng.choices(b"abcabcabcd", k=5 * LANE_SYMBOLS + 17)),
        "periodic": b"a" * 6 * LANE_SYMBOLS,
        "the reference itself": reference * 2,
    }[shape]
    automaton = SuffixAutomaton.of(reference)
    starts = automaton.phrase_starts(np.frombuffer(data, np.uint8))
    assert np.flatnonzero(starts).tolist() == greedy_starts(data, reference)
    assert automaton.targets.max() < 2 * len(reference) and len(
        automaton.targets
    ) < 3 * len(reference)


def test_identifies_long_and_edge_case_texts_with_imbalanced_training_data(spark):
    rng = random.Random(0)
    doc_counts = {"one": 200, "two": 10, "three": 10}
    rows = [
        (prose(rng, 100, LANGUAGE_ALPHABETS[lang]), lang)
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [
        (None, "none"),
        ("", "empty"),
        ("1234 !", "digits"),
        ("unlabelled", None),
        rows[0],
        rows[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(create_literal_df(spark, rows, LABELLED_SCHEMA)),
        reference_bytes=50_000,
    )
    assert {
        lang: automaton.text_length <= 50_000
        for lang, automaton in model.automata.items()
    } == dict.fromkeys(doc_counts, True)

    cases = [
        (prose(rng, 20, alphabet).upper(), lang)
        for lang, alphabet in LANGUAGE_ALPHABETS.items()
        for _ in range(30)
    ]
    cases += [
        (
            prose(rng, 20_000, LANGUAGE_ALPHABETS["one"])
            + prose(rng, 150_000, LANGUAGE_ALPHABETS["two"]),
            "two",
        ),
        cases[0],
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 34", "🎬 …")]
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in cases], [None, *range(1, len(cases))])
    )
    result = identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    predictions = rows_of(result)
    assert [row[1] for row in predictions] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )
    assert final_plan(result).count("identified(") == 1


def test_tie_returns_first_language_with_score_of_one_half(spark):
    model = LanguageModel(
        dict.fromkeys(["aa", "bb"], SuffixAutomaton.of(b"same text "))
    )
    assert identify_languages(documents(spark, ["same"]), model).first()[2:] == (
        "aa",
        0.5,
    )


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, ["text"]), model).first()[2:] == (
        "und",
        0.0,
    )
    assert rows_of(identify_languages(documents(spark, []), model)) == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs.withColumn(
        "lang", F.when(is_held_out, "leak").otherwise(F.col("lang"))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.document_languages(spark, str(tmp_path)).join(
        docs.withColumn("fold", is_held_out), "doc_id"
    )
    result = result.drop("text").toPandas()
    assert len(result) == docs.count() and (result.held_out == result.fold).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98
