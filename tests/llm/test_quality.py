"""Test the compression-based quality classifier on held-out text. The junk text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.calibration import fit_calibration, logistic
from filmlake.llm.corpus import read_table
from filmlake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from filmlake.operators.relational import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_calibration_recovers_parameters_and_stays_finite_on_separable_classes():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 0.02, 20_000)
    assert fit_calibration(
        scores, rng.random(20_000) < logistic(90 * scores - 1)
    ) == pytest.approx((90, -1), rel=0.07)
    assert 0 < fit_calibration(scores[:50], scores[:50] > 0).slope < 1_000


@pytest.mark.parametrize(
    "examples", [3, 80], ids=["too few for the trainer", "trained"]
)
def test_scores_separate_prose_from_junk_using_full_text(spark, examples):
    rng = random.Random(0)
    texts = [
        (prose if doc_id % 2 else junk)(rng, 300) for doc_id in range(2 * examples)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    labels += [
        labels[0],
        (None, 1),
        (len(texts), 1),
        (len(texts) + 1, 0),
        (len(texts) + 2, None),
        (9_999, 7),
    ]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS)),
        with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA)),
    )

    good_texts, bad_texts = (
        [generate_text(rng, 150) for _ in range(10)] for generate_text in (prose, junk)
    )
    bad_texts += [prose(rng, 100) + junk(rng, 2_000), None, ""]
    docs = with_conflicting_columns(
        documents(spark, good_texts + bad_texts, [None, 1, 1, *range(3, 23)])
    )
    filtered = drop_low_quality(docs, model, 0.5)
    assert filtered.dtypes == docs.dtypes and sorted(
        row.text for row in filtered.collect()
    ) == sorted(good_texts)

    edge_case_docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, prose(rng, 300_000)])
    )
    scores = [
        score
        for _, score in rows_of(
            score_quality(edge_case_docs, model).select("doc_id", "score")
        )
    ]
    assert scores[:2] == [0, 0] and all(0 <= score <= 1 for score in scores)
    assert rows_of(score_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([(0, 1), (1, 1), (2, 0), (2, 1)], 0.75)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, ["a", "b", "c"])
    model = fit_quality_model(docs, create_literal_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [share] * 3
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped = labels.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.document_quality(spark, sample_dir)
    assert_same(result, queries.document_quality(spark, str(tmp_path)))

    eval_pdf = result.join(labels.where(is_held_out), "doc_id").toPandas()
    assert (
        eval_pdf.held_out.all()
        and (eval_pdf.predicted == (eval_pdf.score >= 0.3)).all()
    )
    assert (eval_pdf.predicted == eval_pdf.quality).mean() >= 0.95
    assert (eval_pdf.predicted[eval_pdf.quality == 0] == 0).mean() >= 0.7
