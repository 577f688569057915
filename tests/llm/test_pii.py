"""Test PII detection against reference regexes. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.boosting import fit_boosted_trees
from filmlake.llm.corpus import read_table
from filmlake.llm.pii import STRICT_KINDS, find_pii, fit_pii_detector, redact_pii
from filmlake.llm.pii_examples import generate_synthetic_examples
from filmlake.operators.relational import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import final_plan, rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_synthetic_examples(spark))


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda x: x[1],
    )


def places(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_boosted_trees_learn_interaction_and_match_spark_expression(spark):
    features = np.random.default_rng(0).integers(0, 10, (1_000, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    model = fit_boosted_trees(features[:800], labels[:800], trees=20)
    assert ((model.margins(features[800:]) > 0) == labels[800:]).all()
    test_df = create_literal_df(
        spark,
        list(enumerate(features[800:].tolist())),
        "id int, features array<double>",
    )
    margins = [
        margin
        for _, margin in rows_of(test_df.select("id", model.margin(F.col("features"))))
    ]
    assert margins == pytest.approx(model.margins(features[800:]))


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()_\n",
        "a",
        "é",
        "🎬",
        "0",
        "25",
        "256",
        "007",
        "ann@mail.test",
        "1.2.3.4",
        "+1 555 0100",
    ]
    fragments += ["4111111111111111", "4111-1111-1111-1111", "555", "1."]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000000000001.2.3.4",
        *EDGE_CASE_TEXTS,
    ]
    detected = rows_of(
        find_pii(with_conflicting_columns(documents(spark, texts)), detector).select(
            "doc_id", "spans"
        )
    )
    strict_spans = [
        [span for span in places(spans) if span[0] in STRICT_KINDS]
        for _, spans in detected
    ]
    assert strict_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in strict_spans for span in spans} == set(STRICT_KINDS)


def test_high_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1_500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_pii(examples, detector).toArrow().to_pylist()
    expected = {
        (i, *span) for i, row in enumerate(rows) for span in places(row["truth"])
    }
    detected = {
        (i, *span) for i, row in enumerate(rows) for span in places(row["spans"])
    }
    detected = {span for span in detected if span[1] not in STRICT_KINDS}
    assert len(expected & detected) >= 0.96 * max(len(expected), len(detected))


def test_redaction_depends_on_context(spark, detector):
    redactions = {
        "Please call me on 0171 2345678 tonight.": "Please call me on <TELEPHONE> tonight.",
        "Our desk is (415) 555-0132.": "Our desk is <TELEPHONE>.",
        "Her SSN is 219-09-9999, apparently": "Her SSN is <IDENTITY>, apparently",
        "Pay to GB82 WEST 1234 5698 7654 32 by Friday": "Pay to <ACCOUNT> by Friday",
        "jo.doe [at] example [dot] org wrote": "<MAILBOX> wrote",
        "seen on 00:1a:2b:3c:4d:5e today": "seen on <DEVICE> today",
        "login with password=hunter2abc please": "login with password=<SECRET> please",
        "﻿🎬 ann@mail.test﻿ and 10.0.0.1": "﻿🎬 <EMAIL>﻿ and <IP>",
        "call +1 (415) 555-0132": "call <PHONE>",
        "+14155550132@sms.test!": "<EMAIL>!",
    }
    unchanged = [
        "Order 415-555-0132 shipped on 2021-03-14 at 10:45:12.",
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 in version 10.4.1200.",
        "ISBN 978-3-16-148410-0 sold 1 250 000 copies in 1990-1995.",
        "Neither 4111111111111112 nor 300.400.500.600 is real. Note: something else.",
        *EDGE_CASE_TEXTS,
    ]
    texts = [*redactions, *unchanged, "ann@mail.test", "ann@mail.test"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    redacted = redact_pii(docs, detector)
    assert redacted.dtypes == docs.dtypes
    assert [row[1] for row in rows_of(redacted)] == [
        *redactions.values(),
        *unchanged,
        "<EMAIL>",
        "<EMAIL>",
    ]


def test_long_adversarial_texts_avoid_quadratic_time_and_stack_overflow(
    spark, detector
):
    adversarial_texts = ["a" * 300_000 + "@", "1" * 300_000, "1-" * 20_000]
    texts = [*adversarial_texts, "x@y" + ".z" * 100_000, "é a@b.test " * 20_000]
    redacted = rows_of(redact_pii(documents(spark, texts).repartition(5), detector))
    assert [text for _, text in redacted] == [
        *adversarial_texts,
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_untrained_detector_finds_only_strict_formats(spark):
    untrained = fit_pii_detector(generate_synthetic_examples(spark, 0))
    redacted = redact_pii(
        documents(spark, ["call 415-555-0132 or ann@mail.test"]), untrained
    )
    assert redacted.first().text == "call 415-555-0132 or <EMAIL>"


def test_query_reports_strict_spans_without_shuffle_or_python_udfs(spark, sample_dir):
    result = queries.personal_data(spark, sample_dir)
    docs = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(result))
    for (doc_id, text), row in zip(docs, sorted(result.collect()), strict=True):
        spans = plain_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == formatted_spans
        assert row.spans.count("secret") == len(
            re.findall('password=|token = "|AKIA[A-Z0-9]{16}', text)
        )
