"""Test the masked language model: gradients, scores against a per-token reference, and training behaviour."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm.pseudo_likelihood import (
    DEDICATED_UNITS,
    SHARED_UNITS,
    fit_masked_model,
    score_documents,
    tokenize,
)
from filmlake.llm.window_network import (
    PAD_TOKEN_ID,
    NUM_PARAMETERS,
    CONTEXT_RADIUS,
    VOCAB_SIZE,
    WindowNetwork,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of


def random_network() -> WindowNetwork:
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, NUM_PARAMETERS))


def tokenize_text(text: str | None) -> list[int]:
    return tokenize(pa.array([text], pa.string())).values.tolist()


def test_tokenize_splits_words_from_punctuation_and_ignores_case():
    assert tokenize_text("Go, go!!\tGO2") == tokenize_text("go , go !! go2")
    assert len(set(tokenize_text("go , go !! go2"))) == 4


def test_probabilities_sum_to_one_over_vocabulary():
    contexts = np.tile([5, PAD_TOKEN_ID, 77, 4_000], (VOCAB_SIZE, 1))
    assert np.exp(
        random_network().log_probabilities(contexts, np.arange(VOCAB_SIZE))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = random_network()
    contexts = rng.integers(0, 20, (50, 2 * CONTEXT_RADIUS))
    targets = rng.integers(0, 300, 50)
    gradient = network.gradient(contexts, targets)
    for step in rng.normal(0, 1e-6, (5, NUM_PARAMETERS)):
        plus, minus = (
            WindowNetwork(network.parameters + sign * step) for sign in (1, -1)
        )
        loss_delta = (
            minus.log_probabilities(contexts, targets).mean()
            - plus.log_probabilities(contexts, targets).mean()
        )
        assert loss_delta / 2 == pytest.approx(gradient @ step, rel=1e-4)


def test_scores_match_per_token_reference_with_exact_counts(spark):
    rng = random.Random(0)
    vocabulary = words(rng, 9_000)
    corpus = [
        " ".join(rng.choices(vocabulary, k=size)) for size in (1, 2, 300, 40_000)
    ] + EDGE_CASE_TEXTS
    model = fit_masked_model(
        with_conflicting_columns(documents(spark, corpus)),
        mask_rate=0.5,
        lexicon_size=DEDICATED_UNITS,
    )
    assert not model.rare_counts.isEmpty()

    counts = Counter(token for text in corpus for token in tokenize_text(text))
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(counts, key=lambda t: (-counts[t], t))[:DEDICATED_UNITS]
        )
    }

    def get_unit_id(token: int) -> int:
        return ranks.get(token, DEDICATED_UNITS + token % SHARED_UNITS)

    unit_counts = Counter(map(get_unit_id, counts.elements()))
    network = WindowNetwork(model.parameters.astype(float))

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = tokenize_text(text)
        if not tokens:
            return doc_id, 0, 0.0, None
        padded = (
            [PAD_TOKEN_ID] * CONTEXT_RADIUS
            + list(map(get_unit_id, tokens))
            + [PAD_TOKEN_ID] * CONTEXT_RADIUS
        )
        contexts = [
            padded[i : i + CONTEXT_RADIUS]
            + padded[i + CONTEXT_RADIUS + 1 : i + 2 * CONTEXT_RADIUS + 1]
            for i in range(len(tokens))
        ]
        log_likelihood = network.log_probabilities(
            np.array(contexts), np.array(padded[CONTEXT_RADIUS:-CONTEXT_RADIUS])
        ).sum()
        log_likelihood += sum(
            math.log(max(counts[t], 1) / (unit_counts[get_unit_id(t)] + 1))
            for t in tokens
            if t not in ranks
        )
        return (
            doc_id,
            len(tokens),
            pytest.approx(log_likelihood, rel=1e-5),
            pytest.approx(math.exp(-log_likelihood / len(tokens)), 1e-4),
        )

    rows = [
        (None, "words that nobody has seen"),
        *enumerate(corpus),
        (99, corpus[2]),
        (99, corpus[2]),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    assert rows_of(score_documents(docs, model)) == [
        compute_expected_row(*row) for row in rows
    ]


def test_learns_word_order_from_bidirectional_context(spark):
    rng = random.Random(1)
    phrases = [f"left{i} right{i}" for i in range(20)]
    corpus = [" ".join(rng.choices(phrases, k=500)) for _ in range(120)]
    model = fit_masked_model(documents(spark, corpus).coalesce(2), mask_rate=1.0)

    held_out = " ".join(rng.choices(phrases, k=200))
    shuffled = " ".join(rng.sample(held_out.split(), 400))
    ordered_perplexity, shuffled_perplexity = (
        row[3]
        for row in rows_of(
            score_documents(documents(spark, [held_out, shuffled]), model)
        )
    )
    # With left context only, half the tokens would be a 1-in-20 guess, giving a perplexity of 4.5.
    assert ordered_perplexity < 1.5 and shuffled_perplexity > 40


def test_empty_corpus_yields_uniform_model_and_no_rows(spark):
    model = fit_masked_model(documents(spark, []), passes=1)
    assert rows_of(score_documents(documents(spark, []), model)) == []
    assert score_documents(
        documents(spark, ["a b"]), model
    ).first().perplexity == pytest.approx(SHARED_UNITS, 1e-4)
