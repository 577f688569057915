"""Document scoring by masked pseudo-likelihood: how well each token is predicted from its left and right context.

A token is a run of alphanumeric characters or a run of punctuation, with ASCII letters lowercased. The network
predicts output classes called units. The most frequent tokens have dedicated units; the rest are hashed by prefix
into shared units, whose probability is split in proportion to corpus frequency. This lets a fixed-size network
assign a normalised probability to every token in an unbounded vocabulary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm import arrays
from filmlake.llm.arrays import RaggedArray
from filmlake.llm.corpus import configure_arrow_batch_size
from filmlake.llm.window_network import (
    PAD_TOKEN_ID,
    NUM_PARAMETERS,
    CONTEXT_RADIUS,
    VOCAB_SIZE,
    Adam,
    WindowNetwork,
)
from filmlake.operators.relational import skew_join
from filmlake.workspace import staged

# The low bits of a token's hash select its shared unit.
SHARED_UNITS = 1_024
DEDICATED_UNITS = VOCAB_SIZE - SHARED_UNITS
PREFIX_BYTES = 3

BATCH_BYTES = 2 << 20
TOKEN_COUNT_BUFFER_SIZE = 4_000_000
TRAINING_BATCH_SIZE = 1_024
SCORING_BATCH_SIZE = 4_096
PARAMETERS_PER_ROW = 256


@dataclass(frozen=True)
class Lexicon:
    """Corpus statistics sent to every task: the top tokens in frequency order and the total count per unit."""

    tokens: pd.Index
    counts: np.ndarray
    unit_counts: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if it is not in the lexicon) and unit ID."""
        ranks = self.tokens.get_indexer(tokens)
        has_dedicated_unit = (ranks >= 0) & (ranks < DEDICATED_UNITS)
        return ranks, np.where(
            has_dedicated_unit, ranks, DEDICATED_UNITS + (tokens & (SHARED_UNITS - 1))
        ).astype(np.int16)


@dataclass(frozen=True)
class MaskedModel:
    """Trained network parameters and corpus token counts. Out-of-lexicon counts remain in a DataFrame."""

    parameters: np.ndarray
    lexicon: Lexicon
    rare_counts: DataFrame


def fit_masked_model(
    docs_df: DataFrame,
    passes: int = 2,
    mask_rate: float = 0.08,
    learning_rate: float = 0.01,
    lexicon_size: int = 500_000,
    seed: int = 0,
) -> MaskedModel:
    """Compute token frequencies over the full corpus, then train the network on all documents.

    In each epoch, every task masks a new random ``mask_rate`` fraction of its tokens and trains a local replica
    of the network. Replicas are averaged, weighted by example count, so training is exactly reproducible only
    with the same partitioning. ``lexicon_size`` limits how many token counts are sent to tasks instead of being
    joined, and does not affect scores. If the corpus has no tokens, the model is uniform.
    """
    if lexicon_size < DEDICATED_UNITS:
        raise ValueError(
            f"The lexicon must hold the {DEDICATED_UNITS} tokens that are units of their own."
        )
    configure_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select("text")
    token_counts = texts_df.mapInArrow(_count_tokens, "token long, count long").groupBy(
        "token"
    )
    token_counts = staged(
        token_counts.agg(F.sum("count").alias("count")), "token-counts"
    )
    lexicon = _build_lexicon(token_counts, lexicon_size)

    parameters = WindowNetwork.from_counts(lexicon.unit_counts, seed).parameters
    for epoch in range(passes):
        decayed_rate = learning_rate * (1 - epoch / passes)
        parameters = _train_epoch(
            texts_df, lexicon, parameters, mask_rate, decayed_rate, (seed, epoch)
        )

    # Tokens seen once contribute log(1) = 0 to the score, so they can be excluded from the join.
    max_rare_count = int(lexicon.counts[-1]) if len(lexicon.counts) else 0
    return MaskedModel(
        parameters,
        lexicon,
        token_counts.where(F.col("count").between(2, max_rare_count)),
    )


def score_documents(docs_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each document.

    ``log_likelihood`` is the sum of the tokens' natural log probabilities, each conditioned on its context.
    ``perplexity`` is ``exp(-log_likelihood / n_tokens)``: high for gibberish, very low for repetitive text.
    Unseen tokens are treated as having a count of 1.

    Each input row produces one output row, even with a null or duplicate ID. Null and blank texts have no tokens, a
    log-likelihood of 0 and a null perplexity. Empty input produces empty output, and other columns are ignored.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    parameters = model.parameters
    lexicon = model.lexicon

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(parameters)
        # Out-of-lexicon tokens (rank -1) index the appended 0; their counts are joined in later.
        log_counts = np.append(np.log(lexicon.counts), 0)
        log_unit_counts = np.log(lexicon.unit_counts)
        for batch in arrays.split_batches_by_bytes(batches, BATCH_BYTES):
            tokens = tokenize(batch["text"])
            ranks, unit_ids = lexicon.look_up(tokens.values)
            contexts = _build_context_windows(RaggedArray(unit_ids, tokens.offsets))
            log_probs = log_counts[ranks] - log_unit_counts[unit_ids]
            for start in range(0, len(unit_ids), SCORING_BATCH_SIZE):
                batch_slice = slice(start, start + SCORING_BATCH_SIZE)
                log_probs[batch_slice] += network.log_probabilities(
                    contexts[batch_slice], unit_ids[batch_slice]
                )
            rare_indices = np.flatnonzero(ranks < 0)
            rare_tokens = arrays.to_list_column(
                RaggedArray(
                    tokens.values[rare_indices],
                    np.searchsorted(rare_indices, tokens.offsets),
                )
            )
            columns = [
                batch["doc_id"],
                tokens.sizes(),
                RaggedArray(log_probs, tokens.offsets).sums(),
                rare_tokens,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_tokens", "known_part", "rare_tokens"]
            )

    texts_df = docs_df.select("doc_id", "text")
    schema = f"doc_id {texts_df.dtypes[0][1]}, n_tokens long, known_part double, rare_tokens array<long>"
    scored_df = staged(
        texts_df.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "scores",
    )

    rare_tokens_df = skew_join(
        scored_df.select("row", F.explode("rare_tokens").alias("token")),
        model.rare_counts,
        "token",
    )
    rare_scores_df = rare_tokens_df.groupBy("row").agg(
        F.sum(F.log("count")).alias("rare_part")
    )
    log_likelihood = F.col("known_part") + F.coalesce("rare_part", F.lit(0.0))
    columns = [
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
    ]
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id", "n_tokens", *columns
    )


def tokenize(texts: pa.Array) -> RaggedArray:
    """Return each text's tokens as 64-bit hashes whose low bits depend only on the token prefix."""
    data, text_offsets = arrays.encode_texts(texts, arrays.ASCII_LOWER)
    is_punctuation = arrays.ascii_char_mask(data, string.punctuation)
    starts, ends = arrays.find_word_spans(
        data, is_punctuation[1:] != is_punctuation[:-1]
    )
    prefix_hashes = arrays.mix(
        arrays.pack_leading_bytes(data, starts, np.minimum(ends - starts, PREFIX_BYTES))
    )
    hashes = arrays.hash_spans(data, starts, ends) * SHARED_UNITS + (
        prefix_hashes & (SHARED_UNITS - 1)
    )
    return RaggedArray(hashes.view(np.int64), np.searchsorted(starts, text_offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            names=["token", "count"],
        )

    buffer = []
    for batch in arrays.split_batches_by_bytes(batches, BATCH_BYTES):
        buffer.append(tokenize(batch["text"]).values)
        if sum(map(len, buffer)) >= TOKEN_COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _build_lexicon(counts_df: DataFrame, max_size: int) -> Lexicon:
    """Build a lexicon of the tokens with dedicated units, plus the top frequency groups that fit fully in ``max_size``."""
    histogram = (
        counts_df.groupBy(F.col("count").alias("times"))
        .count()
        .orderBy(F.desc("times"))
        .limit(max_size)
        .toArrow()
    )
    frequencies = histogram["times"].to_numpy()
    cumulative_sizes = histogram["count"].to_numpy().cumsum()
    cutoff_size = cumulative_sizes[cumulative_sizes <= max_size].max(initial=0)
    if cutoff_size >= DEDICATED_UNITS:
        top_tokens = counts_df.where(
            F.col("count") >= int(frequencies[cumulative_sizes == cutoff_size][0])
        )
    else:
        top_tokens = counts_df.orderBy(F.desc("count"), "token").limit(DEDICATED_UNITS)
    top_tokens = top_tokens.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = top_tokens["token"].to_numpy()
    token_counts = top_tokens["count"].to_numpy()

    unit_counts = np.zeros(VOCAB_SIZE, np.int64)
    for bucket, total in (
        counts_df.groupBy(F.pmod("token", F.lit(SHARED_UNITS))).sum("count").collect()
    ):
        unit_counts[DEDICATED_UNITS + bucket] = total
    dedicated_counts = token_counts[:DEDICATED_UNITS]
    unit_counts[: len(dedicated_counts)] = dedicated_counts
    np.subtract.at(
        unit_counts,
        DEDICATED_UNITS + tokens[:DEDICATED_UNITS] % SHARED_UNITS,
        dedicated_counts,
    )
    # Shared units get a pseudocount of 1 for unseen tokens. Unused dedicated units get only a small epsilon.
    pseudocounts = np.where(np.arange(VOCAB_SIZE) < DEDICATED_UNITS, 1e-9, 1.0)
    return Lexicon(pd.Index(tokens), token_counts, unit_counts + pseudocounts)


def _build_context_windows(unit_ids: RaggedArray) -> np.ndarray:
    """Return one row per token with its neighbouring unit IDs from left to right, padded at document boundaries."""
    padded = np.insert(
        unit_ids.values, np.repeat(unit_ids.offsets, CONTEXT_RADIUS), PAD_TOKEN_ID
    )
    positions = np.flatnonzero(padded != PAD_TOKEN_ID)
    return np.stack(
        [
            padded[positions + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if shift
        ],
        axis=1,
    )


def _train_epoch(
    texts_df: DataFrame,
    lexicon: Lexicon,
    parameters: np.ndarray,
    mask_rate: float,
    learning_rate: float,
    seeds: tuple[int, int],
) -> np.ndarray:
    """Train for one epoch and return the parameters. Shards of the per-task replicas are streamed and averaged in parallel."""
    shard_offsets = np.append(
        np.arange(0, NUM_PARAMETERS, PARAMETERS_PER_ROW), NUM_PARAMETERS
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([*seeds, TaskContext.get().partitionId()])
        network = WindowNetwork(parameters.copy())
        num_examples = 0
        optimiser = Adam(network.parameters, learning_rate)
        for batch in arrays.split_batches_by_bytes(batches, BATCH_BYTES):
            tokens = tokenize(batch["text"])
            unit_ids = lexicon.look_up(tokens.values)[1]
            contexts = _build_context_windows(RaggedArray(unit_ids, tokens.offsets))
            masked_indices = rng.permutation(
                np.flatnonzero(rng.random(len(unit_ids), np.float32) < mask_rate)
            )
            for start in range(0, len(masked_indices), TRAINING_BATCH_SIZE):
                batch_indices = masked_indices[start : start + TRAINING_BATCH_SIZE]
                optimiser.step(
                    network.gradient(contexts[batch_indices], unit_ids[batch_indices])
                )
            num_examples += len(masked_indices)
        if num_examples:
            shards = arrays.to_binary_column(
                RaggedArray(network.parameters, shard_offsets)
            )
            yield pa.record_batch(
                {
                    "start": shard_offsets[:-1],
                    "examples": np.full(len(shards), num_examples),
                    "values": shards,
                }
            )

    def average_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, num_examples = 0.0, 0
        for batch in batches:
            weights = batch["examples"].to_numpy()
            weighted_sum += weights @ arrays.from_binary_column(
                batch["values"]
            ).values.view(np.float32).reshape(len(batch), -1)
            num_examples += weights.sum()
        yield pa.record_batch(
            {
                "start": batch["start"][:1],
                "mean": [(weighted_sum / num_examples).astype(np.float32).tobytes()],
            }
        )

    shards_df = texts_df.mapInArrow(
        train_partition, "start long, examples long, values binary"
    )
    shard_means = sorted(
        shards_df.groupBy("start")
        .applyInArrow(average_shard, "start long, mean binary")
        .collect()
    )
    return (
        np.frombuffer(b"".join(row.mean for row in shard_means), np.float32)
        if shard_means
        else parameters
    )
