"""Topic modelling of users' free-text tags by latent Dirichlet allocation (LDA), with each film as a document.

Tags are hashed into a fixed number of feature slots, so even rare tags count and the model size does not
depend on the vocabulary. The model is fitted by variational EM over all films (Blei, Ng and Jordan, 2003).
Parameters stay on the executors between iterations, and each block of films receives only the slots it uses.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.analysis.tags import normal_form
from filmlake.functions.parsing import projection_barrier
from filmlake.model.actions import USER_MOVIE_KEYS
from filmlake.operators.relational import create_literal_df, skew_join, top_n_per_group
from filmlake.operators.vectors import (
    MATRIX_SCHEMA,
    MatrixRows,
    SparseRows,
    matrix_rows,
    sum_partition_matrices,
    collect_sparse_vector,
    sum_rows_by_index,
    merge_partial_matrices,
)
from filmlake.session import get_capped_partition_count
from filmlake.workspace import release_staged, staged

SCHEMA = "movieid bigint, topic int, theme string, weight double"
NUM_TAG_FEATURES = 2**18
TAGS_PER_TOPIC = 5
# Train several random starts in each pass, since a single one occasionally merges two topics and splits a third.
NUM_RANDOM_STARTS = 4
MIX_PRIOR, TAG_PRIOR = 0.3, 0.1
MIXTURE_ITERATIONS = 20
# Stop when an iteration improves the log-likelihood per tag mention by less than this.
CONVERGENCE_TOLERANCE = 0.003
ENTRIES_PER_BATCH = 20_000
# Blocks are large because each shuffles its slots in every iteration. Their films are streamed, not held in memory.
ENTRIES_PER_BLOCK = 8 * NUM_TAG_FEATURES
# Indices of the two summary rows that follow the slot rows in each iteration's statistics.
TOTALS_ROW = NUM_TAG_FEATURES
LIKELIHOOD_ROW = NUM_TAG_FEATURES + 1


class _Themes(NamedTuple):
    """Expected ``mentions`` per random start and topic for some ``slots``, with smoothed ``totals`` over all slots."""

    slots: np.ndarray
    mentions: np.ndarray
    totals: np.ndarray

    @staticmethod
    def whole(slots: np.ndarray, mentions: np.ndarray) -> "_Themes":
        """Build the full model from the mention counts of all slots in use."""
        return _Themes(slots, mentions, mentions.sum(axis=0) + TAG_PRIOR * len(slots))

    def chances(self, slots: np.ndarray) -> np.ndarray:
        """Return the probability of each given slot under each random start and topic."""
        return (
            self.mentions[np.searchsorted(self.slots, slots)] + TAG_PRIOR
        ) / self.totals

    def explain(
        self, vectors: pa.Array
    ) -> Iterator[tuple[SparseRows, np.ndarray, np.ndarray]]:
        """Run inference in batches, yielding film entries, topic mixtures and joint entry-topic probabilities."""
        batch_ids = np.cumsum(vectors.value_lengths().to_numpy()) // ENTRIES_PER_BATCH
        for start, stop in itertools.pairwise(
            [*np.unique(batch_ids, return_index=True)[1], len(vectors)]
        ):
            films = SparseRows.of(vectors[start:stop])
            slot_probs = self.chances(films.slots)
            row_starts = np.searchsorted(films.rows, np.arange(films.count))
            topic_weights = np.ones((films.count, *slot_probs.shape[1:]))
            for _ in range(MIXTURE_ITERATIONS):
                joint = slot_probs * topic_weights[films.rows]
                counts = MIX_PRIOR + np.add.reduceat(
                    _expected_topic_counts(films.values, joint), row_starts
                )
                # Approximate exp(digamma(counts)), since NumPy has no digamma function.
                topic_weights = (counts + 0.5) * np.exp(-1 / counts)
            mixtures = counts / counts.sum(axis=2, keepdims=True)
            yield films, mixtures, slot_probs * (
                topic_weights / topic_weights.sum(axis=2, keepdims=True)
            )[films.rows]


def infer_film_topics(site_tags: DataFrame, topics: int = 12) -> DataFrame:
    """Return one row per tagged film and ``topic``, with its mixture ``weight`` and the topic's top tags as ``theme``.

    Each film's weights sum to 1. A tag's count for a film scales with the logarithm of its number of taggers.
    """
    tags = site_tags.select(
        *USER_MOVIE_KEYS, projection_barrier(tag=normal_form("tag"))
    ).filter(F.col("tag") != "")
    film_tags = (
        tags.distinct()
        .groupBy("movieid", "tag")
        .agg(F.floor(1 + F.log2(F.count("*"))).alias("mentions"))
    )
    film_tags = staged(
        film_tags.withColumn(
            "slot", F.pmod(F.xxhash64("tag"), F.lit(NUM_TAG_FEATURES))
        ),
        "film-tags",
    )
    if not (num_entries := film_tags.count()):
        return create_literal_df(site_tags.sparkSession, [], SCHEMA)

    slot_counts = film_tags.groupBy("movieid", "slot").agg(
        F.sum("mentions").alias("mentions")
    )
    films = slot_counts.repartition(
        get_capped_partition_count(
            site_tags.sparkSession, num_entries / ENTRIES_PER_BATCH
        ),
        "movieid",
    )
    films = staged(
        films.groupBy("movieid").agg(collect_sparse_vector("slot", "mentions")), "films"
    )
    model = _fit_best_model(
        films,
        get_capped_partition_count(
            site_tags.sparkSession, num_entries / ENTRIES_PER_BLOCK
        ),
        topics,
    )

    @F.arrow_udf("array<double>")
    def infer_mixtures(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [
                mixture[0]
                for _, mixtures, _ in model.explain(vectors)
                for mixture in mixtures
            ]
        )

    mixtures = staged(
        films.select("movieid", infer_mixtures("vector").alias("mix")), "mixes"
    )
    label = F.lit(
        _build_topic_labels(skew_join(film_tags, mixtures, "movieid"), model)
    )[F.col("topic")].alias("theme")
    release_staged(film_tags, films)
    weights = mixtures.select("movieid", F.posexplode("mix").alias("topic", "weight"))
    return weights.select("movieid", "topic", label, "weight")


def _expected_topic_counts(mentions: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Allocate each entry's mentions to topics in proportion to their joint probabilities."""
    return joint * (mentions[:, None] / np.einsum("est->es", joint))[:, :, None]


def _fit_best_model(films: DataFrame, num_blocks: int, topics: int) -> _Themes:
    """Run EM to convergence and collect the best random start. Each iteration collects only two summary rows."""
    films = films.select(
        F.pmod(F.hash("movieid"), F.lit(num_blocks)).alias("block"), "vector"
    )
    block_slots = films.select(
        "block", F.explode("vector.slot").alias("number")
    ).distinct()
    routes = staged(
        block_slots.groupBy("number").agg(F.collect_list("block").alias("blocks")),
        "routes",
    )
    slots = routes.select("number").toArrow()["number"].sort().to_numpy()

    partial_stats = _run_initial_em_step(films, slots, topics)
    statistics = []
    log_likelihoods = -np.inf
    while True:
        statistics.append(staged(merge_partial_matrices(partial_stats), "themes"))
        release_staged(*statistics[:-1])
        _, summary = matrix_rows(
            statistics[-1]
            .filter(F.col("number") >= NUM_TAG_FEATURES)
            .toArrow()
            .sort_by("number")
        )
        totals, log_prob_sums = summary.reshape(2, NUM_RANDOM_STARTS, topics)
        prev_log_likelihoods = log_likelihoods
        log_likelihoods = log_prob_sums[:, 0] / totals[0].sum()
        if (log_likelihoods - prev_log_likelihoods).max() < CONVERGENCE_TOLERANCE:
            break
        counts = (
            statistics[-1]
            .join(routes, "number")
            .select(F.explode("blocks").alias("block"), "number", "values")
        )
        partial_stats = _run_em_step(
            films, counts, num_blocks, totals + TAG_PRIOR * len(slots)
        )

    best_values = F.slice(
        "values", int(log_likelihoods.round(9).argmax()) * topics + 1, topics
    )
    best_stats = (
        statistics[-1]
        .filter(F.col("number") < NUM_TAG_FEATURES)
        .withColumn("values", best_values)
    )
    _, mentions = matrix_rows(best_stats.toArrow().sort_by("number"))
    release_staged(routes, *statistics)
    return _Themes.whole(slots, mentions[:, None])


def _run_initial_em_step(films: DataFrame, slots: np.ndarray, topics: int) -> DataFrame:
    """Compute per-partition statistics from randomly initialised topics, using the same seed in every task."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = _Themes.whole(
            slots,
            np.random.default_rng(0).gamma(
                4, 1, (len(slots), NUM_RANDOM_STARTS, topics)
            ),
        )
        return sum_partition_matrices(
            _compute_sufficient_statistics(model, batch["vector"]) for batch in batches
        )

    return films.mapInArrow(compute_statistics, MATRIX_SCHEMA)


def _run_em_step(
    films: DataFrame, topic_counts: DataFrame, num_blocks: int, totals: np.ndarray
) -> DataFrame:
    """Compute each block's statistics from the ``topic_counts`` routed to it, which are sorted before its films."""

    def compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[MatrixRows]:
        count_batches, model = [], None
        for batch in batches:
            vectors = batch["vector"].drop_null()
            if len(vectors) < len(batch):
                count_batches.append(batch[: len(batch) - len(vectors)])
            if len(vectors):
                if model is None:
                    slots, mentions = matrix_rows(pa.Table.from_batches(count_batches))
                    model = _Themes(slots, mentions.reshape(-1, *totals.shape), totals)
                yield _compute_sufficient_statistics(model, vectors)

    rows = topic_counts.unionByName(films, allowMissingColumns=True).repartitionById(
        num_blocks, "block"
    )
    rows = rows.sortWithinPartitions(F.asc_nulls_last("number"))
    return rows.mapInArrow(
        lambda batches: sum_partition_matrices(compute_statistics(batches)),
        MATRIX_SCHEMA,
    )


def _compute_sufficient_statistics(model: _Themes, vectors: pa.Array) -> MatrixRows:
    """Return expected mentions per slot, random start and topic, then their totals and each start's log-likelihood."""
    partial_stats = []
    for films, _, joint in model.explain(vectors):
        log_likelihoods = np.repeat(
            films.values @ np.log(joint.sum(axis=2)), joint.shape[2]
        )
        slots, mentions = sum_rows_by_index(
            films.slots,
            _expected_topic_counts(films.values, joint).reshape(len(joint), -1),
        )
        partial_stats += [
            (slots, mentions),
            ([TOTALS_ROW, LIKELIHOOD_ROW], [mentions.sum(axis=0), log_likelihoods]),
        ]
    return sum_rows_by_index(*map(np.concatenate, zip(*partial_stats)))


def _build_topic_labels(film_tags: DataFrame, model: _Themes) -> list[str]:
    """Label each topic with its most mentioned tags, ranked on the executors to avoid collecting the vocabulary.

    Mentions are allocated by their own film's topic mixture (``mix``), which separates tags that hash to the same slot.
    """

    @F.arrow_udf("array<double>")
    def get_slot_probs(slots: pa.Array) -> pa.Array:
        return pa.array(list(model.chances(slots.to_numpy())[:, 0]))

    joint = F.zip_with(
        "mix", get_slot_probs("slot"), lambda weight, prob: weight * prob
    ).alias("joint")
    scale = (
        F.col("mentions") / F.aggregate("joint", F.lit(0.0), lambda acc, x: acc + x)
    ).alias("scale")
    allocations = film_tags.select("tag", "mentions", joint).select(
        "tag", scale, "joint"
    )
    allocations = allocations.select(
        "tag", "scale", F.posexplode_outer("joint").alias("topic", "share")
    )
    tags = allocations.groupBy("topic", "tag").agg(
        F.round(F.sum(F.col("scale") * F.col("share")), 6).alias("mentions")
    )
    mentions_desc = F.desc("mentions")
    top_tags = top_n_per_group(
        tags, ["topic"], [mentions_desc, "tag"], TAGS_PER_TOPIC
    ).select("topic", "position", "tag")
    by_topic = itertools.groupby(sorted(top_tags.collect()), lambda row: row.topic)
    return ["|".join(row.tag for row in rows) for _, rows in by_topic]
