"""Alternating least squares (ALS) steps over ratings partitioned into user blocks.

A block holds all ratings of its users, so it refits them from their films' weights without a shuffle. Data is only
shuffled per film and block: the film's weights in, and its normal equations out. Each extra block adds shuffle
volume, so blocks are few and large, and a task unpacks only one slice of a block at a time.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.model.actions import USER_MOVIE_KEYS
from filmlake.operators.adjacency import MIN_HUB_EDGES
from filmlake.operators.parcels import (
    MESSAGE_SCHEMA,
    MessageGroup,
    unpack_messages,
    pack_messages,
    coalesce_batches,
)
from filmlake.operators.vectors import MatrixRows, sum_rows_by_index
from filmlake.session import get_partition_count_for_rows, get_capped_partition_count

# A task keeps its block's ratings packed but its user and film weights unpacked, so both limit the block size.
RATINGS_PER_BLOCK = 24_000_000
FITS_PER_BLOCK = 2_000_000
RATINGS_PER_SLICE = 250_000
PACKING_BATCH_SIZE = 1_000_000
RATINGS_AT_ONCE = 50_000
SOLVING_GROUPS_PER_BLOCK = 32
# Replaces null ids inside the blocks. It is fitted like any other id, but does not contribute to other fits.
NULL_ID_SENTINEL = -(2**63)

# Message kinds, in read order. The first two are sent to blocks, the other three to solver groups.
WEIGHTS, RATINGS, OBSERVATIONS, SUMS, ROUTES = range(5)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RidgeRegression:
    """Ridge regression of a user's or film's ratings on the other side's ``weights``: a bias, then latent factors.

    An observation is a rating followed by those weights. The sufficient statistics from ``sums`` are the rating
    count, the rating total and the normal equations.
    """

    mean: float
    weights: list[str]
    damping: float

    def schema(self) -> str:
        return ", ".join(
            [
                "id bigint, ratings bigint, mean_rating double",
                *(f"{n} double" for n in self.weights),
            ]
        )

    def sums(
        self, ids: np.ndarray, observations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_ids, id_indices = np.unique(ids, return_inverse=True)
        ratings, biases, *factors = np.ascontiguousarray(observations.T)
        features = [np.ones(len(ids)), *factors]
        residuals = ratings - self.mean - biases
        moments = (feature * residuals for feature in features)
        gram = (
            left * right
            for left, right in itertools.combinations_with_replacement(features, 2)
        )
        terms = itertools.chain([features[0], ratings], moments, gram)
        return unique_ids, np.column_stack(
            [np.bincount(id_indices, term) for term in terms]
        )

    def solve(self, ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        size = len(self.weights)
        rows, columns = np.triu_indices(size)
        gram = np.empty((len(ids), size, size))
        gram[:, rows, columns] = gram[:, columns, rows] = sums[:, 2 + size :]
        weights = np.linalg.solve(
            gram + self.damping * np.eye(size), sums[:, 2 : 2 + size, None]
        )[..., 0]
        rating_stats = {
            "id": ids,
            "ratings": sums[:, 0].astype(np.int64),
            "mean_rating": sums[:, 1] / sums[:, 0],
        }
        return pa.record_batch(rating_stats | dict(zip(self.weights, weights.T)))


class FactorMatrix(NamedTuple):
    """User or film ids, with one row of ``weights`` per id."""

    ids: pd.Index
    weights: np.ndarray

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, or -1 for unknown ids and the null sentinel."""
        return np.where(ids == NULL_ID_SENTINEL, -1, self.ids.get_indexer(ids))


class LocalRatingBlock(NamedTuple):
    """A task's view of a block: the weights of its rated films and a single-pass iterator over its ratings."""

    number: int
    films: FactorMatrix
    slices: Iterator[MessageGroup]


@dataclass(frozen=True)
class AlsSteps:
    """Executor-side ALS steps. Partial normal equations are hash-partitioned by id into solver ``groups``."""

    ridge: RidgeRegression
    blocks: int
    groups: int
    hubs: list[int]

    def first_shares(self, batches: Batches) -> Batches:
        """Yield the films' initial partial statistics and routes from (film, block, observation) rows."""
        for film_ids, block_ids, *observation_columns in coalesce_batches(
            batches, PACKING_BATCH_SIZE
        ):
            yield from self._shares(film_ids, np.array(observation_columns).T)
            routes = pd.DataFrame(
                {"film": film_ids, "block": block_ids}
            ).drop_duplicates()
            yield self._routes(*routes.to_numpy().T)

    def weights_for_blocks(self, film_batches: Batches) -> Batches:
        for batch in film_batches:
            films = self._fits([batch])
            rows = pc.list_parent_indices(batch["blocks"]).to_numpy()
            yield pack_messages(
                WEIGHTS,
                batch["blocks"].flatten().to_numpy(),
                [films.ids[rows]],
                films.weights[rows],
            )

    def users(self, block: LocalRatingBlock) -> Batches:
        for ratings in block.slices:
            yield from self._own_users(ratings, block.films)

    def hub_shares(self, block: LocalRatingBlock) -> Batches:
        for _, _, (user_ids, film_ids), stars in block.slices:
            film_indices = np.where(
                np.isin(user_ids, self.hubs), block.films.places(film_ids), -1
            )
            for chunk in _iter_observations(
                user_ids, stars, film_indices, block.films.weights
            ):
                yield from self._shares(*chunk)

    def film_shares(
        self, block: LocalRatingBlock, hubs: list[pa.RecordBatch]
    ) -> Batches:
        """Fit the block's users slice by slice, then emit each group's partial film statistics across all slices."""
        ids = block.films.ids.to_numpy()
        yield self._routes(ids, np.full(len(ids), block.number))
        weights, messages = [], []
        for ratings in block.slices:
            if user_batches := [*hubs, *self._own_users(ratings, block.films)]:
                user_factors, (user_ids, film_ids) = (
                    self._fits(user_batches),
                    ratings.ids,
                )
                user_indices = user_factors.places(user_ids)
                user_indices[user_indices >= 0] += sum(map(len, weights))
                weights.append(user_factors.weights)
                messages.append(
                    pack_messages(
                        RATINGS,
                        self._group(film_ids),
                        [film_ids, user_indices],
                        ratings.values,
                    )
                )
        if weights:
            weights = np.concatenate(weights)
            messages = _sort_batches_by_address(messages)
            for _, _, (film_ids, user_indices), stars in unpack_messages(messages):
                for chunk in _iter_observations(film_ids, stars, user_indices, weights):
                    yield from self._shares(*chunk)

    def solve(self, messages: Batches) -> Batches:
        """Fit the ids of one solver group and attach the ``blocks`` that each id is routed to."""
        sums, routes = [], np.empty((2, 0), np.int64)
        for kind, _, ids, values in unpack_messages(
            pa.Table.from_batches(messages).sort_by("kind").to_batches()
        ):
            if kind == ROUTES:
                routes = ids
            else:
                sums.append(
                    (ids[0], values)
                    if kind == SUMS
                    else self.ridge.sums(ids[0], values)
                )
        for fitted in self._fitted(sums):
            row_indices = pd.Index(fitted["id"].to_numpy()).get_indexer(routes[0])
            pairs = np.sort(
                pd.unique((row_indices * self.blocks + routes[1])[row_indices >= 0])
            )
            offsets = np.searchsorted(pairs, np.arange(len(fitted) + 1) * self.blocks)
            yield fitted.append_column(
                "blocks",
                pa.ListArray.from_arrays(offsets, np.int32(pairs % self.blocks)),
            )

    def _own_users(
        self, ratings: MessageGroup, film_factors: FactorMatrix
    ) -> list[pa.RecordBatch]:
        user_ids, film_ids = ratings.ids
        film_indices = np.where(
            np.isin(user_ids, self.hubs), -1, film_factors.places(film_ids)
        )
        chunks = _iter_observations(
            user_ids, ratings.values, film_indices, film_factors.weights
        )
        return self._fitted([self.ridge.sums(*chunk) for chunk in chunks])

    def _fitted(self, sums: list[MatrixRows]) -> list[pa.RecordBatch]:
        return (
            [self.ridge.solve(*sum_rows_by_index(*map(np.concatenate, zip(*sums))))]
            if sums
            else []
        )

    def _fits(self, batches: list[pa.RecordBatch]) -> FactorMatrix:
        table = pa.Table.from_batches(
            batch.select(["id", *self.ridge.weights]) for batch in batches
        )
        ids, *weights = (column.to_numpy() for column in table.columns)
        return FactorMatrix(pd.Index(ids), np.column_stack(weights))

    def _shares(self, ids: np.ndarray, observations: np.ndarray) -> Batches:
        """Yield each id's partial sums, or its raw observations when those are smaller."""
        unique_ids, sums = self.ridge.sums(ids, observations)
        send_sums = sums[:, 0] * observations.shape[1] >= sums.shape[1]
        send_raw = ~send_sums[np.searchsorted(unique_ids, ids)]
        yield pack_messages(
            SUMS,
            self._group(unique_ids[send_sums]),
            [unique_ids[send_sums]],
            sums[send_sums],
        )
        yield pack_messages(
            OBSERVATIONS,
            self._group(ids[send_raw]),
            [ids[send_raw]],
            observations[send_raw],
        )

    def _routes(self, films: np.ndarray, block_ids: np.ndarray) -> pa.RecordBatch:
        """Build messages that route each film's updated weights to the corresponding block."""
        return pack_messages(ROUTES, self._group(films), [films, block_ids])

    def _group(self, ids: np.ndarray) -> np.ndarray:
        return (pd.util.hash_array(ids) % self.groups).astype(
            np.min_scalar_type(self.groups)
        )


class RatingBlocks:
    """Materialised ratings partitioned into blocks of bounded size. Cache ``ratings`` while it is in use.

    Fitted films list the ``blocks`` that need their weights. A hub is a user with more than half an average block's
    ratings. Hubs are spread over all blocks and fitted from partial sums, like films. There are at most two hubs per
    block, which bounds the data collected to the driver.
    """

    def __init__(self, ratings: DataFrame, ridge: RidgeRegression):
        spark = ratings.sparkSession
        ids = [
            F.coalesce(F.col(key).cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(key)
            for key in USER_MOVIE_KEYS
        ]
        self._rows = ratings.select(*ids, F.col("rating").cast("double"))
        count, *id_counts = self._rows.agg(
            F.count("*"), *map(F.approx_count_distinct, USER_MOVIE_KEYS)
        ).first()
        num_blocks = max(
            count // RATINGS_PER_BLOCK + 1,
            sum(id_counts) // FITS_PER_BLOCK + 1,
            get_capped_partition_count(spark, 1),
        )
        self.hubs = _find_heavy_users(
            self._rows, count, max(count // (2 * num_blocks), MIN_HUB_EDGES)
        )
        self._steps = AlsSteps(
            ridge, num_blocks, SOLVING_GROUPS_PER_BLOCK * num_blocks, self.hubs
        )
        self._labels = _find_partition_keys(spark, num_blocks)
        self._partitions = get_partition_count_for_rows(spark, count)

        def pack_ratings(batches: Batches) -> Batches:
            for slice_ids, user_ids, film_ids, stars in coalesce_batches(
                batches, PACKING_BATCH_SIZE
            ):
                yield pack_messages(RATINGS, slice_ids, [user_ids, film_ids], stars)

        num_slices = num_blocks * (count // (num_blocks * RATINGS_PER_SLICE) + 1)
        self.ratings = self._in_blocks(
            self._rows.select(self._part(num_slices), "*").mapInArrow(
                pack_ratings, MESSAGE_SCHEMA
            )
        )

    def first_films(self) -> DataFrame:
        """Fit the initial film weights against users with zero bias and pseudo-random factors."""
        steps = self._steps
        user_id = F.nullif(F.col("userid"), F.lit(NULL_ID_SENTINEL))
        noise = [
            (F.hash(user_id, F.lit(factor)) / 2**32).alias(factor)
            for factor in steps.ridge.weights[1:]
        ]
        # The noise is derived from the user id, so add it after the shuffle. Range partitioning splits popular films.
        by_film = self._rows.repartitionByRange(self._partitions, "movieid", "userid")
        observations = by_film.select(
            "movieid",
            self._part(steps.blocks),
            "rating",
            F.lit(0.0).alias("offset"),
            *noise,
        )
        return self._solved(observations.mapInArrow(steps.first_shares, MESSAGE_SCHEMA))

    def next_films(self, films: DataFrame) -> DataFrame:
        """Run one ALS iteration: fit users against the given films, then return the refitted films."""
        hubs = self._hub_users(films).toArrow().to_batches() if self.hubs else []
        return self._solved(
            self._each_block(
                films, partial(self._steps.film_shares, hubs=hubs), MESSAGE_SCHEMA
            )
        )

    def users(self, films: DataFrame) -> DataFrame:
        """Fit user weights against the given film weights."""
        users = self._each_block(films, self._steps.users, self._steps.ridge.schema())
        return users.union(self._hub_users(films)) if self.hubs else users

    def _part(self, num_parts: int) -> Column:
        """Return a rating's block or slice id. A slice's block is its id modulo the number of blocks."""
        partition_key = F.when(
            F.col("userid").isin(self.hubs), F.col("movieid")
        ).otherwise(F.col("userid"))
        return F.pmod(F.hash(partition_key), F.lit(num_parts)).alias("part")

    def _in_blocks(self, messages: DataFrame) -> DataFrame:
        num_blocks = self._steps.blocks
        return messages.withColumn(
            "block", F.lit(self._labels)[F.col("address") % num_blocks]
        ).repartition(num_blocks, "block")

    def _hub_users(self, films: DataFrame) -> DataFrame:
        return self._solved(
            self._each_block(films, self._steps.hub_shares, MESSAGE_SCHEMA)
        ).drop("blocks")

    def _each_block(
        self,
        films: DataFrame,
        block_fn: Callable[[LocalRatingBlock], Batches],
        schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's ratings and the weights of the films they reference."""

        def process_block(batches: Batches) -> Batches:
            messages = unpack_messages(batches)
            kind, block_id, ids, weights = next(messages)
            if kind == WEIGHTS:
                yield from block_fn(
                    LocalRatingBlock(
                        block_id, FactorMatrix(pd.Index(ids[0]), weights), messages
                    )
                )

        # Both sides are co-partitioned, and the union preserves that. Unlike a cogroup, it streams through the task.
        weight_messages = self._in_blocks(
            films.mapInArrow(self._steps.weights_for_blocks, MESSAGE_SCHEMA)
        )
        sorted_messages = self.ratings.union(weight_messages).sortWithinPartitions(
            "block", "kind", "address"
        )
        return sorted_messages.groupBy("block").applyInArrow(process_block, schema)

    def _solved(self, messages: DataFrame) -> DataFrame:
        steps = self._steps

        def solve_group(batches: Batches) -> Batches:
            return steps.solve(batches)

        groups = messages.repartitionById(
            min(self._partitions, steps.groups), "address"
        ).groupBy("address")
        return groups.applyInArrow(
            solve_group, f"{steps.ridge.schema()}, blocks array<int>"
        )


def restore_key_column(factors_df: DataFrame, key: str) -> DataFrame:
    """Convert the sentinel id back to null and rename the ``id`` column to ``key``."""
    return factors_df.withColumn(
        "id", F.nullif(F.col("id"), F.lit(NULL_ID_SENTINEL))
    ).withColumnRenamed("id", key)


def _find_heavy_users(ratings: DataFrame, count: int, threshold: int) -> list[int]:
    """Return the users with more than ``threshold`` of the ``count`` ratings.

    Only candidates from a frequent-items sketch are counted exactly.
    """
    if count <= threshold:
        return []
    candidates = ratings.freqItems(["userid"], max(threshold / count, 1e-4)).first()[0]
    counts = ratings.where(F.col("userid").isin(candidates)).groupBy("userid").count()
    return [row.userid for row in counts.where(F.col("count") > threshold).collect()]


def _find_partition_keys(spark: SparkSession, partitions: int) -> list[int]:
    """Return a key that hashes to each partition. Sequential keys would collide and leave some partitions empty."""
    candidates = spark.range(100 * partitions, numPartitions=1)
    keys = candidates.groupBy(
        F.pmod(F.hash(F.col("id").cast("int")), F.lit(partitions))
    ).agg(F.min("id"))
    return [key for _, key in sorted(keys.collect())]


def _sort_batches_by_address(batches: list[pa.RecordBatch]) -> Batches:
    """Yield messages one at a time in address order, avoiding the copies made by a table sort."""
    rows = [
        (address, row, batch)
        for batch in batches
        for row, address in enumerate(batch["address"].to_pylist())
    ]
    return (
        batch.slice(row, 1)
        for _, row, batch in sorted(rows, key=lambda entry: entry[0])
    )


def _iter_observations(
    ids: np.ndarray, stars: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> Iterator[MatrixRows]:
    """Yield chunks of ids and observations in id order, skipping ratings with no row in the other side's weights."""
    order = np.flatnonzero(indices >= 0)
    order = order[np.argsort(ids[order])]
    for start in range(0, len(order), RATINGS_AT_ONCE):
        chunk = order[start : start + RATINGS_AT_ONCE]
        yield ids[chunk], np.column_stack(
            [stars[chunk], weights.take(indices[chunk], axis=0)]
        )
