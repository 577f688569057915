"""Tiling and connected-component helpers shared by text and embedding near-duplicate detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.components import connected_components
from filmlake.operators.relational import skew_join


def replicate_to_tiles(df: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) pairing its ``block`` with the first ``n_blocks`` blocks."""
    exploded = df.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
    )
    return exploded.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two blocks, and whether they are the same block."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(blocks == low), np.flatnonzero(blocks == high), low == high


def with_component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each ``node``'s connected-component ``label``, a member's node id. Isolated nodes get their own id."""
    labelled = nodes.join(connected_components(links), "node", "left")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def with_component_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each ``node``'s representative (``leader``): the minimum ``first`` value in its connected component."""
    labelled = with_component_labels(nodes, links)
    return skew_join(
        labelled, labelled.groupBy("label").agg(F.min("first").alias("leader")), "label"
    )
