"""Distribute pairwise comparisons within groups of any size, and label connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.staging import stored
from adweir.operators.components import connected_components
from adweir.operators.lookup import join_lookup
from adweir.session import get_task_slots

TILE_COLUMNS = ("group", "low_block", "high_block")


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows with `group` and `node` columns to tiles keyed by `TILE_COLUMNS`.

    Groups larger than `block_rows` are split into blocks of about that size. Every pair of blocks,
    including a block with itself, forms a tile. Any two members of a group therefore share a tile,
    and no task has to hold an entire large group.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    joined = join_lookup(
        members, stored(block_counts.filter("blocks > 1")), ["group"], "left"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_pairs = joined.withColumn(
        "block", F.pmod(F.xxhash64("node"), num_blocks)
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    tiled = block_pairs.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    return tiled.drop("blocks", "partner").repartition(
        get_task_slots(members.sparkSession), *TILE_COLUMNS
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by the edges from `left` to `right`.

    `roots` maps each node to the smallest node in its component and is updated in place.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def add_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest node connected to each `node` by the two-column `edges`."""
    roots = connected_components(edges).withColumnRenamed("root", "component_id")
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "node"))
