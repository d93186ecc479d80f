"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations is polylogarithmic in a component's size rather than linear in its diameter, and the
edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.operators.lookup import join_lookup
from adweir.session import cached, checkpoint_reliably


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    src, dst = (F.col(name) for name in edges.columns)
    links = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    links = checkpoint_reliably(links.distinct())
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links.withColumnRenamed("other", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    node_stats = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("n")
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with cached(
        _find_min_neighbours(edges).withColumnRenamed("node", "other")
    ) as min_neighbours:
        joined = join_lookup(edges, min_neighbours, ["other"], "left")
        return checkpoint_reliably(
            joined.select("node", F.coalesce("least", "other").alias("other"))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with cached(_find_min_neighbours(edges)) as min_neighbours:
        joined = join_lookup(edges, min_neighbours, ["node"])
        new_src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
            F.col("other")
        )
        new_edges = joined.select(new_src.alias("node"), F.col("least").alias("other"))
        return checkpoint_reliably(new_edges.distinct())
