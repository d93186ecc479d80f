"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in a similar order. A vector's signature is
its nearest pivots, sorted by distance, and it is added to the posting lists of the first few. Two
vectors in the same list are a candidate pair if their signatures share enough pivots. Candidates
are verified by cosine similarity (Tellez, Chavez and Navarro, "Succinct Nearest Neighbor Search",
2013).

Pivots are random directions. Unlike pivots sampled from the data, they cannot concentrate in a
large cluster of near-duplicates and fragment it, so the probability of finding a pair depends only
on its angle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.links import (
    TILE_COLUMNS,
    assign_tiles,
    union_components,
    add_component_ids,
)
from adweir.llm.staging import stored
from adweir.operators.lookup import join_lookup

_CELLS_PER_BATCH = 1 << 21
_MIN_BLOCK_ROWS = 128
# Two independent hashes form the join key, so exact duplicates are joined without the embedding.
_DEDUP_KEY = ("hash", "second_hash")


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. The defaults give about 99% recall at a cosine similarity of 0.95.

    Attributes:
        described_by: Number of nearest pivots in a vector's signature.
        posted_to: Number of those pivots whose posting lists include the vector.
        min_shared: Minimum number of signature pivots a candidate pair must share.
        max_pivots: Cap on the pivot count, which grows with the square root of the vector count.
        max_block_rows: Posting lists longer than this, or than twice the average length, are split
            into blocks and compared across multiple tasks, two blocks at a time.
    """

    described_by: int = 16
    posted_to: int = 5
    min_shared: int = 5
    max_pivots: int = 1 << 16
    max_block_rows: int = 2_048

    def pivots_for(self, num_vectors: int) -> int:
        return max(
            min(8 * math.isqrt(num_vectors), self.max_pivots), 8 * self.described_by
        )

    def block_rows_for(self, num_vectors: int) -> int:
        avg_list_length = num_vectors * self.posted_to // self.pivots_for(num_vectors)
        return min(max(2 * avg_list_length, _MIN_BLOCK_ROWS), self.max_block_rows)


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows matched at `min_cosine` or above. `component_id` is the minimum
    id in the connected component, and the row with that id is marked `kept`. Exact duplicates are
    indexed once and always matched, even if they share an id. Vectors of different dimensions never
    match, nor do rows whose id is null or whose vector is null, empty, zero or has a null or
    non-finite element. Different vectors with one id have separate link counts but share a component.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    keyed_df = vectors.select(F.col("vec_id").cast("bigint"), embedding).withColumns(
        {
            name: F.when(is_valid, F.xxhash64(F.lit(name), embedding))
            for name in _DEDUP_KEY
        }
    )
    deduped_df = stored(
        keyed_df.filter("hash IS NOT NULL")
        .groupBy(*_DEDUP_KEY, "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    edges = stored(
        _find_similarity_edges(deduped_df.drop("second_hash"), min_cosine, index)
    )

    degrees = edges.groupBy("node", "hash").agg(F.sum("links").alias("links"))
    nodes = add_component_ids(
        deduped_df.drop("embedding"), edges.select("node", "root")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    lookup_df = nodes.join(degrees, ["node", "hash"], "left").withColumn(
        "n_links", n_links
    )
    lookup_df = stored(lookup_df.select(*_DEDUP_KEY, "n_links", "component_id"))

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        keyed_df.drop("embedding"), lookup_df, _DEDUP_KEY, "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_similarity_edges(
    deduped_df: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return the degree (`links`) and local component `root` of each matched vector, per tile."""
    num_vectors = deduped_df.count()
    assign_pivots = partial(
        _assign_nearest_pivots, index.pivots_for(num_vectors), index.described_by
    )
    schema = deduped_df.withColumn("pivots", F.lit(None).cast("array<int>")).schema
    signatures = stored(deduped_df.mapInArrow(assign_pivots, schema))
    postings = signatures.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.posted_to))
    )
    dim = F.size("embedding").cast("bigint")
    posting_lists = postings.withColumn("group", F.shiftleft(dim, 32) + F.col("pivot"))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_cosine, index)

    tiles = assign_tiles(posting_lists, index.block_rows_for(num_vectors)).groupBy(
        *TILE_COLUMNS
    )
    return tiles.applyInArrow(
        find_edges, "node bigint, hash bigint, links bigint, root bigint"
    )


def _assign_nearest_pivots(
    pivots: int, nearest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @cache
    def generate_pivots(dim: int) -> np.ndarray:
        points = np.random.default_rng(dim).standard_normal((pivots, dim), np.float32)
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for dim in lengths.unique().to_pylist():
            same_dim_rows = pa.table(batch.filter(pc.equal(lengths, dim)))
            for chunk in same_dim_rows.to_batches(_CELLS_PER_BATCH // pivots + 1):
                distances = (
                    -_to_unit_vectors(chunk).astype(np.float32) @ generate_pivots(dim).T
                )
                top_k = distances.argpartition(nearest - 1)[:, :nearest]
                order = np.take_along_axis(distances, top_k, 1).argsort()
                signatures = np.take_along_axis(top_k, order, 1).astype(np.int32)
                yield chunk.append_column("pivots", pa.array(list(signatures)))


def _find_tile_edges(tile: pa.Table, min_cosine: float, index: PivotIndex) -> pa.Table:
    left, right = _find_candidate_pairs(tile, index)
    unit_vectors = _to_unit_vectors(tile)
    cosines = np.empty(len(left))
    chunk_size = _CELLS_PER_BATCH // unit_vectors.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.vecdot(
            unit_vectors[left[chunk]], unit_vectors[right[chunk]]
        )
    left = left[cosines >= min_cosine]
    right = right[cosines >= min_cosine]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    union_components(roots, left, right)
    edges = {
        "node": nodes,
        "hash": tile["hash"],
        "links": degrees,
        "root": nodes[roots],
    }
    return pa.table(edges).filter(degrees > 0)


def _find_candidate_pairs(
    tile: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that share at least `index.min_shared` pivots.

    To avoid duplicates, each pair is emitted by only one tile of its lowest shared posting list.
    """
    pivots = _to_matrix(tile, "pivots")
    blocks = tile["block"].to_numpy()
    tile_pivot, low_block, high_block = (
        tile[name][0].as_py() for name in ("pivot", *TILE_COLUMNS[1:])
    )
    indexed_pivots = pivots[:, : index.posted_to]
    is_candidate = _count_shared_pivots(pivots) >= index.min_shared
    is_candidate &= (
        _count_shared_pivots(np.where(indexed_pivots < tile_pivot, indexed_pivots, -1))
        == 0
    )
    if low_block != high_block:
        is_candidate &= blocks[:, None] != blocks
    return np.triu(is_candidate, 1).nonzero()


def _count_shared_pivots(pivots: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows, ignoring -1 entries."""
    pivot_ids, indices = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(pivot_ids), len(pivots)), np.uint8)
    membership[indices, np.arange(len(pivots))[:, None]] = pivots >= 0
    return sum(membership[column] for column in indices.T)


def _to_matrix(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy().reshape(len(rows), -1)


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _to_matrix(rows, "embedding").astype(np.float64)
    # Rescale first so that squaring extreme values does not overflow or underflow a double.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
