"""Near-duplicate detection with SimHash, using vantage-point trees to find every close pair.

Each tree node splits fingerprints by their Hamming distance to its vantage point. By the triangle
inequality, those distances differ by at most r for two fingerprints within r bits of each other, so
if the two children overlap by r, no comparisons are needed across them.

Over all 64 bits, that overlap contains most fingerprints and prunes very little. The search instead
uses several trees, each measuring distance on its own bit field. A close pair is even closer on at
least one field, so that tree needs only a smaller overlap. Spark evaluates the upper levels, whose
leaves are the shards, and each shard's task builds the remaining levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adweir.errors import ConfigError
from adweir.llm.links import (
    TILE_COLUMNS,
    assign_tiles,
    union_components,
    add_component_ids,
)
from adweir.llm.staging import broadcast_if_small, stored
from adweir.llm.texts import apply_in_slices, sanitize_text
from adweir.operators.lookup import join_lookup
from adweir.session import get_task_slots

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_LEAF_ROWS = 256
# A split that leaves more than this fraction in one child costs more comparisons than it saves.
_PRUNING_THRESHOLD = 0.7


class VantagePointForest(NamedTuple):
    """Trees over equal-width bit fields, enough that each needs at most one bit of overlap."""

    max_distance: int

    @property
    def trees(self) -> int:
        return self.max_distance // 2 + 1

    @property
    def overlap(self) -> int:
        return self.max_distance // self.trees

    @property
    def width(self) -> int:
        return min(64 // self.trees, 63)

    @property
    def masks(self) -> np.ndarray:
        field_masks = [
            (2**self.width - 1) << (tree * self.width) for tree in range(self.trees)
        ]
        return np.array(field_masks, np.uint64)

    def depth(self, num_fingerprints: int, shard_rows: int, min_shards: int) -> int:
        """Return the depth needed to reach both the target shard size and minimum shard count."""
        child_ratio = 0.5 + self.overlap * math.comb(
            self.width, self.width // 2
        ) / 2 ** (self.width + 1)
        depth_for_size = math.log(
            max(num_fingerprints, 1) / shard_rows, 1 / child_ratio
        )
        return math.ceil(max(depth_for_size, math.log2(min_shards / self.trees), 0))


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash, setting each bit that is set in over half of the shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    `shingle_words` words forms a single shingle. Null text, or text with no words, hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_simhash_bytes(text.as_py(), shingle_words)
            for text in texts.cast(pa.binary())
        )
        return pa.array(np.frombuffer(b"".join(hashes), np.int64))

    return apply_in_slices(compute_fingerprints, sanitize_text(text), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = 1 << 16,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row; see `group_fingerprints`."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = stored(docs.select(F.col("doc_id").cast("bigint"), fingerprint))
    return group_fingerprints(fingerprints, max_distance, shard_rows)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    Edges connect fingerprints that differ by at most `max_distance` bits. Fingerprints are
    deduplicated before the search. A row with a null id adds no edges; it gets the component of a
    document with an identical fingerprint, or null if there is none.
    """
    rows_with_id = fingerprints.filter("doc_id IS NOT NULL")
    nodes = stored(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = add_component_ids(
        nodes, _find_similarity_edges(nodes, max_distance, shard_rows)
    ).drop("node")
    labelled = join_lookup(fingerprints, stored(components), ["fingerprint"], "left")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **search_options: int) -> DataFrame:
    """Keep the document with the smallest id in each group, plus rows with a null id, unchanged.

    Rows that share both the id and the text of a retained document are deduplicated to one row.
    `search_options` is passed to `find_near_duplicate_groups`.
    """
    groups = find_near_duplicate_groups(docs, **search_options)
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"),
        F.count("*").alias("copies"),
    )
    affected_ids = stored(doc_status.filter("NOT kept OR copies > 1"))
    repeated_ids = affected_ids.filter("kept")
    deduplicated = docs.join(broadcast_if_small(affected_ids), "doc_id", "anti")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema.toNullable())


def _compute_simhash_bytes(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, np.uint64).view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return np.packbits(votes > 0).tobytes()


def _find_similarity_edges(
    nodes: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    if not 0 <= max_distance < 16:
        raise ConfigError("max_distance must be between 0 and 15")
    forest = VantagePointForest(max_distance)
    depth = forest.depth(nodes.count(), shard_rows, get_task_slots(nodes.sparkSession))
    tiles = assign_tiles(_assign_shards(nodes, forest, depth), 2 * shard_rows)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(forest, tile)

    return tiles.groupBy(*TILE_COLUMNS).applyInArrow(
        find_edges, "node bigint, root bigint"
    )


def _assign_shards(
    fingerprints: DataFrame, forest: VantagePointForest, depth: int
) -> DataFrame:
    """Route each fingerprint through every tree to its shards, identified by `group`.

    SimHash bits are uniformly distributed, so the median distance to any vantage point is half the
    field width. These levels therefore need no data scan to choose vantage points or medians.
    """
    masks = F.lit(forest.masks.view(np.int64).tolist()).cast("array<bigint>")
    df = fingerprints.select("*", F.posexplode(masks).alias("tree", "mask"))
    df = df.withColumn("group", (F.col("tree") + forest.trees).cast("bigint"))
    group = F.col("group")
    for level in range(depth):
        # Distances over an even number of bits have one middle value, which balances the children.
        excluded_bit = F.expr(
            f"shiftleft(1L, tree * {forest.width} + {level % forest.width})"
        )
        mask = (
            F.col("mask").bitwiseXOR(excluded_bit)
            if forest.width % 2
            else F.col("mask")
        )
        distance = F.bit_count(
            F.col("fingerprint").bitwiseXOR(F.xxhash64(group)).bitwiseAND(mask)
        )
        inner_child = F.when(distance <= forest.width // 2, 2 * group)
        outer_child = F.when(
            distance > forest.width // 2 - forest.overlap, 2 * group + 1
        )
        df = df.withColumn(
            "group", F.explode(F.array_compact(F.array(inner_child, outer_child)))
        )
    return df.drop("mask")


def _find_tile_edges(forest: VantagePointForest, tile: pa.Table) -> pa.Table:
    """Return an edge from each non-root node to its component root, rather than all close pairs."""
    hashes = tile["fingerprint"].to_numpy().view(np.uint64)
    nodes = tile["node"].to_numpy()
    fields = hashes & forest.masks[tile["tree"][0].as_py()]
    roots = np.arange(len(nodes))
    for leaf in _iter_leaves(fields, forest.overlap):
        batch_size = _LEAF_ROWS**2 // len(leaf) + 1
        for start in range(0, len(leaf), batch_size):
            batch = leaf[start : start + batch_size]
            rest = leaf[start:]
            is_close = (
                np.bitwise_count(hashes[batch, None] ^ hashes[rest])
                <= forest.max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(rest))
            union_components(roots, batch[left], rest[right])
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _iter_leaves(fields: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
    """Yield each leaf's indices. Any two fields within `overlap` bits share at least one leaf."""
    split = partial(_split_node, fields, overlap, np.random.default_rng(0))
    stack = [np.arange(len(fields))]
    while stack:
        members = stack.pop()
        if len(members) > _LEAF_ROWS and (children := split(members)):
            stack += children
        else:
            yield members


def _split_node(
    fields: np.ndarray, overlap: int, random: np.random.Generator, members: np.ndarray
) -> list[np.ndarray]:
    """Split on the first sampled vantage point that prunes enough; return [] if none does."""
    member_fields = fields[members]
    for vantage_point in member_fields[random.integers(len(member_fields), size=8)]:
        distances = np.bitwise_count(member_fields ^ vantage_point)
        median = int(
            np.bincount(distances).cumsum().searchsorted(len(member_fields) / 2)
        )
        children = [members[distances <= median], members[distances > median - overlap]]
        if max(map(len, children)) <= _PRUNING_THRESHOLD * len(member_fields):
            return children
    return []
