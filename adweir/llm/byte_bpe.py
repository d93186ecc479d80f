"""Byte-level byte-pair encoding and decoding under a table of ranks.

A segment tree over the byte positions of a pre-token holds the rank of the pair that starts at each
one, and its root the leftmost lowest. A merge changes three leaves, so a pre-token of n bytes takes
O(n log n) steps where searching for each merge anew would take O(n²). Short pre-tokens come in
great numbers, so all those of one length take their steps together, as array operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.llm.texts import (
    apply_in_slices,
    to_binary_array,
    to_bytes_and_offsets,
    sanitize_text,
)
from adweir.llm.token_ids import ID_BYTES, ID_TYPE, SPLIT_PATTERN, encode_by_chunks

_NO_RANK = 1 << 24
_POSITION_BITS = 6
_MAX_VECTORIZED_LENGTH = 1 << _POSITION_BITS


class Encoder:
    """Turns strings into packed ids inside a task. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigError("byte-level ranks must include all 256 single bytes")
        self._ranks = ranks
        self._tokens = _build_token_lookup(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:cut]] * _NO_RANK + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_RANK])

    def __call__(self, texts: pa.Array) -> pa.Array:
        return encode_by_chunks(self._encode_chunks, texts)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        strings = chunks.to_numpy(zero_copy_only=False)
        split = chain.from_iterable(map(regex.compile(SPLIT_PATTERN).findall, strings))
        pre_tokens = pa.array(list(split), pa.large_binary())
        data, offsets = to_bytes_and_offsets(pre_tokens)
        # Each token's id stands at its first byte, and -1 at its others.
        ids = np.full(len(data), -1, np.int32)
        ids[offsets[:-1]] = pc.index_in(pre_tokens, self._tokens).fill_null(-1)
        sizes = np.where(ids[offsets[:-1]] < 0, np.diff(offsets), 0)
        for size in np.unique(sizes[sizes > 0]).tolist():
            places = offsets[:-1][sizes == size, None] + np.arange(size)
            if size <= _MAX_VECTORIZED_LENGTH:
                ids[places] = self._merge_in_step(self._byte_ids[data[places]])
            else:
                ids[places] = [
                    merge_bytes(piece.tobytes(), self._ranks) for piece in data[places]
                ]
        starts = np.flatnonzero(ids >= 0)
        id_offsets = starts.searchsorted(to_bytes_and_offsets(chunks)[1])
        return to_binary_array(ids[starts].astype(ID_TYPE), id_offsets * ID_BYTES)

    def _merge_in_step(self, parts: np.ndarray) -> np.ndarray:
        """`merge_bytes` for the rows of a matrix of single-byte ids, with a tree for each row."""
        count, size = parts.shape
        no_pair = _NO_RANK << _POSITION_BITS
        positions = np.arange(size + 1, dtype=np.int8)
        trees = np.full((count, 2 * size), no_pair, np.int32)
        trees[:, size:-1] = self._keys(parts[:, :-1], parts[:, 1:], positions[:-2])
        for node in range(size - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        before = np.tile(positions - 1, (count, 1))
        after = np.tile(positions + 1, (count, 1))
        rows = np.arange(count)
        while len(rows := rows[trees[rows, 1] < no_pair]):
            merged, start = np.divmod(
                trees[rows, 1].astype(np.int64), _MAX_VECTORIZED_LENGTH
            )
            left, absorbed = before[rows, start], after[rows, start]
            end = after[rows, start] = after[rows, absorbed]
            before[rows, end] = start
            parts[rows, start], parts[rows, absorbed] = merged, -1
            right = np.where(end < size, parts[rows, end % size], -1)
            _update_segment_trees(trees, rows, absorbed, no_pair)
            _update_segment_trees(trees, rows, start, self._keys(merged, right, start))
            inner, merged, left = (values[left >= 0] for values in (rows, merged, left))
            _update_segment_trees(
                trees, inner, left, self._keys(parts[inner, left], merged, left)
            )
        return parts

    def _keys(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        found = self._pairs.get_indexer((left * _NO_RANK + right).ravel()).reshape(
            left.shape
        )
        return self._pair_ranks[found] << _POSITION_BITS | positions


def encode(text: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """The packed ids of a text, which are none if it is null or empty.

    There are no special tokens. Of equally ranked pairs the leftmost merges first. The result
    depends on this one value, never on other rows or columns.
    """
    return apply_in_slices(Encoder(ranks), sanitize_text(text), "binary")


def decode(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """The bytes that packed ids stand for, which are none for null. An unknown id is an error."""
    task = partial(_decode, _build_token_lookup(ranks))
    return apply_in_slices(task, F.coalesce(token_ids, F.lit(b"")), "binary")


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """For each byte of a pre-token, the id of the token that starts there, or -1."""
    size, rank = len(piece), ranks.get
    # A key orders pairs by rank, then by position. The leaf of position p is tree[size + p].
    no_pair = _NO_RANK * size
    leaves = [rank(piece[at : at + 2], _NO_RANK) * size + at for at in range(size - 1)]
    tree = [no_pair] * size + leaves + [no_pair]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    # The starts of the live neighbours of the part that starts at each position.
    before = list(range(-1, size))
    after = list(range(1, size + 1))
    while tree[1] < no_pair:
        start = tree[1] % size
        absorbed = after[start]
        end = after[start] = after[absorbed]
        before[end] = start
        _update_segment_tree(tree, size + absorbed, no_pair)
        right = rank(piece[start : after[end]], _NO_RANK) if end < size else _NO_RANK
        _update_segment_tree(tree, size + start, right * size + start)
        if start:
            left = before[start]
            _update_segment_tree(
                tree, size + left, rank(piece[left:end], _NO_RANK) * size + left
            )

    ids, start = [-1] * size, 0
    while start < size:
        ids[start] = ranks[piece[start : after[start]]]
        start = after[start]
    return ids


def _update_segment_tree(tree: list[int], node: int, key: int) -> None:
    """Set a leaf, and its ancestors as far up as their minimum changes."""
    while node and tree[node] != key:
        tree[node] = key
        if tree[node ^ 1] < key:
            key = tree[node ^ 1]
        node >>= 1


def _update_segment_trees(
    trees: np.ndarray, rows: np.ndarray, positions: np.ndarray, keys: np.ndarray | int
) -> None:
    """Set one leaf, and its ancestors, in the tree of each of `rows`."""
    flat = trees.ravel()
    firsts = rows * trees.shape[1]
    size = trees.shape[1] // 2
    nodes = positions.astype(np.int64) + size
    # Shallower leaves run on past the root into place 0, which no minimum reads.
    for _ in range((2 * size - 1).bit_length()):
        flat[firsts + nodes] = keys
        keys = np.minimum(keys, flat[firsts + (nodes ^ 1)])
        nodes >>= 1


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _decode(by_id: pa.Array, packed: pa.Array) -> pa.Array:
    ids, offsets = to_bytes_and_offsets(packed)
    tokens = by_id.take(ids.view(ID_TYPE))
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, token_offsets = to_bytes_and_offsets(tokens)
    return to_binary_array(data, token_offsets[offsets // ID_BYTES]).cast(pa.binary())
