"""Segmentation lattice for a batch of words, built on a shared prefix trie.

Each node is a prefix, and an arc connects two prefixes that differ by one vocabulary piece. Forward
scores depend only on the prefix, so words with a common prefix share them, and each trie level is
processed in one vectorized step.

A few words, such as encoded images, can be megabytes long. One vectorized step per byte would stall
the task, so their tails are attached to the last level as chains and traversed one arc at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adweir.llm.texts import to_bytes_and_offsets

_TIE_TOLERANCE = 1e-9
# With fewer words than this, a vectorized step costs more than a loop over their arcs.
_WORDS_PER_LEVEL = 32


class PieceMatcher:
    """Trie of reversed vocabulary pieces, used to find the pieces ending at a given position."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        suffixes = sorted(
            {piece[i:] for piece in pieces for i in range(len(piece) + 1)}
        )
        state_ids = {suffix: index for index, suffix in enumerate(suffixes)}
        transitions = sorted(
            (state_ids[s[1:]] << 8 | s[0], state_ids[s]) for s in suffixes[1:]
        )
        self._keys, self._targets = np.array(transitions).T.copy()
        self.piece_of_state = np.full(len(state_ids), -1, np.int32)
        self.piece_of_state[[state_ids[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def step(self, states: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one preceding byte, returning 0 where no piece has that suffix."""
        keys = states << 8 | prev_bytes
        indices = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, self._targets[indices], 0)


class Lattice:
    """All segmentations of the distinct `words`, each prefixed with a space.

    Nodes are numbered level by level from the empty prefix, then tail by tail. Arcs are sorted by
    end node. `tails_from` is the earliest byte at which a tail can start; it never affects results.
    """

    def __init__(
        self, words: pa.Array, matcher: PieceMatcher, tails_from: int = 64
    ) -> None:
        parents, labels, self._levels, self.terminals = _build_trie(words, tails_from)
        self._ends, self._starts, self._pieces = _find_arcs(parents, labels, matcher)
        self._first_arcs = self._ends.searchsorted(
            np.arange(self._levels[-1] + 1, dtype=np.int32)
        )
        self.nodes = len(parents)

    def best_paths(self, log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's Viterbi log-probability and the fewest pieces that achieve it."""
        weights = log_probs[self._pieces]
        scores = self._forward(weights, np.maximum, max)
        is_best = scores[self._starts] + weights >= scores[self._ends] - _TIE_TOLERANCE
        piece_counts = self._forward(np.where(is_best, 1, np.inf), np.minimum, min)
        return scores[self.terminals], piece_counts[self.terminals].astype(np.int64)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-probability, marginalized over all its segmentations."""
        return self._forward(log_probs[self._pieces], np.logaddexp, _log_add)[
            self.terminals
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its probability."""
        weights = log_probs[self._pieces]
        forward = self._forward(weights, np.logaddexp, _log_add)
        arc_probs = np.exp(forward[self._starts] + weights - forward[self._ends])
        visits = np.bincount(self.terminals, word_counts, self.nodes).astype(float)
        visits_view = memoryview(visits)
        for start, end, prob in self._tail_arcs(arc_probs, backwards=True):
            visits_view[start] += prob * visits_view[end]
        for _, arcs, _ in self._steps(backwards=True):
            np.add.at(
                visits, self._starts[arcs], arc_probs[arcs] * visits[self._ends[arcs]]
            )
        return np.bincount(self._pieces, arc_probs * visits[self._ends], len(log_probs))

    def _forward(
        self,
        weights: np.ndarray,
        reduce_op: np.ufunc,
        scalar_op: Callable[[float, float], float],
    ) -> np.ndarray:
        """Run a forward pass, reducing start value plus weight over each node's incoming arcs."""
        values = np.zeros(self.nodes)
        for nodes, arcs, offsets in self._steps():
            values[nodes] = reduce_op.reduceat(
                values[self._starts[arcs]] + weights[arcs], offsets
            )
        values_view, prev_end = memoryview(values), 0
        for start, end, weight in self._tail_arcs(weights):
            score = values_view[start] + weight
            values_view[end] = (
                scalar_op(values_view[end], score) if end == prev_end else score
            )
            prev_end = end
        return values

    def _steps(
        self, backwards: bool = False
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each level's nodes, its incoming arcs, and each node's offset into those arcs."""
        levels = list(pairwise(self._levels))
        for low, high in reversed(levels) if backwards else levels:
            offsets = self._first_arcs[low : high + 1]
            yield slice(low, high), slice(offsets[0], offsets[-1]), offsets[
                :-1
            ] - offsets[0]

    def _tail_arcs(
        self, values: np.ndarray, backwards: bool = False
    ) -> Iterator[tuple[int, int, float]]:
        """Iterate over (start, end, value) for each arc that ends below the last level."""
        tails = (
            column[self._first_arcs[-1] :]
            for column in (self._starts, self._ends, values)
        )
        return zip(*(memoryview(tail[::-1] if backwards else tail) for tail in tails))


def _log_add(a: float, b: float) -> float:
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


def _build_trie(
    words: pa.Array, tails_from: int
) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray]:
    """Return each node's parent and last byte, the level bounds, and each word's terminal node."""
    data, offsets = to_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    parents = [np.zeros(2, int)]
    labels = [np.array([0, ord(" ")])]
    levels = [1, 2]
    terminals = np.ones(len(words), np.int64)
    active_words = pc.sort_indices(words).to_numpy().astype(np.int64)
    for depth in count():
        active_words = active_words[lengths[active_words] > depth]
        if len(active_words) < (_WORDS_PER_LEVEL if depth >= tails_from else 1):
            break
        edge_keys = terminals[active_words] << 8 | data[offsets[active_words] + depth]
        is_new = np.concatenate(([True], edge_keys[1:] != edge_keys[:-1]))
        terminals[active_words] = levels[-1] - 1 + is_new.cumsum()
        edge_keys = edge_keys[is_new]
        parents.append(edge_keys >> 8)
        labels.append(edge_keys & 255)
        levels.append(levels[-1] + len(edge_keys))
    num_nodes = levels[-1]
    for word_idx in active_words:
        tail = data[offsets[word_idx] + depth : offsets[word_idx + 1]]
        parents.append(
            np.append(terminals[word_idx], num_nodes + np.arange(len(tail) - 1))
        )
        labels.append(tail)
        num_nodes += len(tail)
        terminals[word_idx] = num_nodes - 1
    return (
        np.concatenate(parents).astype(np.int32),
        np.concatenate(labels),
        levels,
        terminals,
    )


def _find_arcs(
    parents: np.ndarray, labels: np.ndarray, matcher: PieceMatcher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find arcs by walking up from all nodes at once while the bytes read match a piece suffix."""
    ends = starts = np.arange(1, len(parents), dtype=np.int32)
    states, arcs = np.zeros(len(ends), np.int64), []
    while len(ends):
        states = matcher.step(states, labels[starts])
        starts = parents[starts]
        pieces = matcher.piece_of_state[states]
        is_piece = pieces >= 0
        is_active = (states > 0) & (starts > 0)
        arcs.append((ends[is_piece], starts[is_piece], pieces[is_piece]))
        ends = ends[is_active]
        starts = starts[is_active]
        states = states[is_active]
    ends, starts, pieces = map(np.concatenate, zip(*arcs))
    order = ends.argsort(kind="stable")
    return ends[order], starts[order], pieces[order]
