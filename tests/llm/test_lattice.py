import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adweir.llm.lattice import Lattice, PieceMatcher
from adweir.llm.vocabulary import PieceVocabulary
from tests.llm.support import enumerate_segmentations

# "aa" scores the same as two "a" pieces, and "é" has no dedicated piece in the vocabulary.
SCORES = {
    b" ": -3,
    b"a": -1,
    b"b": -2,
    b"aa": -2,
    b" a": -2.5,
    b"ab": -2.2,
    b"bab": -4,
    b" ba": -9,
}
PIECES = PieceVocabulary.of(SCORES)
MATCHER = PieceMatcher(PIECES.spellings)
LOG_PROB = dict(zip(*PIECES))


@pytest.mark.parametrize("tails_from", [0, 3, 64])
@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("aabé", max_size=8).map(str.encode), unique=True, max_size=12))
def test_best_paths_likelihoods_and_expected_counts_match_brute_force(
    tails_from, words
):
    lattice = Lattice(pa.array(words, pa.binary()), MATCHER, tails_from)
    scores, token_counts = lattice.best_paths(PIECES.log_probs)
    log_likelihoods = lattice.log_likelihoods(PIECES.log_probs)
    reference_counts = Counter()
    for i, word in enumerate(words):
        scored_paths = [
            (sum(map(LOG_PROB.get, path)), path)
            for path in enumerate_segmentations(b" " + word, LOG_PROB)
        ]
        best_score = max(score for score, _ in scored_paths)
        total_prob = sum(math.exp(score) for score, _ in scored_paths)
        assert (scores[i], log_likelihoods[i]) == pytest.approx(
            (best_score, math.log(total_prob))
        )
        assert token_counts[i] == min(
            len(path) for score, path in scored_paths if score > best_score - 1e-9
        )
        for score, path in scored_paths:
            for piece in path:
                reference_counts[piece] += i * math.exp(score) / total_prob
    counts = lattice.expected_counts(PIECES.log_probs, np.arange(len(words)))
    assert counts == pytest.approx(
        [reference_counts[piece] for piece in PIECES.spellings]
    )


def test_common_prefixes_share_nodes():
    lattice = Lattice(pa.array([b"abba", b"abb", b"abab", b"b"]), MATCHER)
    assert lattice.nodes == len(
        {"", " ", " a", " ab", " abb", " abba", " aba", " abab", " b"}
    )


def test_tail_processing_matches_level_by_level_processing():
    words = pa.array(
        [b"ab" * 900, b"ab" * 700 + b"b", b"a" * 999, *(b"b" * n for n in range(99))]
    )

    def run_all_passes(lattice):
        counts = lattice.expected_counts(PIECES.log_probs, np.ones(len(words)))
        log_likelihoods = lattice.log_likelihoods(PIECES.log_probs)
        return np.concatenate(
            [*lattice.best_paths(PIECES.log_probs), log_likelihoods, counts]
        )

    levels_only_lattice = Lattice(words, MATCHER, tails_from=2_000)
    assert run_all_passes(Lattice(words, MATCHER)) == pytest.approx(
        run_all_passes(levels_only_lattice)
    )


def test_memory_per_byte_is_bounded_for_long_word():
    words = pa.array([b"ab" * 25_000])
    tracemalloc.start()
    try:
        _, token_counts = Lattice(words, MATCHER).best_paths(PIECES.log_probs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # The best segmentation is " a", "bab", and then "ab" repeated.
    assert token_counts.tolist() == [25_000] and peak_bytes < 200 * 50_000
