import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.llm import cross_entropy, queries
from adweir.llm.cross_entropy import score_documents
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_data_folder


def count_ngrams(text):
    tokens = ["\n", *split_words("".join(char.lower()[0] for char in text or "")), "\n"]
    return (
        Counter(pairwise(tokens))
        + Counter(tokens[1:])
        + Counter({None: len(tokens) - 1})
    )


def compute_expected_losses(rows, in_target, unigram_prior=0.5, bigram_prior=200.0):
    """Yield each row's ID, token count, leave-one-out target and background losses, and their difference."""
    target_counts = sum(
        (count_ngrams(text) for doc_id, text in rows if in_target(doc_id)), Counter()
    )
    background_counts = sum((count_ngrams(text) for _, text in rows), Counter())
    vocab_size = sum(isinstance(ngram, str) for ngram in background_counts)
    for doc_id, text in rows:
        doc_counts = count_ngrams(text)
        models = [
            target_counts - doc_counts if in_target(doc_id) else target_counts,
            background_counts - doc_counts,
        ]
        losses = []
        for counts in models:
            scale = models[0][None] / max(counts[None], 1)
            bits = 0
            for bigram in filter(lambda ngram: isinstance(ngram, tuple), doc_counts):
                unigram_prob = scale * counts[bigram[1]] + unigram_prior
                unigram_prob /= scale * counts[None] + unigram_prior * vocab_size
                smoothed_count = scale * counts[bigram] + bigram_prior * unigram_prob
                bits -= doc_counts[bigram] * math.log2(
                    smoothed_count / (scale * counts[bigram[0]] + bigram_prior)
                )
            losses.append(bits / doc_counts[None])
        yield doc_id, doc_counts[None], *losses, losses[0] - losses[1]


def sort_rows(rows):
    return sorted(rows, key=lambda row: (str(row[0]), row[1]))


def test_losses_match_brute_force(spark):
    rows = [
        (n, generate_text(n % 25, 5 + 9 * n)) for n in range(30)
    ] + make_edge_case_rows()
    result = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") % 3 == 0
    ).collect()
    expected = compute_expected_losses(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert sort_rows(map(tuple, result)) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_tiered_lookup_bounds_group_size_and_preserves_losses(spark, monkeypatch):
    original_lookup = cross_entropy._answered
    max_group_sizes = []

    def record_max_group_size(*args):
        responses_df = original_lookup(*args)
        max_group_sizes.append(
            responses_df.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return responses_df

    monkeypatch.setattr(cross_entropy, "_answered", record_max_group_size)
    rows = [
        (n, generate_text(n % 25, 5 + 9 * n)) for n in range(30)
    ] + make_edge_case_rows()
    docs_df = make_documents_df(spark, rows).repartition(7)
    result = score_documents(docs_df, F.col("doc_id") % 3 == 0, fan_in=2).collect()
    expected = compute_expected_losses(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert sort_rows(map(tuple, result)) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    # All seven blocks look up the end token, but its top-tier shard gets requests from at most two regions.
    top_tier_max, _, bottom_tier_max = max_group_sizes
    assert top_tier_max <= 2 and bottom_tier_max == 7
    with pytest.raises(ConfigError):
        score_documents(docs_df, F.lit(True), fan_in=1)


def test_scores_are_zero_without_target_documents(spark):
    result = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, "a"), (3, None)]), F.lit(False)
    )
    assert [row.score for row in result.collect()] == [0, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents_df(spark, []), F.lit(True)).collect() == []


def test_leave_one_out_scores_are_lower_for_high_quality_documents(spark):
    folder = get_data_folder("sf0.01")
    scores = dict(
        queries.cross_entropy_scores(spark, str(folder))["doc_id", "score"].collect()
    )
    labels = pq.read_table(folder / "labels.parquet").to_pylist()
    low_quality, high_quality = (
        [scores[r["doc_id"]] for r in labels if r["quality"] == q] for q in (0, 1)
    )
    assert len(scores) == pq.read_metadata(folder / "documents.parquet").num_rows
    assert (
        sum(a < b for a in high_quality for b in low_quality)
        / (len(high_quality) * len(low_quality))
        > 0.75
    )
