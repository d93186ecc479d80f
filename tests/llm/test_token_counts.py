from collections import Counter

import pytest
from tokenizers.models import Unigram

from adweir.llm import queries
from adweir.llm.token_counts import count_tokens
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    split_words,
)


@pytest.fixture(scope="module")
def counts_of(pieces):
    """Return a reference word and token counter using Hugging Face's Unigram model, with one character per byte."""
    model = Unigram(
        [(piece.decode("latin-1"), float(score)) for piece, score in zip(*pieces)], 0
    )

    def count_words_and_tokens(text):
        words = [f" {word}".encode().decode("latin-1") for word in split_words(text)]
        return len(words), sum(len(model.tokenize(word)) for word in words)

    return count_words_and_tokens


def test_edge_case_rows_match_reference_tokenizer(spark, pieces, counts_of):
    result = count_tokens(make_documents_df(spark, make_edge_case_rows()), pieces)
    expected = Counter(
        (doc_id, *counts_of(text)) for doc_id, text in make_edge_case_rows()
    )
    assert collect_multiset(result, "doc_id", "n_words", "n_tokens") == expected


def test_handles_empty_input_and_null_text(spark, pieces):
    assert count_tokens(make_documents_df(spark, []), pieces).collect() == []
    assert collect_multiset(
        count_tokens(make_documents_df(spark, [(1, None)]), pieces)
    ) == {(1, 0, 0, 0.0): 1}


def test_query_matches_reference_tokenizer_without_shuffle(
    spark, corpus_dir, corpus, counts_of
):
    result = queries.unigram_token_counts(spark, corpus_dir)
    expected = Counter(
        (doc_id, *counts_of(row["text"])) for doc_id, row in corpus.items()
    )
    assert collect_multiset(result, "doc_id", "n_words", "n_tokens") == expected
    assert "Exchange" not in get_physical_plan(result)
