"""Token counting for unigram tokenizers, without materializing the tokens.

The distinct pre-tokens of a batch are stored in a trie, so the best score of a shared prefix is
computed only once. The terminal node of each pre-token holds its token count.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adweir.llm.lattice import Lattice, PieceMatcher
from adweir.llm.texts import TokenizedTexts, apply_in_slices, sanitize_text
from adweir.llm.vocabulary import PieceVocabulary

_COUNTS_SCHEMA = "struct<n_words: bigint, n_tokens: bigint, log_prob: double>"


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and the best segmentation's `n_tokens` and `log_prob`.

    Text is pre-tokenized on ASCII whitespace, and each word is prefixed with one space. The most
    likely segmentation is used, with ties broken by fewest tokens. Null or empty text yields zeros.
    Rows are processed independently with no shuffle, so null and duplicate ids pass through.
    """
    count_fn = partial(_count, PieceMatcher(vocabulary.spellings), vocabulary.log_probs)
    counts = apply_in_slices(count_fn, sanitize_text(), _COUNTS_SCHEMA)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def _count(matcher: PieceMatcher, log_probs: np.ndarray, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    scores, token_counts = Lattice(words.distinct, matcher).best_paths(log_probs)
    columns = [np.diff(words.offsets), words.totals(token_counts), words.totals(scores)]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "log_prob"])
