import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adweir.errors import ConfigError
from adweir.llm import byte_bpe, queries
from adweir.llm.token_ids import ID_TYPE, SPLIT_PATTERN, encode_by_chunks
from adweir.llm.vocabulary import read_ranks, resolve_tokenizer_path
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, library_ids):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 9_000).replace(" ", ""))]
    encoded_df = make_documents_df(spark, rows).withColumn(
        "ids", byte_bpe.encode("text", ranks)
    )
    result = encoded_df.select("doc_id", "ids", byte_bpe.decode("ids", ranks))
    assert collect_multiset(result) == Counter(
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\xa0\u2003\u3000a1'sé.の—", max_size=12), max_size=4
    )
)
def test_chunking_preserves_token_ids(library_ids, texts):
    def encode(chunks):
        return pa.array(map(library_ids, chunks.to_pylist()), pa.large_binary())

    encoded = encode_by_chunks(encode, pa.array(["skipped ", *texts])[1:])
    assert encoded.to_pylist() == [library_ids(text) for text in texts]


def test_pre_tokens_of_varying_length_match_tiktoken(ranks, library_ids):
    letters = generate_text(2, 400).replace(" ", "")
    texts = [
        letters[start : start + length]
        for length in range(1, 140)
        for start in range(0, 400, 13)
    ]
    texts += [char * length for char in "a=\n語" for length in range(1, 140)]
    assert byte_bpe.Encoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_leftmost_pair_merges_first_on_rank_tie():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert byte_bpe.merge_bytes(b"aaab", ranks) == [2, -1, 3, -1]
    assert byte_bpe.merge_bytes(b"aaaaa", ranks) == [2, -1, 2, -1, 0]


def test_accepts_empty_input_and_rejects_incomplete_ranks(spark, ranks):
    assert (
        make_documents_df(spark, []).select(byte_bpe.encode("text", ranks)).collect()
        == []
    )
    with pytest.raises(ConfigError):
        byte_bpe.encode("text", {b"a": 0})


def test_query_matches_tiktoken(spark, corpus_dir, corpus, library_ids):
    def make_expected_row(doc_id, text):
        ids = library_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    expected = Counter(
        make_expected_row(doc_id, row["text"]) for doc_id, row in corpus.items()
    )
    assert collect_multiset(queries.byte_pair_round_trip(spark, corpus_dir)) == expected
