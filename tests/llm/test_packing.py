import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from adweir.errors import ConfigError
from adweir.llm import queries
from adweir.llm.packing import (
    Piece,
    assemble_sequences,
    fill_bins,
    compute_split_lengths,
    pack_documents,
)
from adweir.llm.token_ids import ID_TYPE
from adweir.llm.vocabulary import read_ranks, resolve_tokenizer_path
from tests.llm.support import make_documents_df, make_edge_case_rows, get_physical_plan


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_contiguous_pieces(pieces, group_col, position_col):
    """Group pieces in position order and assert that each group is contiguous from position 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        groups[piece[group_col]].append(piece)
    for group_pieces in groups.values():
        expected_starts = accumulate(
            (piece.length for piece in group_pieces[:-1]), initial=0
        )
        assert [piece[position_col] for piece in group_pieces] == list(expected_starts)
    return groups


def test_each_token_in_edge_case_rows_is_packed_exactly_once(spark, ranks, ids_of):
    rows = [*make_edge_case_rows(), (1, "a \x00 \x01 \x00"), (2, "ab" * 50_001)]
    result = pack_documents(
        make_documents_df(spark, rows), ranks, separator_id=1, capacity=100
    )
    pieces = result.collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, ID_TYPE).tolist(), piece.start
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )

    expected = {
        sequence_id: b"".join(piece.token_ids for piece in sequence_pieces).ljust(
            400, b"\0"
        )
        for sequence_id, sequence_pieces in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).items()
    }
    sequences_df = assemble_sequences(result, pad_id=0, capacity=100)
    assert dict(sequences_df["sequence_id", "token_ids"].collect()) == expected
    assert set(map(len, expected.values())) == {400}


def test_bin_of_size_class_k_holds_k_pieces():
    lengths = [60, 50, 30, 40, 26, 9, 33, 20, 20, 20, 20, 20, 45]
    bins = fill_bins(
        (Piece(0, 0, length, length, b"") for length in lengths), 100, classes=4
    )
    lengths_per_bin = [[piece.length for piece in pieces] for pieces in bins]
    assert lengths_per_bin == [
        [60],
        [50, 40],
        [30, 26, 33],
        [9, 20, 20, 20, 20],
        [45, 20],
    ]


def test_split_lengths_limit_padding_and_avoid_unnecessary_splits():
    split_lengths = compute_split_lengths(2048, 50)
    assert all(
        0 < split_length <= length and 2048 % split_length <= 40
        for length, split_length in enumerate(split_lengths)
        if length
    )
    assert [split_lengths[length] for length in (2048, 2010, 1010, 680, 7)] == [
        2048,
        2010,
        1010,
        680,
        7,
    ]


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark, ranks):
    assert (
        pack_documents(make_documents_df(spark, []), ranks, separator_id=1).collect()
        == []
    )
    with pytest.raises(ConfigError):
        read_ranks(resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_packs_all_tokens_efficiently_without_shuffle(
    spark, corpus_dir, corpus, ids_of
):
    result = queries.harmonic_packing(spark, corpus_dir)
    pieces = result.collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, row in corpus.items():
        ids = np.array(ids_of(row["text"]), ID_TYPE)
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            expected_ids = ids[piece.start : piece.start + piece.length]
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(expected_ids),
                len(ids),
            )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    lengths = [
        sum(piece.length for piece in sequence_pieces) for sequence_pieces in sequences
    ]
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)
    assert "Exchange" not in get_physical_plan(result)
