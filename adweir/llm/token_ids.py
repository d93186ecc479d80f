"""Token ids packed as little-endian uint32, the format expected by training data loaders.

Also provides the encoding logic shared by the byte-level tokenizers. Most words in a batch are
duplicates, so texts are split into chunks, each distinct chunk is encoded once, and its ids are
reused for every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.llm.texts import to_binary_array, to_bytes_and_offsets

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Pre-tokenization pattern that the byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_WHITESPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_SPACE = np.isin(np.arange(256), list(_ASCII_WHITESPACE))
_IS_NON_SPACE_START = ~np.isin(
    np.arange(256), list(_ASCII_WHITESPACE + _UNICODE_SPACE_LEAD_BYTES)
)


def count_token_ids(token_ids: Column | str) -> Column:
    return (F.octet_length(token_ids) / ID_BYTES).cast("bigint")


def encode_by_chunks(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Return the packed token ids of each text, calling `encode` on the distinct chunks only.

    A chunk starts at the last whitespace character before a word. This is safe because
    `SPLIT_PATTERN` always splits there, and splits each side independently of the other.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= max(_ASCII_WHITESPACE))
    is_boundary[candidates] = (
        _IS_SPACE[data[candidates]] & _IS_NON_SPACE_START[data[1:][candidates]]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    encoded = encode(chunks.dictionary.cast(pa.large_string()))
    ids, id_offsets = to_bytes_and_offsets(encoded.take(chunks.indices))
    return to_binary_array(ids, id_offsets[chunk_offsets.searchsorted(offsets)]).cast(
        pa.binary()
    )
