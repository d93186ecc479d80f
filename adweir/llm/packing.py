"""Pack tokenized documents into training sequences with the Harmonic bin-packing algorithm.

A piece longer than capacity/(k+1) and at most capacity/k belongs to size class k, and a bin of that
class holds exactly k pieces. The shortest pieces share a final class that is packed with Next Fit
(Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", JACM 1985). Each task keeps one open bin per
class and runs independently, so no shuffle is needed.

On its own, the algorithm can waste up to half of a bin. Documents are therefore split into the
fewest pieces whose lengths are each close to the upper bound of their class.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tiktoken import Encoding

from adweir.errors import ConfigError
from adweir.llm.byte_bpe import Encoder
from adweir.llm.texts import to_binary_array, select_id_and_text, slice_batches
from adweir.llm.token_ids import ID_BYTES, ID_TYPE, SPLIT_PATTERN, encode_by_chunks

SEQUENCE_LENGTH = 2048

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens")
_PACKED_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("token_ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
_SEQUENCES_PER_BATCH = 512
# No chunk can contain the marker, because chunking would split it at its second space.
_MARKER, _MARKER_ID = " \x00 \x01", 1 << 30
# tiktoken's regex matching overflows on very long runs; `Encoder` is slower but gives the same ids.
_MAX_LIBRARY_CHUNK_LENGTH = 100_000


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    separator_id: int,
    capacity: int = SEQUENCE_LENGTH,
    slack: float = 0.02,
) -> DataFrame:
    """Pack documents and return one row per piece, with its `sequence_id` and `offset`.

    Each document is encoded with the byte-level BPE `ranks` and followed by `separator_id`, giving
    `doc_tokens` tokens in total. A piece holds `length` tokens from position `start`, packed in
    `token_ids`. Padding is at most a fraction `slack` of each sequence, except for the last few
    sequences of each task.

    Null or empty text produces only the separator. Every row is packed, even if its id is null or
    duplicated. Special token strings in the text are encoded as ordinary text. Sequence ids are
    unique but not consecutive.
    """
    if capacity < 1 or not 0 < slack < 1:
        raise ConfigError("capacity must be positive, and slack between 0 and 1")
    classes = math.ceil(1 / slack)
    split_lengths = compute_split_lengths(capacity, classes)
    split_docs = partial(_split_documents, dict(ranks), separator_id, split_lengths)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign_sequence_ids(fill_bins(split_docs(batches), capacity, classes))

    # Sort so that a retried task produces the same sequences.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        pack_partition, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return packed `token_ids`, padded to `capacity`, and `piece_lengths` per `sequence_id`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    padding = F.repeat(
        F.lit(_pack_token_id(pad_id).hex()), (capacity - F.sum("length")).cast("int")
    )
    token_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return pieces.groupBy("sequence_id").agg(
        F.concat(token_ids, F.unhex(padding)).alias("token_ids"),
        sorted_pieces["length"].alias("piece_lengths"),
    )


def compute_split_lengths(capacity: int, classes: int) -> list[int]:
    """Return the length of the next piece for each remaining length up to `capacity`.

    Each piece may leave at most 1/`classes` of its slot in a bin unused. Among valid splits with
    the fewest pieces, choose the one that maximizes the length of the shortest piece.
    """
    lengths = np.arange(1, capacity + 1)
    valid_lengths = lengths[capacity % lengths * classes <= capacity]
    split_lengths = [0]
    piece_counts = np.zeros(capacity + 1, int)
    shortest = np.full(capacity + 1, capacity)
    for length in lengths:
        candidates = valid_lengths[: valid_lengths.searchsorted(length, "right")][::-1]
        candidate_counts = piece_counts[length - candidates] + 1
        candidate_shortest = np.minimum(candidates, shortest[length - candidates])
        best = np.argmin(candidate_counts * capacity - candidate_shortest)
        piece_counts[length], shortest[length] = (
            candidate_counts[best],
            candidate_shortest[best],
        )
        split_lengths.append(int(candidates[best]))
    return split_lengths


def fill_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Yield each bin once it is full, then repack the open bins with First Fit Decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    remaining = capacity
    for piece in pieces:
        size_class = min(capacity // piece.length, classes)
        if size_class == classes:
            if piece.length > remaining:
                yield open_bins.pop(classes)
                remaining = capacity
            remaining -= piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < classes:
            yield open_bins.pop(size_class)
    yield from _first_fit_decreasing(chain.from_iterable(open_bins.values()), capacity)


def _first_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> list[list[Piece]]:
    bins: list[list[Piece]] = []
    remaining: list[int] = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_idx = next(
            (i for i, space in enumerate(remaining) if space >= piece.length), len(bins)
        )
        if bin_idx == len(bins):
            bins.append([])
            remaining.append(capacity)
        bins[bin_idx].append(piece)
        remaining[bin_idx] -= piece.length
    return bins


def _assign_sequence_ids(bins: Iterable[list[Piece]]) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    for sequences in batched(enumerate(bins, first_id), _SEQUENCES_PER_BATCH):
        rows = []
        for sequence_id, pieces in sequences:
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_PACKED_PIECE_SCHEMA)


def _split_documents(
    ranks: dict[bytes, int],
    separator_id: int,
    cuts: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Piece]:
    markers = {_MARKER: _MARKER_ID}
    encoding = Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=markers
    )
    encode = partial(_encode_chunks, encoding, ranks)
    capacity = len(cuts) - 1
    for batch in slice_batches(batches):
        encoded = encode_by_chunks(encode, batch["text"])
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids = text_ids.as_py() + _pack_token_id(separator_id)
            start, doc_tokens = 0, len(ids) // ID_BYTES
            while start < doc_tokens:
                end = start + cuts[min(doc_tokens - start, capacity)]
                piece_token_ids = ids[start * ID_BYTES : end * ID_BYTES]
                yield Piece(doc_id, start, end - start, doc_tokens, piece_token_ids)
                start = end


def _encode_chunks(
    library: Encoding, ranks: Mapping[bytes, int], chunks: pa.Array
) -> pa.Array:
    """Encode all chunks in a single tiktoken call, using a marker after each as a delimiter."""
    if (pc.max(pc.binary_length(chunks)).as_py() or 0) > _MAX_LIBRARY_CHUNK_LENGTH:
        return Encoder(ranks)(chunks)
    delimited_text = _MARKER.join([*chunks.to_numpy(zero_copy_only=False), ""])
    ids = library.encode_to_numpy(delimited_text, allowed_special="all")
    marker_positions = np.flatnonzero(ids == _MARKER_ID)
    offsets = np.append(0, marker_positions - np.arange(len(marker_positions)))
    return to_binary_array(
        np.delete(ids, marker_positions).astype(ID_TYPE), offsets * ID_BYTES
    )


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")
