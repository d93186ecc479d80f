"""Helpers for passing text to Python workers in size-bounded Arrow batches and unpacking them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

# Processing a slice of text can use up to 30x its size in memory.
SLICE_BYTES = 8 << 20


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts, each at most `target_bytes` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    split_offsets = np.linspace(0, total_bytes, total_bytes // target_bytes + 2)[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(end_offsets, split_offsets) + 1, len(texts)]
    ).tolist()
    yield from (slice(start, end) for start, end in pairwise(boundaries))
    # Workers are reused across tasks and would otherwise retain their peak memory while idle.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply `function` to size-bounded slices of a non-null string or binary column."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch[row_slice]) for row_slice in iter_text_slices(batch)]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it in each filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def flat_map_texts(
    df: DataFrame,
    keys: Sequence[str],
    expand: Callable[..., Sequence[np.ndarray] | None],
    columns: str,
) -> DataFrame:
    """Expand each row into zero or more rows containing its `keys` and the new `columns`.

    `expand` receives the non-key columns as keyword arguments, with `text` as bytes. It returns one
    array per new column, or None to emit no rows.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(columns)])
    map_fn = partial(_flat_map_batches, list(keys), expand, to_arrow_schema(schema))
    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        map_fn, schema
    )


def _flat_map_batches(
    keys: list[str],
    expand: Callable,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES // 4):
        results = (expand(**row) for row in batch.drop_columns(keys).to_pylist())
        results_by_row = {
            index: result for index, result in enumerate(results) if result
        }
        if results_by_row:
            row_indices = np.repeat(
                list(results_by_row),
                [len(result[0]) for result in results_by_row.values()],
            )
            new_columns = [
                np.concatenate(parts) for parts in zip(*results_by_row.values())
            ]
            yield pa.record_batch(
                batch.select(keys).take(row_indices).columns + new_columns,
                schema=schema,
            )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their start offsets plus a final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between each pair of consecutive offsets."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


class TokenizedTexts(NamedTuple):
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    `distinct` holds the unique words, `stream` holds each occurrence's index into `distinct`, and
    `offsets` marks the text boundaries in `stream`.
    """

    distinct: pa.Array
    stream: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Drop the empty strings produced by leading and trailing whitespace.
        empty_positions = np.flatnonzero(
            word_ids == encoded.dictionary.index(b"").as_py()
        )
        offsets = offsets - empty_positions.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(word_ids, empty_positions), offsets)

    def occurrences(self) -> np.ndarray:
        return np.bincount(self.stream, minlength=len(self.distinct))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.stream], self.offsets)
