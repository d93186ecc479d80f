"""Split large or compressed files into chunks that can be parsed independently.

Compressed files and files with quoted line breaks are not splittable by byte offset. A single task
therefore streams each such file, buffering one chunk at a time, and downstream tasks parse them.
"""

from __future__ import annotations

import bz2
import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.storage.location import get_executor_filesystem

# A quote still open after this many bytes is treated as unmatched and no longer spans line breaks.
MAX_QUOTED_BYTES = 16 << 20

_CHUNK_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, file_bytes binary, "
    "records_before bigint"
)
_QUOTED = rb'"(?:[^"]++|"")*+"'
_CLOSED_CELL = rb'(?:%b|(?!"))[^,\n]*+' % _QUOTED
_ANY_CELL = rb"(?:%b)?+[^,\n]*+" % _QUOTED
_CLOSED_RECORD, _ANY_RECORD = (
    re.compile(rb'[^"\n]*+\n|%b(?:,%b)*+\n' % (cell, cell))
    for cell in (_CLOSED_CELL, _ANY_CELL)
)


class RecordBoundaries(NamedTuple):
    """Rules for finding the record boundaries at which a file format can be split.

    `measure(data, size, final)` returns the byte length and count of the complete records starting
    in the first `size` bytes. `final` means more data would not help complete the first record.
    With `has_header`, the first line is prepended to each chunk so it parses as a standalone file.
    """

    measure: Callable[[bytes, int, bool], tuple[int, int]]
    has_header: bool


def _measure_complete_lines(data: bytes, size: int, final: bool) -> tuple[int, int]:
    # A trailing CR may be the first half of a CRLF.
    end = max(data.rfind(b"\n"), data.rfind(b"\r", 0, -1)) + 1
    return end, len(data[:end].splitlines())


def _measure_complete_csv_records(
    data: bytes, size: int, final: bool
) -> tuple[int, int]:
    end = 0
    record_count = 0
    pattern = _ANY_RECORD if final else _CLOSED_RECORD
    while end < size and (record := pattern.match(data, end)):
        end = record.end()
        record_count = record_count + (record[0] not in (b"\n", b"\r\n"))
        pattern = _CLOSED_RECORD
    return end, record_count


LINE_BOUNDARIES = RecordBoundaries(_measure_complete_lines, has_header=False)
CSV_BOUNDARIES = RecordBoundaries(_measure_complete_csv_records, has_header=True)


class _MultiStreamBzip2Reader(io.RawIOBase):
    """Reads all concatenated bzip2 streams. `bz2.open` would ignore a corrupt later stream."""

    def __init__(self, stored: BinaryIO) -> None:
        self._stored = stored
        self._stream = bz2.BZ2Decompressor()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed:
            if self._stream.eof:
                compressed = self._stream.unused_data or self._stored.read(
                    io.DEFAULT_BUFFER_SIZE
                )
                if not compressed:
                    return 0
                self._stream = bz2.BZ2Decompressor()
            elif not self._stream.needs_input:
                compressed = b""
            elif not (compressed := self._stored.read(io.DEFAULT_BUFFER_SIZE)):
                raise EOFError("a bzip2 stream is cut short")
            try:
                decompressed = self._stream.decompress(compressed, len(buffer))
            except OSError as error:
                raise EOFError("a bzip2 stream is damaged") from error
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


CODECS = {
    ".gz": gzip.open,
    ".bz2": lambda stored: io.BufferedReader(_MultiStreamBzip2Reader(stored)),
}


def split_files(
    files_df: DataFrame,
    boundaries: RecordBoundaries,
    piece_bytes: int,
    decompress: bool,
) -> DataFrame:
    """Split files into rows of about `piece_bytes`, each with its `records_before` offset.

    A file with null `file_bytes` is read from `file_name`. One that cannot be fully decompressed
    yields a single row with null bytes; Spark's codecs would fail the job or return partial data.
    """
    return files_df.select(
        "file_id", "file_name", "arrived_at", "file_bytes"
    ).mapInArrow(
        partial(_split_file_batches, boundaries, piece_bytes, decompress), _CHUNK_SCHEMA
    )


def get_record_offset(df: DataFrame) -> Column:
    """Return the number of records preceding each chunk in its file, or 0 for unsplit files."""
    return (
        F.col("records_before") if "records_before" in df.columns else F.lit(0)
    ).cast("long")


def split_stream(
    stream: BinaryIO, boundaries: RecordBoundaries, piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (record offset, chunk) pairs. Only the first chunk has offset 0."""
    header = stream.readline() if boundaries.has_header else b""
    record_offset = 0
    buffer = b""
    target_bytes = piece_bytes
    while True:
        buffer += stream.read(max(target_bytes + 1 - len(buffer), 0))
        at_eof = len(buffer) <= target_bytes
        final = at_eof or len(buffer) > MAX_QUOTED_BYTES
        fits_chunk = len(buffer) <= piece_bytes
        end, record_count = (
            (0, 0) if fits_chunk else boundaries.measure(buffer, piece_bytes, final)
        )
        if at_eof and not end:
            yield record_offset, header + buffer
            return
        if record_count:
            yield record_offset, header + buffer[:end]
        record_offset = record_offset + record_count
        buffer = buffer[end:]
        # Double the buffer so that finding the end of a long record takes linear time.
        target_bytes = piece_bytes if end else 2 * len(buffer)


def _split_file_batches(
    boundaries: RecordBoundaries,
    piece_bytes: int,
    decompress: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = batch.schema.append(pa.field("records_before", pa.int64()))
        for row_index in range(batch.num_rows):
            [file_row] = batch.slice(row_index, 1).to_pylist()
            for record_offset, chunk in _split_file(
                file_row, boundaries, piece_bytes, decompress
            ):
                chunk_row = file_row | {
                    "file_bytes": chunk,
                    "records_before": record_offset,
                }
                yield pa.RecordBatch.from_pylist([chunk_row], schema)


def _split_file(
    file_row: dict, boundaries: RecordBoundaries, piece_bytes: int, decompress: bool
) -> Iterator[tuple[int, bytes | None]]:
    name = file_row["file_name"].lower()
    codec = next(
        (CODECS[ext] for ext in CODECS if decompress and name.endswith(ext)), None
    )
    if codec and not _is_valid_archive(file_row, codec, piece_bytes):
        yield 0, None
        return
    with _open_file(file_row) as raw_stream:
        yield from split_stream(
            codec(raw_stream) if codec else raw_stream, boundaries, piece_bytes
        )


def _open_file(file_row: dict) -> BinaryIO:
    if file_row["file_bytes"] is not None:
        return io.BytesIO(file_row["file_bytes"])
    filesystem, path = get_executor_filesystem(file_row["file_name"])
    return io.BufferedReader(filesystem.open_input_file(path))


def _is_valid_archive(
    file_row: dict, codec: Callable[[BinaryIO], BinaryIO], read_size: int
) -> bool:
    with _open_file(file_row) as raw_stream, codec(raw_stream) as stream:
        try:
            while stream.read(read_size):
                pass
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return False
        return raw_stream.tell() > 0
