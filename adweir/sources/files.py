"""Watched folders, read as rows of `file_id`, `file_name`, `arrived_at` and `file_bytes`."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.functions.times import to_epoch_micros, from_epoch_micros
from adweir.sources.base import get_file_batch_options
from adweir.sources.pieces import (
    CODECS,
    CSV_BOUNDARIES,
    LINE_BOUNDARIES,
    RecordBoundaries,
    split_files,
)
from adweir.storage.location import Location

DEFAULT_CHARSET = "ISO-8859-1"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_FILES_ARROW_SCHEMA = pa.schema({"path": pa.string(), "millis": pa.int64()})
_FILE_METADATA_PATTERN = r"/id(-?[0-9]+)\.at(-?[0-9]+)\.[^/]*\z"
# The 255-byte file name limit minus the longest metadata prefix.
_MAX_NAME_LENGTH = 210
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class WatchedFolder:
    """Reads each file matching `pattern` as a single row. A stream reads each new file once.

    A file's id is its path hash and its arrival time is its modification time, unless its name has
    an `encode_file_name` prefix. Spark skips empty files and names that begin with `.` or `_`.
    """

    pattern: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark.read.format("binaryFile").load(self.pattern))

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        # By default, a new file with a week-old modification time would never be read.
        reader = reader.option("maxFileAge", "100000d")
        return self._rows(
            reader.load(self.pattern, **get_file_batch_options(spark, batch_size))
        )

    def _rows(self, listing_df: DataFrame) -> DataFrame:
        return _to_file_rows(listing_df, F.col("content"))


@dataclass(frozen=True, kw_only=True)
class _ChunkedFolder(WatchedFolder):
    """Splits files larger than `piece_bytes` into chunks, one per row; see `split_files`.

    Spark uses the session's settings and credentials but reads each file whole, up to 2 GB.
    With `stream_large`, the task that splits a large file opens it through PyArrow instead and
    buffers one chunk at a time. This is the default for `file:` URIs, which need no client.
    """

    piece_bytes: int = _CHUNK_BYTES
    stream_large: bool | None = None

    def _in_pieces(
        self, listing_df: DataFrame, boundaries: RecordBoundaries, decompress: bool
    ) -> DataFrame:
        """Split large files into chunks and repartition them. Small files are not shuffled."""
        stream_large = self.stream_large
        if stream_large is None:
            stream_large = Location(
                listing_df.sparkSession, self.pattern
            ).qualified.startswith("file:")
        is_small = F.col("length") <= self.piece_bytes
        content = F.col("content")
        small_df = _to_file_rows(listing_df.filter(is_small), content)
        large_df = _to_file_rows(
            listing_df.filter(~is_small), F.when(F.lit(not stream_large), content)
        )
        if decompress:
            small_df = split_files(small_df, boundaries, self.piece_bytes, decompress)
        else:
            small_df = small_df.withColumn("records_before", F.lit(0).cast("bigint"))
        chunks_df = split_files(large_df, boundaries, self.piece_bytes, decompress)
        return small_df.union(chunks_df.repartition("file_id", "records_before"))


@dataclass(frozen=True)
class CsvFolder(_ChunkedFolder):
    """Reads CSV files. With `decompress`, decompresses .gz and .bz2 files (case-insensitive)."""

    decompress: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).union(self.empty_files(spark))

    def empty_files(self, spark: SparkSession) -> DataFrame:
        """Return zero-byte files, which streams skip. Empty compressed files count as corrupt."""
        entries = list(Location(spark, self.pattern).empty_files())
        arrow_table = pa.table(
            list(zip(*entries)) or [[], []], schema=_EMPTY_FILES_ARROW_SCHEMA
        )
        listing_df = spark.createDataFrame(arrow_table)
        listing_df = listing_df.withColumn(
            "modificationTime", F.timestamp_millis("millis")
        )
        is_compressed = F.regexp_extract(F.lower("path"), r"\.\w+\z", 0).isin(*CODECS)
        files_df = _to_file_rows(
            listing_df, F.when(~(is_compressed & F.lit(self.decompress)), F.lit(b""))
        )
        return files_df.withColumn("records_before", F.lit(0).cast("bigint"))

    def _rows(self, listing_df: DataFrame) -> DataFrame:
        return self._in_pieces(listing_df, CSV_BOUNDARIES, self.decompress)


@dataclass(frozen=True)
class LineFolder(_ChunkedFolder):
    """Reads line-delimited files without decompressing them."""

    def _rows(self, listing_df: DataFrame) -> DataFrame:
        return self._in_pieces(listing_df, LINE_BOUNDARIES, decompress=False)


def encode_file_name() -> Column:
    """Build a sanitized, unique file name encoding id and arrival time so both survive a copy."""
    safe_name = F.regexp_replace(
        F.right("file_name", F.lit(_MAX_NAME_LENGTH)), "[^A-Za-z0-9. -]", "_"
    )
    return F.format_string(
        "id%d.at%d.%s", "file_id", to_epoch_micros(F.col("arrived_at")), safe_name
    )


def _to_file_rows(listing_df: DataFrame, content: Column) -> DataFrame:
    def extract_metadata(group_index: int) -> Column:
        return F.regexp_extract("path", _FILE_METADATA_PATTERN, group_index).try_cast(
            "bigint"
        )

    arrival_micros = F.coalesce(extract_metadata(2), F.unix_micros("modificationTime"))
    return listing_df.select(
        F.coalesce(extract_metadata(1), F.xxhash64("path")).alias("file_id"),
        F.col("path").alias("file_name"),
        from_epoch_micros(arrival_micros).alias("arrived_at"),
        content.alias("file_bytes"),
    )
