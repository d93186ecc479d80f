"""Source protocols, and a Parquet source that can substitute for any other source."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adweir.session import get_task_slots
from adweir.storage.catalog import Sink
from adweir.storage.location import Location

BATCH_BYTES_PER_TASK = 64 << 20

_REPARTITION_THRESHOLD_BYTES_PER_CORE = 8 << 20
_MIN_BYTES_PER_TASK = 128 << 10


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available data as a batch."""


class StreamSource(Source, Protocol):
    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream the same rows, with at most `batch_size` files or offsets per micro-batch."""


def get_file_batch_options(
    spark: SparkSession, batch_size: int | None
) -> dict[str, int]:
    """Return file stream options that split a backlog into micro-batches small enough to cache."""
    if batch_size:
        return {"maxFilesPerTrigger": batch_size}
    return {"maxBytesPerTrigger": get_task_slots(spark) * BATCH_BYTES_PER_TASK}


@dataclass(frozen=True)
class ParquetSource:
    """Reads captured responses, deliveries, files or rows from a Parquet file or folder.

    `spread` repartitions a small input across the cores, since its few row groups would otherwise
    limit parsing to a few tasks. Large inputs are already split on read and are never shuffled.
    """

    path: str
    schema: StructType | str | None = None
    spread: bool = False

    @classmethod
    def of_appends(cls, table: Sink) -> ParquetSource:
        """Create a source over a table's appended rows. Rewrites do not appear as new rows."""
        return cls(table.appended_files, table.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return self._spread(reader.parquet(self.path, recursiveFileLookup=True))

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        schema = (
            self.schema
            or spark.read.parquet(self.path, recursiveFileLookup=True).schema
        )
        reader = spark.readStream.schema(schema).options(
            **get_file_batch_options(spark, batch_size)
        )
        # A file stream accepts a folder or a glob but not a single file, so use a glob.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return self._spread(
            reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        if not self.spread:
            return df
        return repartition_if_small(df, Location(df.sparkSession, self.path).size())


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition `df` across the cores if its files are too small to be split on read."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    is_small = size_bytes < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    return df.repartition(num_partitions) if is_small and num_partitions > 1 else df
