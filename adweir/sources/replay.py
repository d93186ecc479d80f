"""Replay a stored log as a time-ordered stream for order-sensitive jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.functions.times import to_epoch_micros, get_load_timestamp
from adweir.session import limit_sketch_partitions, get_task_slots
from adweir.sources.base import (
    BATCH_BYTES_PER_TASK,
    ParquetSource,
    repartition_if_small,
)
from adweir.storage.location import Location


class ReplaySource:
    """A source that exposes `log` incrementally, releasing one time slice at a time.

    File streams do not preserve row order, so the log is first staged as slices of roughly equal
    size, each with as many files as its size requires. Equal timestamps always share a slice.
    """

    def __init__(
        self,
        log: ParquetSource,
        time_column: str,
        scratch_dir: Location,
        min_slices: int = 2,
        *,
        split_at: datetime | None = None,
    ) -> None:
        """Stage the slices. With `split_at` (UTC) there are two: before it, and at or after it."""
        spark = scratch_dir.spark
        df = replace(log, spread=False).read(spark)
        log_bytes = Location(spark, log.path).size()
        if split_at:
            self._slices = 2
            slice_index = (F.col(time_column) >= get_load_timestamp(split_at)).cast(
                "int"
            )
        else:
            num_slices = max(
                min_slices,
                math.ceil(log_bytes / (get_task_slots(spark) * BATCH_BYTES_PER_TASK)),
            )
            time_micros = to_epoch_micros(F.col(time_column))
            probabilities = [i / num_slices for i in range(1, num_slices + 1)]
            quantiles = (
                limit_sketch_partitions(df)
                .agg(F.percentile_approx(time_micros, probabilities, 20 * num_slices))
                .first()[0]
            )
            bounds = sorted(set((quantiles or [])[:-1]))
            self._slices = len(bounds) + 1
            slice_index = _get_slice_index(time_micros, bounds)

        self._schema, self._slice_bytes = df.schema, log_bytes // self._slices
        self._waiting = scratch_dir / "waiting"
        self._released = (scratch_dir / "released").make_folder()
        # Without the hint, every task would write a small file into every slice.
        sliced_df = df.withColumn("slice", slice_index).hint("rebalance", "slice")
        sliced_df.write.parquet(self._waiting.path, partitionBy="slice")

    def __iter__(self) -> Iterator[int]:
        """Release the slices in order, yielding each index once that slice is readable."""
        for slice_index in range(self._slices):
            staged_dir = self._waiting / f"slice={slice_index}"
            if staged_dir.exists() and not staged_dir.move_to(
                self._released / slice_index
            ):
                raise OSError(f"cannot release {staged_dir}")
            yield slice_index

    def read(self, spark: SparkSession) -> DataFrame:
        return ParquetSource(self._released.path, self._schema).read(spark)

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Read whole slices per micro-batch, ignoring `batch_size`, as part files are unordered."""
        reader = spark.readStream.schema(self._schema)
        slices_df = reader.parquet(self._released.path, recursiveFileLookup=True)
        return repartition_if_small(slices_df, self._slice_bytes)


def _get_slice_index(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending `bounds` less than `value`."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    return F.when(
        value <= bounds[mid], _get_slice_index(value, bounds[:mid], offset)
    ).otherwise(_get_slice_index(value, bounds[mid + 1 :], offset + mid + 1))
