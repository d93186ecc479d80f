"""Measure a broker record's lateness against preceding records instead of wall-clock time."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.operators.lookup import join_lookup
from adweir.sources.topics import OFFSET_BITS
from adweir.storage.location import Location
from adweir.storage.tables import LoadId, UpsertTable

# Split partitions into ranges of 2^16 offsets to spread a hot partition across many tasks.
_OFFSET_RANGE_BITS = 16
_MIN_MESSAGES_PER_TASK = 2_000


class PartitionClock:
    """Uses the running maximum event time in a record's partition as its delivery time.

    This depends only on the log, so a backlog produces the same counts regardless of consumption
    time, batch boundaries or partition interleaving. The state is one timestamp per partition.
    """

    def __init__(self, state_dir: Location) -> None:
        schema = "partition bigint, newest timestamp_ntz"
        self._state = UpsertTable.open_or_create(state_dir.spark, state_dir, schema)

    def has_passed(self, load_id: LoadId) -> bool:
        return self._state.has_load(load_id)

    def stamp(self, messages_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Set `delivered_at` on a batch, given its cached `summarize_offset_ranges` output.

        Offset ranges are assigned to tasks by their starting position in the cumulative row count.
        Each task therefore gets fewer messages than two full ranges, whatever the size or skew.
        """
        partition_sizes = dict(
            ranges_df.groupBy("partition").agg(F.sum("size")).collect()
        )
        if not partition_sizes:
            return messages_df
        *partition_starts, total = accumulate(partition_sizes.values(), initial=0)
        parallelism = messages_df.sparkSession.sparkContext.defaultParallelism
        rows_per_task = min(
            max(total // parallelism, _MIN_MESSAGES_PER_TASK), 1 << _OFFSET_RANGE_BITS
        )

        partition_window = Window.partitionBy("partition").orderBy("_run")
        preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
        start_by_partition = F.map_from_arrays(
            F.lit(list(partition_sizes)).cast("array<bigint>"), F.lit(partition_starts)
        )
        range_start = start_by_partition[F.col("partition")] + F.zeroifnull(
            F.sum("size").over(preceding_window)
        )
        range_lookup_df = ranges_df.unionByName(
            self._state.read(), allowMissingColumns=True
        ).select(
            "_run",
            F.max("newest").over(preceding_window).alias("_before"),
            F.floor(range_start / rows_per_task).cast("int").alias("_task"),
        )
        assigned_df = join_lookup(
            _with_offset_range(messages_df), range_lookup_df, ["_run"]
        )
        running_window = Window.partitionBy("_task", "_run").orderBy("message_id")
        return (
            assigned_df.repartitionById(math.ceil(total / rows_per_task), "_task")
            .withColumn(
                "delivered_at",
                F.greatest(F.max("publish_time").over(running_window), "_before"),
            )
            .drop("_run", "_before", "_task")
        )

    def advance(self, ranges_df: DataFrame, load_id: LoadId) -> None:
        """Save each partition's maximum event time. Call this after the batch has been written."""
        event_times_df = ranges_df.select("partition", "newest")
        by_partition = event_times_df.unionByName(self._state.read()).groupBy(
            "partition"
        )
        self._state.replace(by_partition.agg(F.max("newest").alias("newest")), load_id)


def summarize_offset_ranges(messages_df: DataFrame) -> DataFrame:
    """Return the message count (`size`) and latest publish time (`newest`) per offset range."""
    partition = F.shiftright("message_id", OFFSET_BITS).alias("partition")
    by_range = _with_offset_range(messages_df).groupBy(partition, "_run")
    return by_range.agg(
        F.count("*").alias("size"), F.max("publish_time").alias("newest")
    )


def _with_offset_range(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn(
        "_run", F.shiftright("message_id", _OFFSET_RANGE_BITS)
    )
