"""Watermarked window counts, with allowed lateness and a side output table for dropped rows.

Spark's `withWatermark` advances once per micro-batch, so the rows it drops depend on batch size,
and it does not expose them. This watermark advances once per period of delivery time instead, so a
replay produces the same counts as the live run.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.times import (
    to_epoch_micros,
    floor_time,
    from_epoch_micros,
    interval_seconds,
    get_window_index,
)
from adweir.operators.counts import WINDOW_SECONDS
from adweir.operators.json_records import get_tagged_deliveries
from adweir.operators.lookup import join_lookup
from adweir.session import cached
from adweir.storage.location import AnyPath
from adweir.storage.tables import AppendTable, LoadId
from adweir.streaming.base import StreamJob

TIMED_COUNT_SCHEMA = (
    "SiteTag string, window_start timestamp_ntz, window_end timestamp_ntz, pane_timing string, "
    "TagCount bigint"
)
DROPPED_SCHEMA = (
    "message_id bigint, delivered_at timestamp_ntz, SiteTag string, window_start timestamp_ntz, "
    "watermark_time timestamp_ntz"
)

_PANE_KEY = ("SiteTag", "window_start", "window_end", "pane_timing")
_WATERMARK_ARROW_SCHEMA = pa.schema({"period": pa.int64(), "micros": pa.int64()})


class WatermarkProgress(NamedTuple):
    """The current period, with its watermark and the maximum publish time in epoch microseconds."""

    period: int | None = None
    watermark: int | None = None
    newest: int | None = None

    def after(self, period: int, max_micros: int) -> WatermarkProgress:
        """Return the state after a period's deliveries. Past periods count as the current one."""
        if self.period is None:
            return WatermarkProgress(period, None, max_micros)
        watermark = self.newest if period > self.period else self.watermark
        return WatermarkProgress(
            max(self.period, period), watermark, max(self.newest, max_micros)
        )


class WatermarkCounts(StreamJob):
    """Appends one ON_TIME total per tag and window when the watermark passes the window's end.

    A period is an epoch-aligned interval of `delivered_at`, and its watermark is the latest publish
    time of tagged messages in earlier periods. For `lateness_seconds` past a window's end, its
    deliveries are appended as LATE deltas. After that they are not counted, and are written to
    `dropped` if provided. State is kept only for windows that the watermark has not passed.
    """

    def __init__(
        self,
        counts: AppendTable,
        checkpoint: AnyPath,
        *,
        dropped: AppendTable | None = None,
        lateness_seconds: int = 0,
        window_seconds: int = WINDOW_SECONDS,
        period_seconds: int = 600,
    ) -> None:
        super().__init__(counts.spark, checkpoint)
        self.counts = counts
        self.dropped = dropped
        self.lateness_seconds = lateness_seconds
        self.window_seconds = window_seconds
        self.period_seconds = period_seconds
        self.open_windows = self._state_table(TIMED_COUNT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_start = floor_time(F.col("publish_time"), self.window_seconds)
        return get_tagged_deliveries(stream_df).withColumns(
            {
                "period": get_window_index(F.col("delivered_at"), self.period_seconds),
                "window_start": window_start,
                "window_end": window_start + interval_seconds(self.window_seconds),
            }
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        if self.open_windows.has_load(load_id):
            return
        with cached(batch_df):
            watermarks_df, progress = self._period_watermarks(batch_df)
            watermarked_df = join_lookup(batch_df, watermarks_df, ["period"])
            classified_df = watermarked_df.withColumn("pane_timing", self._timing())
            if self.dropped:
                self.dropped.append(
                    classified_df.filter(F.col("pane_timing").isNull()), load_id
                )
            accepted_df = classified_df.filter(F.col("pane_timing").isNotNull())
            panes_df = (
                self.open_windows.read()
                .unionByName(accepted_df.select(*_PANE_KEY, F.lit(1).alias("TagCount")))
                .groupBy(*_PANE_KEY)
                .agg(F.sum("TagCount").alias("TagCount"))
            )
            with cached(panes_df):
                self._close_windows(panes_df, progress, load_id)

    def drain(self) -> None:
        """End the current period, closing every window up to the latest publish time seen."""
        progress = WatermarkProgress(**self.open_windows.marks)
        self._close_windows(
            self.open_windows.read(),
            progress._replace(watermark=progress.newest),
            self.open_windows.next_load("drain"),
        )

    def totals(self) -> DataFrame:
        """Return the current counts per tag and window, including open windows."""

        def sum_for_timing(timing: str) -> Column:
            return F.sum(
                F.when(F.col("pane_timing") == timing, F.col("TagCount")).otherwise(0)
            )

        panes_df = self.counts.read().unionByName(self.open_windows.read())
        return panes_df.groupBy("SiteTag", "window_start").agg(
            sum_for_timing("ON_TIME").alias("on_time_count"),
            sum_for_timing("LATE").alias("late_count"),
            F.sum("TagCount").alias("TagCount"),
        )

    def _period_watermarks(
        self, batch_df: DataFrame
    ) -> tuple[DataFrame, WatermarkProgress]:
        """Return one watermark row per period, regardless of data volume, and the new progress."""
        max_times_df = batch_df.groupBy("period").agg(
            to_epoch_micros(F.max("publish_time"))
        )
        progress = WatermarkProgress(**self.open_windows.marks)
        watermarks = []
        for period, max_micros in sorted(max_times_df.collect()):
            progress = progress.after(period, max_micros)
            watermarks.append({"period": period, "micros": progress.watermark})
        arrow_table = pa.Table.from_pylist(watermarks, _WATERMARK_ARROW_SCHEMA)
        watermark_time = from_epoch_micros(F.col("micros")).alias("watermark_time")
        return (
            self.spark.createDataFrame(arrow_table).select("period", watermark_time),
            progress,
        )

    def _timing(self) -> Column:
        """Classify each delivery as ON_TIME, LATE, or null if it should be dropped."""
        watermark = F.col("watermark_time")
        window_end = F.col("window_end")
        timing = F.when(watermark.isNull() | (watermark < window_end), "ON_TIME")
        return timing.when(
            watermark < window_end + interval_seconds(self.lateness_seconds), "LATE"
        )

    def _close_windows(
        self, df: DataFrame, progress: WatermarkProgress, load_id: LoadId
    ) -> None:
        watermark = from_epoch_micros(F.lit(progress.watermark))
        is_closed = F.coalesce(F.col("window_end") <= watermark, F.lit(False))
        self.counts.append(df.filter(is_closed), load_id)
        self.open_windows.replace(
            df.filter(~is_closed), load_id, marks=progress._asdict()
        )
