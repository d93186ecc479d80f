"""Row counts per site tag, overall or per window. Null tags are excluded; empty tags are counted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.times import floor_time, get_load_timestamp, interval_seconds

WINDOW_SECONDS = 30


def window_end(timestamp: Column, window_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of the epoch-aligned window containing `timestamp`."""
    return floor_time(timestamp, window_seconds) + interval_seconds(window_seconds)


def count_by_tag(df: DataFrame) -> DataFrame:
    tagged = df.filter(F.col("SiteTag").isNotNull())
    return tagged.groupBy("SiteTag").agg(F.count("*").alias("TagCount"))


def count_by_window(
    df: DataFrame, time_column: str = "event_time", window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count rows per tag and tumbling window.

    For streaming input, a watermark on `time_column` finalizes the windows.
    """
    return (
        df.filter(F.col("SiteTag").isNotNull())
        .groupBy("SiteTag", F.window(time_column, f"{window_seconds} seconds"))
        .count()
        .select(
            "SiteTag",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("count").alias("TagCount"),
        )
    )


def add_trigger_timestamp(
    counts: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Set `LastUpdatedTimestamp` to the trigger's processing time, not the window's event time."""
    return counts.withColumn("LastUpdatedTimestamp", get_load_timestamp(clock))


def sum_deltas(deltas: DataFrame) -> DataFrame:
    """Aggregate an append-only count table into one total per tag and window."""
    return deltas.groupBy("SiteTag", "window_start", "window_end").agg(
        F.sum("TagCount").alias("TagCount"),
        F.max("LastUpdatedTimestamp").alias("LastUpdatedTimestamp"),
    )
