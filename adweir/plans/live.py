"""Streaming counts and alerts over the delivery log.

Jobs that depend on delivery order use an ordered replay, with one time slice per micro-batch.
The others stream directly from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweir.operators.decode import decode_csv, decode_messages
from adweir.plans.run import Run
from adweir.schema import FieldList
from adweir.streaming.alerts import (
    NEW_TAG_SCHEMA,
    SILENCE_SCHEMA,
    NewTagAlerts,
    ProducerSilenceAlerts,
)
from adweir.streaming.heavy_hitters import HeavyHitters
from adweir.streaming.panes import PANE_SCHEMA, DeltaPanes
from adweir.streaming.repeats import DistinctMessageCounts
from adweir.streaming.rollups import SlidingCounts, TagTotals, TopTags, WindowRevenue
from adweir.streaming.sessions import SESSION_SCHEMA, TagSessions
from adweir.streaming.watermark import (
    DROPPED_SCHEMA,
    TIMED_COUNT_SCHEMA,
    WatermarkCounts,
)


def early_delta_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all panes per tag and window, fired one second after new rows and at window end."""
    run = Run(spark, data_dir)
    job = DeltaPanes(run.append_table("panes", PANE_SCHEMA), run.path("checkpoint"))
    job.follow(run.replay("bus_messages", "delivered_at"))
    job.drain()
    return job.panes.read()


def watermark_on_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one final count per tag for each window that the watermark has passed."""
    run = Run(spark, data_dir)
    job = WatermarkCounts(
        run.append_table("counts", TIMED_COUNT_SCHEMA), run.path("checkpoint")
    )
    job.follow(run.replay("bus_messages", "delivered_at"))
    job.drain()
    return job.counts.read().drop("pane_timing")


def late_row_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late deliveries dropped from the counts, each with the watermark that excluded it."""
    run = Run(spark, data_dir)
    counts_table = run.append_table("counts", TIMED_COUNT_SCHEMA)
    late_table = run.append_table("late", DROPPED_SCHEMA)
    job = WatermarkCounts(counts_table, run.path("checkpoint"), dropped=late_table)
    job.follow(run.replay("bus_messages", "delivered_at"))
    return late_table.read()


def allowed_lateness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late counts with five minutes of allowed lateness past the watermark."""
    run = Run(spark, data_dir)
    counts_table = run.append_table("counts", TIMED_COUNT_SCHEMA)
    job = WatermarkCounts(counts_table, run.path("checkpoint"), lateness_seconds=300)
    job.follow(run.replay("bus_messages", "delivered_at"))
    return job.totals()


def redelivery_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per tag and window, deduplicating redeliveries."""
    run = Run(spark, data_dir)
    counts_table = run.upsert_table("counts", DistinctMessageCounts.schema)
    job = DistinctMessageCounts(counts_table, run.path("checkpoint"))
    job.follow(run.replay("bus_messages", "delivered_at"))
    return job.read().drop("window_end")


def sliding_window_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per tag in five-minute windows that slide every 30 seconds."""
    run = Run(spark, data_dir)
    job = SlidingCounts(
        run.upsert_table("counts", SlidingCounts.schema), run.path("checkpoint")
    )
    job.catch_up(run.stream("bus_messages"))
    return job.read()


def tag_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tag's messages, splitting on inactivity gaps of more than 30 seconds."""
    run = Run(spark, data_dir)
    job = TagSessions(
        run.upsert_table("sessions", SESSION_SCHEMA), run.path("checkpoint")
    )
    job.catch_up(run.stream("bus_messages"))
    return job.read()


def running_tag_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running total per tag, seeded from the count log and updated from the stream."""
    run = Run(spark, data_dir)
    job = TagTotals(
        run.upsert_table("totals", TagTotals.schema), run.path("checkpoint")
    )
    job.seed(run.read("tag_count_log"))
    job.catch_up(run.stream("bus_messages"))
    return job.read()


def top_tags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags by count per 30-second window, with their share of its total."""
    run = Run(spark, data_dir)
    counts_table = run.upsert_table("counts", TopTags.schema)
    top_tags_table = run.upsert_table("leaders", TopTags.leader_schema)
    TopTags(counts_table, top_tags_table, run.path("checkpoint")).catch_up(
        run.stream("bus_messages")
    )
    return top_tags_table.read()


def window_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, clicks and revenue per source and window over both streaming feeds."""
    run = Run(spark, data_dir)
    fields = FieldList.bundled("raw")
    messages_df = decode_messages(run.stream("bus_messages"), fields)
    csv_df = decode_csv(run.stream("csv_files"), fields)
    job = WindowRevenue(
        run.upsert_table("sums", WindowRevenue.schema), run.path("checkpoint")
    )
    job.catch_up(messages_df.unionByName(csv_df))
    return job.metrics()


def new_tag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each tag that is not in the raw table's history."""
    run = Run(spark, data_dir)
    alerts_table = run.append_table("alerts", NEW_TAG_SCHEMA)
    job = NewTagAlerts(alerts_table, run.read("ad_history"), run.path("checkpoint"))
    job.follow(run.replay("bus_messages", "delivered_at"))
    return alerts_table.read()


def producer_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period a producer was inactive for over two minutes, and when it resumed."""
    run = Run(spark, data_dir)
    job = ProducerSilenceAlerts(
        run.append_table("events", SILENCE_SCHEMA), run.path("checkpoint")
    )
    job.follow(run.replay("bus_messages", "delivered_at"))
    return job.silences()


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags with at least 1% of all deliveries, using a sketch of at most 1,000 counters."""
    run = Run(spark, data_dir)
    job = HeavyHitters(spark, run.path("checkpoint"))
    job.catch_up(run.stream("bus_messages"))
    return job.report(share=0.01)
