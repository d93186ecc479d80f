"""Streaming alerts for previously unseen tags and inactive producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    interval_seconds,
    get_window_index,
)
from adweir.operators.json_records import get_tagged_deliveries
from adweir.session import cached
from adweir.sources.topics import get_attribute
from adweir.storage.location import AnyPath
from adweir.storage.tables import AppendTable, LoadId, as_they_are
from adweir.streaming.base import StreamJob

NEW_TAG_SCHEMA = "SiteTag string, first_delivered_at timestamp_ntz, message_id bigint"
SILENCE_SCHEMA = "producer string, silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"


class NewTagAlerts(StreamJob):
    """Appends one alert for the first delivery of each tag that is not in `history_df`.

    The state is seeded with the distinct historical tags on the first run and then updated
    incrementally, so batches never need a full scan of the history or the alerts.
    """

    def __init__(
        self, alerts: AppendTable, history_df: DataFrame, checkpoint: AnyPath
    ) -> None:
        super().__init__(alerts.spark, checkpoint)
        self.alerts = alerts
        self.known_tags = self._state_table("SiteTag string")
        tags_df = (
            history_df.select(F.col("site_tag").alias("SiteTag")).dropna().distinct()
        )
        self.known_tags.add(tags_df, LoadId("history"), combine=as_they_are)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_tagged_deliveries(stream).withColumnRenamed(
            "delivered_at", "first_delivered_at"
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        first_deliveries_df = batch_df.groupBy("SiteTag").agg(
            F.min(F.struct("first_delivered_at", "message_id")).alias("first")
        )
        known_tags_df = self.known_tags.read(combine=as_they_are)
        # Without caching, Spark would push the join below the aggregation and shuffle skewed tags.
        with cached(first_deliveries_df):
            new_tags_df = first_deliveries_df.join(
                known_tags_df, "SiteTag", "left_anti"
            )
            self.alerts.append(new_tags_df.select("SiteTag", "first.*"), load_id)
        alerted_tags_df = self.alerts.read_loads([load_id]).select("SiteTag")
        self.known_tags.add(alerted_tags_df, load_id, combine=as_they_are)


class ProducerSilenceAlerts(StreamJob):
    """Appends an event when a producer exceeds the inactivity timeout, and one when it resumes.

    The clock is the latest `delivered_at` across all messages, so alerts do not depend on the
    inactive producer. Use `with_heartbeat` to advance it when all producers are inactive. The state
    holds each producer's last delivery time.
    """

    def __init__(
        self, events: AppendTable, checkpoint: AnyPath, timeout_seconds: int = 120
    ) -> None:
        super().__init__(events.spark, checkpoint)
        self.events = events
        self.quiet_seconds = timeout_seconds
        self.last_seen = self._state_table("producer string, last_at timestamp_ntz")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            get_attribute("producer").alias("producer"), "delivered_at"
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        if self.last_seen.has_load(load_id):
            return
        # No gap within a timeout-sized window can exceed the timeout, so its min and max suffice.
        window_index = get_window_index(F.col("delivered_at"), self.quiet_seconds)
        windows_df = batch_df.groupBy("producer", window_index).agg(
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
        state_df = self.last_seen.read().withColumn("first_at", F.col("last_at"))
        with cached(
            state_df.unionByName(windows_df.select(*state_df.columns))
        ) as activity_df:
            clock = activity_df.agg(to_epoch_micros(F.max("last_at"))).first()[0]
            if clock is None:
                return
            prev_clock = self.last_seen.marks.get("clock")
            clock = clock if prev_clock is None else max(clock, prev_clock)
            producer_activity_df = activity_df.filter(F.col("producer").isNotNull())
            self.events.append(
                self._new_events(producer_activity_df, prev_clock, clock), load_id
            )
            last_seen_df = producer_activity_df.groupBy("producer").agg(
                F.max("last_at").alias("last_at")
            )
            self.last_seen.replace(last_seen_df, load_id, marks={"clock": clock})

    def silences(self) -> DataFrame:
        """Return one row per inactivity period, with a null `resumed_at` if it is ongoing."""
        grouped_events = self.events.read().groupBy(
            "producer", "silent_since", "alert_at"
        )
        return grouped_events.agg(F.max("resumed_at").alias("resumed_at"))

    def _new_events(
        self, activity_df: DataFrame, prev_clock: int | None, clock: int
    ) -> DataFrame:
        producer_window = Window.partitionBy("producer").orderBy("first_at", "last_at")
        silent_since = F.max("last_at").over(producer_window)
        gaps_df = activity_df.select(
            "producer",
            silent_since.alias("silent_since"),
            (silent_since + interval_seconds(self.quiet_seconds)).alias("alert_at"),
            F.lead("first_at").over(producer_window).alias("resumed_at"),
        )
        alert_at = F.col("alert_at")
        resumed_at = F.col("resumed_at")
        already_alerted = F.coalesce(
            from_epoch_micros(F.lit(prev_clock)) > alert_at, F.lit(False)
        )
        is_due = resumed_at.isNull() & (from_epoch_micros(F.lit(clock)) > alert_at)
        return gaps_df.filter((resumed_at > alert_at) | (is_due & ~already_alerted))
