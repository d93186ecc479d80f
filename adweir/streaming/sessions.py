"""Per-tag sessionization in which a late message can extend or merge sessions at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.times import SECONDS_PER_HOUR, interval_seconds, get_window_index
from adweir.operators.json_records import get_tagged_deliveries
from adweir.storage.location import AnyPath
from adweir.storage.tables import LoadId, UpsertTable, as_they_are
from adweir.streaming.base import StreamJob

SESSION_SCHEMA = "SiteTag string, session_start timestamp_ntz, session_end timestamp_ntz, TagCount bigint"


class TagSessions(StreamJob):
    """Maintains the `sessions` table. A publish time gap over `gap_seconds` starts a new session.

    Each batch writes its own partial sessions, partitioned by the hour in which they end. These are
    merged during compaction and by `read`.
    """

    def __init__(
        self, sessions: UpsertTable, checkpoint: AnyPath, gap_seconds: int = 30
    ) -> None:
        super().__init__(sessions.spark, checkpoint)
        self.sessions = sessions
        self.gap_seconds = gap_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_tagged_deliveries(stream_df).select("SiteTag", "publish_time")

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        end_hour = get_window_index(F.col("session_end"), SECONDS_PER_HOUR)
        sessions_df = self._merge(_pieces(batch_df, self.gap_seconds))
        self.sessions.add(sessions_df, load_id, partition=end_hour, combine=self._merge)

    def read(self) -> DataFrame:
        """Return the current sessions, merged across batches and hourly partitions."""
        return self._merge(self.sessions.read(combine=as_they_are))

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return merge_sessions(partials_df, self.gap_seconds)


def merge_sessions(df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each tag's partial sessions that overlap or are at most `gap_seconds` apart."""
    spec = Window.partitionBy("SiteTag").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(
            "opens", F.col("session_start") > prev_end + interval_seconds(gap_seconds)
        )
        .withColumn("session", F.count_if("opens").over(spec))
        .groupBy("SiteTag", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("TagCount").alias("TagCount"),
        )
        .drop("session")
    )


def _pieces(deliveries_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate deliveries into one partial session per tag and `gap_seconds` time bucket.

    A tag's rows within one bucket always belong to the same session. This limits skew: even a hot
    tag is reduced to one row per bucket before its rows are shuffled to a single task.
    """
    time_bucket = get_window_index(F.col("publish_time"), gap_seconds).alias("span")
    return (
        deliveries_df.groupBy("SiteTag", time_bucket)
        .agg(
            F.min("publish_time").alias("session_start"),
            F.max("publish_time").alias("session_end"),
            F.count("*").alias("TagCount"),
        )
        .drop("span")
    )
