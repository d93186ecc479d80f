"""Incrementally maintained aggregate tables that accept arbitrarily late data.

Each micro-batch is aggregated to one row per key and stored alongside earlier partial aggregates,
which are merged during compaction and on read. Old windows therefore use disk space but no memory,
and a batch costs the same whether it arrives in order or updates every window.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.rates import rate_per_thousand
from adweir.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    get_window_index,
)
from adweir.operators.counts import WINDOW_SECONDS, count_by_window
from adweir.operators.json_records import get_tagged_deliveries
from adweir.storage.location import AnyPath
from adweir.storage.tables import LoadId, UpsertTable
from adweir.streaming.base import StreamJob


class Rollup(StreamJob):
    """Aggregates a stream into `table`, which must have been created with this class's `schema`.

    `partition_seconds` must not change for the lifetime of a table.
    """

    schema: str
    keys: tuple[str, ...]
    time_key = "window_start"
    partition_seconds = SECONDS_PER_HOUR

    def __init__(self, table: UpsertTable, checkpoint: AnyPath) -> None:
        super().__init__(table.spark, checkpoint)
        self.table = table

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch to one row per key, matching `schema`."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def partition(self) -> Column:
        """Return the expression that maps a key to its table partition."""
        return get_window_index(F.col(self.time_key), self.partition_seconds)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self._add(self.summarize(batch_df), load_id)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current aggregate for each key."""
        return self.table.read(partitions, self.combine).select(
            *self.table.schema.names
        )

    def _add(self, partials_df: DataFrame, load_id: LoadId) -> None:
        self.table.add(
            partials_df, load_id, partition=self.partition(), combine=self.combine
        )


class WindowCounts(Rollup):
    """Counts deliveries per tag and tumbling window of publish time."""

    schema = "SiteTag string, window_start timestamp_ntz, window_end timestamp_ntz, TagCount bigint"
    keys = ("SiteTag", "window_start", "window_end")

    def __init__(
        self,
        table: UpsertTable,
        checkpoint: AnyPath,
        window_seconds: int = WINDOW_SECONDS,
    ) -> None:
        super().__init__(table, checkpoint)
        self.window_seconds = window_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_tagged_deliveries(stream_df).select("SiteTag", "publish_time")

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return count_by_window(batch_df, "publish_time", self.window_seconds)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.keys).agg(F.sum("TagCount").alias("TagCount"))


class SlidingCounts(WindowCounts):
    """Counts deliveries per tag in sliding windows that span `steps` slide intervals."""

    def __init__(
        self,
        table: UpsertTable,
        checkpoint: AnyPath,
        slide_seconds: int = WINDOW_SECONDS,
        steps: int = 10,
    ) -> None:
        super().__init__(table, checkpoint, slide_seconds)
        self.steps = steps

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate per slide interval to avoid copying every delivery into each window."""
        slide = self.window_seconds
        window = F.window(
            "window_start", f"{slide * self.steps} seconds", f"{slide} seconds"
        )
        expanded_df = super().summarize(batch_df).select("SiteTag", window, "TagCount")
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return self.combine(expanded_df.withColumns(bounds))


class TopTags(WindowCounts):
    """Maintains each window's top tags in `leaders`, recomputing the updated hourly partitions."""

    leader_schema = (
        "window_start timestamp_ntz, place int, SiteTag string, TagCount bigint, "
        "window_share double"
    )

    def __init__(
        self,
        counts: UpsertTable,
        leaders: UpsertTable,
        checkpoint: AnyPath,
        places: int = 5,
    ) -> None:
        super().__init__(counts, checkpoint)
        self.leaders = leaders
        self.places = places

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        super().process(batch_df, load_id)
        updated_partitions = self.table.latest_partitions
        top_df = get_top_tags(self.read(updated_partitions), self.places)
        self.leaders.replace(
            top_df, load_id, partition=self.partition(), only=updated_partitions
        )


def get_top_tags(counts: DataFrame, places: int) -> DataFrame:
    """Return each window's top `places` tags by count, then name, with their share of its total.

    Totals are joined after ranking so that Spark can limit each task to `places` rows per window
    before the shuffle.
    """
    spec = Window.partitionBy("window_start").orderBy(F.desc("TagCount"), "SiteTag")
    top_df = counts.withColumn("place", F.row_number().over(spec)).filter(
        F.col("place") <= places
    )
    totals_df = counts.groupBy("window_start").agg(F.sum("TagCount").alias("total"))
    return top_df.join(totals_df, "window_start").withColumn(
        "window_share", F.col("TagCount") / F.col("total")
    )


class TagTotals(Rollup):
    """Maintains an all-time total per tag, hash-partitioned by tag into `buckets` partitions."""

    schema = "SiteTag string, TagCount bigint, last_publish_time timestamp_ntz"
    keys = ("SiteTag",)
    buckets = 16

    def seed(self, count_log_df: DataFrame) -> None:
        """Add the deltas of an append-only count table. Subsequent calls are no-ops."""
        totals_df = count_log_df.groupBy(F.col("site_tag").alias("SiteTag")).agg(
            F.sum("tag_count").alias("TagCount")
        )
        self._add(totals_df.to(self.table.schema), LoadId("count-log"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_tagged_deliveries(stream_df).select("SiteTag", "publish_time")

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.keys).agg(
            F.count("*").alias("TagCount"),
            F.max("publish_time").alias("last_publish_time"),
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.keys).agg(
            F.sum("TagCount").alias("TagCount"),
            F.max("last_publish_time").alias("last_publish_time"),
        )

    def partition(self) -> Column:
        return F.pmod(F.hash("SiteTag"), self.buckets)


class WindowRevenue(Rollup):
    """Totals a record stream's rows, impressions, clicks and revenue per source and window."""

    schema = (
        "SourceSystem string, window_start timestamp_ntz, row_count bigint, Impressions bigint, "
        "Clicks bigint, Revenue decimal(38,9)"
    )
    keys = ("SourceSystem", "window_start")
    measures = ("row_count", "Impressions", "Clicks", "Revenue")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = stream_df.filter(F.col("reason").isNull()).withColumns(
            {
                "window_start": floor_time(F.col("event_time"), WINDOW_SECONDS),
                "row_count": F.lit(1),
            }
        )
        return accepted_df.select(*self.keys, *self.measures)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(batch_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self.measures)
        return partials_df.groupBy(*self.keys).agg(*sum_exprs)

    def metrics(self) -> DataFrame:
        """Return the stored totals with a `revenue_per_thousand` column."""
        rate = rate_per_thousand(F.col("Revenue"), F.col("Impressions"))
        return self.read().withColumn("revenue_per_thousand", rate)


class CurrentVersions(Rollup):
    """Keeps the latest version of each raw history report line, regardless of arrival order."""

    schema = (
        "source_system string, site_tag string, ad_type string, products string, "
        "salesperson_id string, report_date string, event_time timestamp_ntz, "
        "last_updated_time timestamp_ntz, insert_id bigint, salesperson string, "
        "impressions bigint, click_count bigint, revenue decimal(38,9), first_loaded timestamp_ntz"
    )
    # The aggregation sorts by these keys, which is fastest with the most selective one first.
    keys = (
        "event_time",
        "source_system",
        "site_tag",
        "ad_type",
        "products",
        "salesperson_id",
        "report_date",
    )
    time_key = "event_time"
    partition_seconds = SECONDS_PER_DAY
    # The first two columns determine the latest version; the rest are payload columns.
    version = (
        "last_updated_time",
        "insert_id",
        "salesperson",
        "impressions",
        "click_count",
        "revenue",
    )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(
            batch_df.withColumn("first_loaded", F.col("last_updated_time"))
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        latest_df = partials_df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.version)).alias("latest"),
            F.min("first_loaded").alias("first_loaded"),
        )
        return latest_df.select(*self.keys, "latest.*", "first_loaded")
