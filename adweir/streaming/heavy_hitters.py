"""Estimate the most frequent tags in an unbounded stream with a fixed number of counters.

This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012).
With k counters, each count is underestimated by at most 1/(k + 1) of all deliveries, regardless of
ordering or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.operators.counts import count_by_tag
from adweir.operators.json_records import get_tagged_deliveries
from adweir.session import cached
from adweir.storage.location import AnyPath
from adweir.storage.tables import LoadId
from adweir.streaming.base import StreamJob


class HeavyHitters(StreamJob):
    """Tracks at most `counters` tags, the exact total, and an upper bound on the undercount."""

    def __init__(
        self, spark: SparkSession, checkpoint: AnyPath, counters: int = 1000
    ) -> None:
        super().__init__(spark, checkpoint)
        self.counters = counters
        self.summary = self._state_table("SiteTag string, TagCount bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_tagged_deliveries(stream).select("SiteTag")

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        if self.summary.has_load(load_id):
            return
        batch_counts_df = count_by_tag(batch_df).withColumn(
            "arrived", F.col("TagCount")
        )
        merged_df = (
            batch_counts_df.unionByName(self.summary.read(), allowMissingColumns=True)
            .groupBy("SiteTag")
            .agg(F.sum("TagCount").alias("TagCount"), F.sum("arrived").alias("arrived"))
        )
        with cached(merged_df):
            batch_total = merged_df.agg(F.sum("arrived")).first()[0] or 0
            cutoff_row = (
                merged_df.orderBy(F.desc("TagCount")).offset(self.counters).first()
            )
            decrement = cutoff_row.TagCount if cutoff_row else 0
            pruned_df = merged_df.withColumn(
                "TagCount", F.col("TagCount") - decrement
            ).filter("TagCount > 0")
            prev_marks = self.summary.marks
            marks = {
                "total": prev_marks.get("total", 0) + batch_total,
                "error": prev_marks.get("error", 0) + decrement,
            }
            self.summary.replace(pruned_df, load_id, marks=marks)

    def report(self, share: float = 0.01) -> DataFrame:
        """Return every tag that accounts for at least `share` of all deliveries.

        The result may include tags that are below the threshold by no more than the error bound.
        """
        if share * (self.counters + 1) <= 1:
            raise ConfigError(
                f"{self.counters} counters cannot vouch for a share of {share}"
            )
        marks = self.summary.marks
        total = F.lit(marks.get("total", 0)).cast("bigint")
        upper_bound = F.col("TagCount") + marks.get("error", 0)
        heavy_hitters_df = self.summary.read().filter(upper_bound / total >= share)
        return heavy_hitters_df.withColumnRenamed(
            "TagCount", "approx_count"
        ).withColumn("total_count", total)
