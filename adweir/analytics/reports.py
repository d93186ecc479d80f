"""Delivery and revenue reports. All window functions here run over pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.rates import (
    rate_per_impression,
    rate_per_thousand,
    compute_rounded_rpm,
)
from adweir.functions.times import SECONDS_PER_HOUR, floor_time
from adweir.functions.typed import parse_report_date
from adweir.session import get_task_slots

_MEASURES = ("impressions", "click_count", "revenue")
_CUBE_ROWS_PER_TASK = 250_000


def compute_site_performance(history: DataFrame) -> DataFrame:
    """Aggregate measures and rates per tag and report day. Unparseable dates become null."""
    return (
        history.groupBy(
            "site_tag", parse_report_date(F.col("report_date")).alias("report_day")
        )
        .agg(F.count("*").alias("row_count"), *_sum_columns(*_MEASURES))
        .withColumns(
            {
                "click_rate": rate_per_impression(
                    F.col("click_count"), F.col("impressions")
                ),
                "revenue_per_thousand": rate_per_thousand(
                    F.col("revenue"), F.col("impressions")
                ),
            }
        )
    )


def build_delivery_cube(history: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of source, ad type and day.

    `rolled_up` is a bitmask of the omitted dimensions (4, 2 and 1 respectively), which distinguishes
    subtotals from null values. Sums roll up from the finest grain, which excludes tags. Tags are
    hash-partitioned, with a partition count that scales with the table. Each tag is in exactly one
    partition, so the per-partition distinct counts are additive.
    """
    dimensions = ("source_system", "ad_type", "event_day")
    group_keys = ("rolled_up", *dimensions)
    events_df = history.withColumn("event_day", F.col("event_time").cast("date"))
    base_totals_df = events_df.groupBy(*dimensions).agg(
        F.count("*").alias("row_count"), *_sum_columns(*_MEASURES)
    )

    num_partitions = max(
        get_task_slots(history.sparkSession), history.count() // _CUBE_ROWS_PER_TASK
    )
    # Deduplicate first to limit skew: a hot tag sends its partition at most one row per group.
    tags_df = (
        events_df.filter("site_tag IS NOT NULL")
        .select(*dimensions, "site_tag")
        .distinct()
    )
    expanded_tags_df = _expand_grouping_sets(
        tags_df.repartition(num_partitions, "site_tag"), dimensions
    ).distinct()
    tag_counts_df = expanded_tags_df.groupBy(*group_keys).agg(
        F.count("*").alias("tags")
    )

    distinct_tags = F.zeroifnull(F.sum("tags")).alias("distinct_tags")
    combined_df = _expand_grouping_sets(base_totals_df, dimensions).unionByName(
        tag_counts_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*group_keys).agg(
        *_sum_columns("row_count"), distinct_tags, *_sum_columns(*_MEASURES)
    )


def rank_sources_by_yield(history: DataFrame) -> DataFrame:
    """Rank each tag's sources by revenue per thousand impressions (RPM)."""
    valid_df = history.filter("site_tag IS NOT NULL AND source_system IS NOT NULL")
    priced_df = valid_df.filter("revenue IS NOT NULL AND impressions > 0")
    rpm = compute_rounded_rpm(F.col("revenue"), F.col("impressions"))
    tag_window = Window.partitionBy("site_tag")
    rank_window = tag_window.orderBy(F.desc("revenue_per_thousand"), "source_system")
    return (
        priced_df.groupBy("site_tag", "source_system")
        .agg(*_sum_columns("impressions", "revenue"))
        .withColumn("revenue_per_thousand", rpm)
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "impression_share",
            F.col("impressions") / F.sum("impressions").over(tag_window),
        )
    )


def compute_product_revenue(history: DataFrame) -> DataFrame:
    """Compute revenue per product, allocating bundle revenue equally among its products.

    Rows without products are grouped under null. Rows are pre-aggregated by bundle string, so each
    distinct bundle is split only once.
    """
    product_names = F.transform(F.split("products", r"\|"), lambda name: F.trim(name))
    bundles_df = (
        history.groupBy("products")
        .agg(
            F.count("*").alias("rows"), F.zeroifnull(F.sum("revenue")).alias("revenue")
        )
        .withColumn("products", F.array_distinct(F.array_remove(product_names, "")))
        .withColumn("size", F.greatest(F.array_size("products"), F.lit(1)))
    )
    exploded_df = bundles_df.select(
        F.explode_outer("products").alias("product"), "rows", "revenue", "size"
    )
    return exploded_df.groupBy("product").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("size") > 1, F.col("rows")).otherwise(0)).alias(
            "bundled_rows"
        ),
        F.sum(F.col("revenue").cast("double") / F.col("size")).alias("revenue_share"),
    )


def compute_seller_totals(feed_dfs: Sequence[DataFrame]) -> DataFrame:
    """Compute feed, name and row counts and total revenue per seller ID across raw feeds."""
    flagged_dfs = (
        df.withColumn("feeds", F.lit(1 << bit)) for bit, df in enumerate(feed_dfs)
    )
    name_totals_df = (
        reduce(DataFrame.unionByName, flagged_dfs)
        .filter(F.col("SalespersonId") != "")
        .groupBy("SalespersonId", "Salesperson")
        .agg(
            F.bit_or("feeds").alias("feeds"),
            F.count("*").alias("rows"),
            *_sum_columns("Revenue"),
        )
    )
    return name_totals_df.groupBy("SalespersonId").agg(
        F.bit_count(F.bit_or("feeds")).alias("feed_count"),
        F.count_if(F.col("Salesperson") != "").alias("name_count"),
        F.sum("rows").alias("row_count"),
        F.sum("Revenue").alias("revenue"),
    )


def compute_hourly_totals(count_log_df: DataFrame) -> DataFrame:
    """The count table's deltas per tag and hour of firing, with each tag's running total."""
    hour_start = floor_time(F.col("last_updated_timestamp"), SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    cumulative_window = Window.partitionBy("site_tag").orderBy("hour_start")
    return (
        count_log_df.groupBy("site_tag", hour_start)
        .agg(F.count("*").alias("firings"), *_sum_columns("tag_count"))
        .withColumn("running_total", F.sum("tag_count").over(cumulative_window))
    )


def _expand_grouping_sets(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per subset of `dimensions`. Unlike `cube`, this preserves partitioning."""
    grouping_ids = F.explode(F.lit(list(range(1 << len(dimensions)))))
    dimension_exprs = {
        name: F.when(F.col("rolled_up").bitwiseAND(1 << bit) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return rows.withColumn("rolled_up", grouping_ids).withColumns(dimension_exprs)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
