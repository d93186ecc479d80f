"""Data quality checks for the raw table, which stores source data as received."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.times import SECONDS_PER_HOUR, get_window_index, get_window_start
from adweir.operators.lookup import join_lookup
from adweir.session import checkpoint_reliably

TEXT_COLUMNS = (
    "site_tag",
    "ad_type",
    "products",
    "salesperson",
    "salesperson_id",
    "report_date",
)
NUMERIC_COLUMNS = ("impressions", "click_count", "revenue")

_DAYS_PER_WEEK = 7


def profile_columns(
    history: DataFrame,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Profile each column per source in a single scan.

    Reports the row count, the maximum length, and null, distinct, empty and negative value counts.
    """
    columns = [*text_columns, *numeric_columns]
    value_counts_df = (
        history.select(
            "source_system", *(F.col(name).cast("string") for name in columns)
        )
        .unpivot("source_system", columns, "column_name", "value")
        .groupBy("source_system", "column_name", "value")
        .count()
    )
    value = F.col("value")
    is_text = F.col("column_name").isin(*text_columns)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts_df.groupBy("source_system", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.when(is_text, count_rows_where(value == "")).alias("empty_count"),
        F.when(is_text, F.max(F.length(value)).cast("bigint")).alias("max_length"),
        F.when(~is_text, count_rows_where(value.startswith("-"))).alias(
            "negative_count"
        ),
    )


def find_freshness_gaps(history: DataFrame, min_gap_hours: int = 3) -> DataFrame:
    """Find consecutive clock hours in which a source loaded no rows, within the table's time range."""
    hour = get_window_index(F.col("last_updated_time"), SECONDS_PER_HOUR).alias("hour")
    active_hours_df = checkpoint_reliably(
        history.select("source_system", hour).distinct()
    )
    bounds = active_hours_df.agg(F.min("hour"), F.max("hour")).first()
    min_hour, max_hour = (F.lit(bound).cast("bigint") for bound in bounds)
    # Add a sentinel hour just outside each bound so leading and trailing gaps need no special case.
    padded_df = active_hours_df.filter(F.col("source_system") != "").select(
        "source_system",
        F.explode(F.array("hour", min_hour - 1, max_hour + 1)).alias("hour"),
    )
    next_active_hour = F.lead("hour").over(
        Window.partitionBy("source_system").orderBy("hour")
    )
    gaps_df = padded_df.distinct().select(
        "source_system",
        get_window_start(F.col("hour") + 1, SECONDS_PER_HOUR).alias("gap_start"),
        get_window_start(next_active_hour, SECONDS_PER_HOUR).alias("gap_end"),
        (next_active_hour - F.col("hour") - 1).alias("silent_hours"),
        (next_active_hour > max_hour).alias("ongoing"),
    )
    return gaps_df.filter(F.col("silent_hours") >= min_gap_hours)


def normalize_tag() -> Column:
    """Return `site_tag` trimmed and lowercased."""
    return F.lower(F.trim("site_tag"))


def find_tag_variants(history: DataFrame) -> DataFrame:
    """Map tags that differ only in case or surrounding spaces to their most frequent variant."""
    variants_df = checkpoint_reliably(
        history.groupBy("site_tag")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded_tag", normalize_tag())
    )
    sort_key = F.struct(-F.col("row_count"), "site_tag")
    canonical_tags_df = (
        variants_df.filter(F.col("folded_tag") != "")
        .groupBy("folded_tag")
        .agg(
            F.min(sort_key)["site_tag"].alias("usual_tag"),
            F.sum("row_count").alias("folded_count"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return join_lookup(variants_df, canonical_tags_df, ["folded_tag"]).select(
        "site_tag", "folded_tag", "usual_tag", "row_count", "folded_count"
    )


def compute_daily_tag_counts(history: DataFrame) -> DataFrame:
    """Count rows per `site_tag` and `event_day`, excluding rows where either is null."""
    events_df = history.select(
        "site_tag", F.col("event_time").cast("date").alias("event_day")
    )
    valid_df = events_df.filter(
        F.col("site_tag").isNotNull() & F.col("event_day").isNotNull()
    )
    return valid_df.groupBy("site_tag", "event_day").agg(
        F.count("*").alias("tag_count")
    )


def detect_volume_anomalies(
    history: DataFrame, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Find daily tag counts above `factor` times, or below 1/`factor` of, the prior week's mean.

    Each daily count is exploded over the following seven days, which also generates the zero-count
    days that follow activity. No other zero-count day can be an anomaly.
    """
    daily_df = checkpoint_reliably(compute_daily_tag_counts(history))
    min_day, max_day = daily_df.agg(F.min("event_day"), F.max("event_day")).first()
    day_offset = F.col("ahead")
    count = F.col("tag_count")
    prior_week_count = F.col("prior_week_count")
    rolling_counts_df = (
        daily_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK)))
        )
        .groupBy("site_tag", F.date_add("event_day", day_offset).alias("event_day"))
        .agg(
            F.sum(F.when(day_offset == 0, count).otherwise(0)).alias("tag_count"),
            F.sum(F.when(day_offset > 0, count).otherwise(0)).alias("prior_week_count"),
        )
        .filter(
            F.col("event_day").between(
                F.date_add(F.lit(min_day), _DAYS_PER_WEEK), F.lit(max_day)
            )
        )
    )
    is_spike = (count >= min_count) & (
        count * _DAYS_PER_WEEK > prior_week_count * factor
    )
    is_drop = (prior_week_count >= min_count * _DAYS_PER_WEEK) & (
        count * _DAYS_PER_WEEK * factor < prior_week_count
    )
    return rolling_counts_df.filter(is_spike | is_drop).withColumn(
        "anomaly", F.when(is_spike, "spike").otherwise("drop")
    )
