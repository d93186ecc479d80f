"""Lightweight models over the raw history. Predictive models train only on pre-cutoff data."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.analytics.table_quality import compute_daily_tag_counts, normalize_tag
from adweir.functions.rates import rate_per_impression
from adweir.operators.lookup import join_lookup
from adweir.session import checkpoint_reliably

# Smoothing pseudo-counts: rows for target encodings, events for weekday seasonality.
_PRIOR_ROW_COUNT = 2
_PRIOR_EVENT_COUNT = 50
_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def expected_click_rates(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the observed and predicted click rate for each valid row on or after `cutoff`.

    The prediction is the baseline rate for the row's ad type and source, multiplied by its tag's
    historical lift over the baseline.
    """
    valid_df = _prepare_model_rows(history, cutoff, "click_count").filter(
        F.col("click_count").between(0, F.col("impressions"))
    )
    valid_df = valid_df.withColumn(
        "target", F.col("click_count") / F.col("impressions")
    )
    encoded_df, global_mean = _add_target_encodings(
        valid_df.filter(~F.col("is_past")), valid_df.filter("is_past")
    )
    prior = _PRIOR_ROW_COUNT * global_mean
    lift = F.coalesce(
        F.try_divide(F.col("observed") + prior, F.col("expected") + prior), F.lit(1)
    )
    return encoded_df.select(
        "insert_id",
        F.col("target").alias("observed_rate"),
        F.least(F.col("base") * lift, F.lit(1.0)).alias("predicted_rate"),
    )


def estimated_revenues(history: DataFrame, cutoff: date) -> DataFrame:
    """Estimate revenue for rows with impressions that lack revenue or fall on or after `cutoff`.

    The log price per impression is the baseline for the row's ad type and source, plus its tag's
    smoothed mean residual.
    """
    model_df = _prepare_model_rows(history, cutoff, "revenue")
    priced_df = model_df.filter(F.col("is_past") & (F.col("revenue") > 0))
    price = rate_per_impression(F.col("revenue"), F.col("impressions"))
    training_df = priced_df.withColumn("target", F.log(price))
    encoded_df, _ = _add_target_encodings(
        model_df.filter(F.col("revenue").isNull() | ~F.col("is_past")), training_df
    )
    tag_effect = F.zeroifnull(
        (F.col("observed") - F.col("expected")) / (F.col("rows") + _PRIOR_ROW_COUNT)
    )
    estimate = F.col("impressions") * F.exp(F.col("base") + tag_effect)
    return encoded_df.select(
        "insert_id", "revenue", estimate.alias("estimated_revenue")
    )


def forecast_tag_volume(history: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast and actual counts per previously seen tag for the seven days from `cutoff`.

    The forecast is the tag's daily mean multiplied by a weekday seasonality factor, which shrinks
    toward 1 for low-volume tags. The peak day is capped so that a single spike does not inflate the
    forecast. The result is the median of a Poisson distribution with that mean, which minimizes
    absolute error.
    """
    days_since_cutoff = F.datediff("event_day", F.lit(cutoff))
    daily_df = checkpoint_reliably(
        compute_daily_tag_counts(history).withColumn("day", days_since_cutoff)
    )
    day, count = F.col("day"), F.col("tag_count")
    training_days = range(min(daily_df.agg(F.min(day)).first()[0] or -1, -1), 0)

    training_count = F.when(day < 0, count)
    tag_window = Window.partitionBy("site_tag").orderBy(
        training_count.desc_nulls_last()
    )
    second_highest_count = F.nth_value(training_count, 2).over(
        tag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    capped_count = F.when(
        day < 0, F.least(count, F.coalesce(second_highest_count, F.lit(1)))
    )

    def forecast_day(day_offset: int) -> Column:
        daily_mean = F.sum("capped") / len(training_days)
        num_matching_days = sum(d % _DAYS_PER_WEEK == day_offset for d in training_days)
        is_same_weekday = F.pmod(day, _DAYS_PER_WEEK) == day_offset
        weekday_total = F.zeroifnull(F.sum(F.when(is_same_weekday, F.col("capped"))))
        mean = (
            daily_mean
            * (weekday_total + _PRIOR_EVENT_COUNT)
            / (daily_mean * num_matching_days + _PRIOR_EVENT_COUNT)
        )
        return F.struct(
            F.date_add(F.lit(cutoff), day_offset).alias("event_day"),
            F.zeroifnull(F.sum(F.when(day == day_offset, count))).alias("actual_count"),
            F.floor(mean + 1 / 3).cast("double").alias("forecast_count"),
        )

    return (
        daily_df.withColumn("capped", capped_count)
        .groupBy("site_tag")
        .agg(
            F.array(*map(forecast_day, range(_DAYS_PER_WEEK))).alias("week"),
            F.min(day).alias("first_day"),
        )
        .filter(F.col("first_day") < 0)
        .select("site_tag", F.inline("week"))
    )


def cluster_tags_by_traffic(
    history: DataFrame, num_clusters: int = 4, min_rows: int = 20
) -> DataFrame:
    """Cluster tags by their hour-of-day traffic distribution using k-means."""
    profiles_df = checkpoint_reliably(
        _build_hourly_profiles(history).filter(F.col("row_count") >= min_rows)
    )
    # K-means fails with fewer than two distinct points.
    features_hash = F.xxhash64("features")
    if not profiles_df.agg(F.min(features_hash) < F.max(features_hash)).first()[0]:
        return profiles_df.withColumn("segment", F.lit(0)).drop("features")
    k_means = KMeans(
        k=num_clusters, predictionCol="segment", maxIter=100, tol=1e-5, seed=7
    )
    return k_means.fit(profiles_df).transform(profiles_df).drop("features")


def _build_hourly_profiles(history: DataFrame) -> DataFrame:
    """Return each tag's `row_count`, `peak_hour` and a `features` vector of 24 hourly shares."""
    hourly_counts = F.array(
        *(F.count_if(F.col("hour") == hour) for hour in range(_HOURS_PER_DAY))
    )
    peak_hour = F.array_position("per_hour", F.array_max("per_hour")) - 1
    hourly_shares = F.transform("per_hour", lambda count: count / F.col("row_count"))
    return (
        history.filter(F.col("site_tag").isNotNull() & F.col("event_time").isNotNull())
        .select("site_tag", F.hour("event_time").alias("hour"))
        .groupBy("site_tag")
        .agg(F.count("*").alias("row_count"), hourly_counts.alias("per_hour"))
        .withColumns(
            {
                "peak_hour": peak_hour.cast("int"),
                "features": array_to_vector(hourly_shares),
            }
        )
        .drop("per_hour")
    )


def _prepare_model_rows(
    history: DataFrame, cutoff: date, measure_column: str
) -> DataFrame:
    """Return deduplicated rows with an event time and impressions, adding non-null hashed keys."""
    valid_df = history.filter(
        F.col("event_time").isNotNull() & (F.col("impressions") > 0)
    )
    return valid_df.select(
        "insert_id",
        "impressions",
        measure_column,
        F.xxhash64(F.lower("ad_type"), "source_system").alias("format"),
        F.xxhash64(normalize_tag()).alias("tag"),
        (F.col("event_time").cast("date") < F.lit(cutoff)).alias("is_past"),
    ).distinct()


def _add_target_encodings(
    scoring_df: DataFrame, training_df: DataFrame
) -> tuple[DataFrame, float]:
    """Return `scoring_df` with target encodings from `training_df`, and the global `target` mean.

    `base` is the mean for the row's format, smoothed toward the global mean. Per tag, `rows` is the
    training row count, `observed` the sum of targets and `expected` the sum of baselines. These
    three columns are null for unseen tags.
    """
    group_stats_df = checkpoint_reliably(
        training_df.groupBy("format", "tag").agg(
            F.count("*").alias("rows"), F.sum("target").alias("total")
        )
    )
    global_mean = group_stats_df.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0
    baseline = (F.sum("total") + _PRIOR_ROW_COUNT * global_mean) / (
        F.sum("rows") + _PRIOR_ROW_COUNT
    )
    baselines_df = checkpoint_reliably(
        group_stats_df.groupBy("format").agg(baseline.alias("base"))
    )
    tag_stats_df = checkpoint_reliably(
        join_lookup(group_stats_df, baselines_df, ["format"])
        .groupBy("tag")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("total").alias("observed"),
            F.sum(F.col("rows") * F.col("base")).alias("expected"),
        )
    )
    scoring_df = join_lookup(
        join_lookup(scoring_df, baselines_df, ["format"], "left"),
        tag_stats_df,
        ["tag"],
        "left",
    )
    return scoring_df.fillna({"base": global_mean}), global_mean
