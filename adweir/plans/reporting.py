"""Reports, estimates and models over the stored raw and count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweir.analytics import models, reports, sketches
from adweir.plans.run import MODEL_CUTOFF, Run


def count_log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count table's deltas as hourly and running totals per tag."""
    return reports.compute_hourly_totals(Run(spark, data_dir).read("tag_count_log"))


def daily_site_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks, revenue and their rates per tag and report date."""
    return reports.compute_site_performance(Run(spark, data_dir).read("ad_history"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by source, ad type and day, with all subtotals."""
    return reports.build_delivery_cube(Run(spark, data_dir).read("ad_history"))


def source_yield_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by revenue per thousand impressions for each tag."""
    return reports.rank_sources_by_yield(Run(spark, data_dir).read("ad_history"))


def product_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to individual products, splitting bundle revenue equally."""
    return reports.compute_product_revenue(Run(spark, data_dir).read("ad_history"))


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active tags per source, day and overall from stored daily sketches."""
    run = Run(spark, data_dir)
    sketch_table = run.stored(
        "sketches", sketches.build_daily_tag_sketches(run.read("ad_history"))
    )
    return sketches.estimate_distinct_tags(sketch_table.read())


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of tag-days for each pair of sources."""
    return sketches.estimate_source_overlap(Run(spark, data_dir).read("ad_history"))


def click_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted click rates for the last week, training on earlier weeks."""
    return models.expected_click_rates(
        Run(spark, data_dir).read("ad_history"), MODEL_CUTOFF
    )


def missing_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing revenue, and predict revenue for the last week's rows as validation."""
    return models.estimated_revenues(
        Run(spark, data_dir).read("ad_history"), MODEL_CUTOFF
    )


def tag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's forecast and actual volume for the last week."""
    return models.forecast_tag_volume(
        Run(spark, data_dir).read("ad_history"), MODEL_CUTOFF
    )


def site_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into four segments by hourly traffic profile."""
    return models.cluster_tags_by_traffic(Run(spark, data_dir).read("ad_history"))
