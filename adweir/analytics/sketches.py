"""Approximate distinct counts using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.session import checkpoint_reliably, limit_sketch_partitions

# Sketches have 2 ** 14 slots, for a standard error of about 0.8%.
_LG_SKETCH_SIZE = 14


def build_daily_tag_sketches(history: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of tags per source and load day, at most 16 KB each."""
    valid_df = limit_sketch_partitions(history).filter(
        "site_tag IS NOT NULL AND source_system IS NOT NULL"
    )
    load_day = F.col("last_updated_time").cast("date").alias("load_day")
    # Hash the tags because the sketch ignores empty strings, which are valid tags.
    return valid_df.groupBy("source_system", load_day).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("site_tag"), _LG_SKETCH_SIZE).alias("tags"),
    )


def estimate_distinct_tags(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct tags per source and day, source, day and overall."""
    return sketches_df.cube("source_system", "load_day").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("approx_tags"),
    )


def estimate_source_overlap(history: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of (tag, day) keys for each pair of sources.

    The table is aggregated to one theta sketch per source. Only those sketches are joined,
    producing one output row per pair.
    """
    valid_df = limit_sketch_partitions(history).filter(
        "site_tag IS NOT NULL AND event_time IS NOT NULL"
    )
    tag_day_hash = F.xxhash64("site_tag", F.col("event_time").cast("date"))
    sketches_df = checkpoint_reliably(
        valid_df.filter("source_system IS NOT NULL")
        .groupBy("source_system")
        .agg(F.theta_sketch_agg(tag_day_hash, _LG_SKETCH_SIZE))
    )
    pairs_df = (
        sketches_df.toDF("source_a", "a")
        .withColumn("names", sketches_df.agg(F.collect_list("source_system")).scalar())
        .select("source_a", "a", F.explode("names").alias("source_b"))
        .filter("source_a < source_b")
        .join(sketches_df.toDF("source_b", "b"), "source_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _LG_SKETCH_SIZE))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs_df.select(
        "source_a",
        "source_b",
        union_size.alias("approx_union"),
        intersection_size.alias("approx_shared"),
    )
