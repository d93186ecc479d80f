"""Tables derived from the raw history and from the partner's database."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.jobs import maintenance, mirror, retention
from adweir.plans.run import RUN_CLOCK, Run
from adweir.schema import FieldList
from adweir.storage.catalog import LOAD_DAY
from adweir.streaming.rollups import CurrentVersions


def history_window_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute counts per tag and 30-second window from the raw table, including late rows."""
    run = Run(spark, data_dir)
    count_table = run.append_table("recount", FieldList.bundled("window_counts").struct)
    maintenance.recount_windows(run.read("ad_history"), count_table, RUN_CLOCK)
    return count_table.read()


def raw_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated copy of the raw table: each row's earliest load and its copy count."""
    run = Run(spark, data_dir)
    history_df = run.spread("ad_history")
    deduped_table = run.append_table(
        "clean", maintenance.deduplicate_history(history_df).schema
    )
    maintenance.write_deduplicated_history(history_df, deduped_table)
    return deduped_table.read().select(
        "insert_id",
        "source_system",
        "site_tag",
        "revenue",
        "last_updated_time",
        "copies",
    )


def restated_rows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table and upsert the latest version of each report line."""
    run = Run(spark, data_dir)
    current_table = run.upsert_table("current", CurrentVersions.schema)
    job = CurrentVersions(current_table, run.path("checkpoint"))
    job.catch_up(run.stream("ad_history"))
    measures = ("impressions", "click_count", "revenue")
    return job.read().select(
        "insert_id",
        "source_system",
        "site_tag",
        *measures,
        "last_updated_time",
        "first_loaded",
    )


def raw_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 14-day raw retention three times; return daily totals and the table holding each."""
    run = Run(spark, data_dir)
    raw_table = run.history()
    summary_table = run.named_table("summary", retention.SUMMARY_SCHEMA, LOAD_DAY)
    for day_offset in (0, 7, 7):
        retention.expire_daily_partitions(
            raw_table,
            summary_table,
            RUN_CLOCK.date() + timedelta(day_offset),
            keep_days=14,
        )
    raw_totals_df = retention.compute_daily_totals(raw_table.by_day()).withColumn(
        "held_in", F.lit("raw")
    )
    totals_df = raw_totals_df.unionByName(
        summary_table.by_day().withColumn("held_in", F.lit("summary"))
    )
    measures = ("row_count", "impressions", "click_count", "revenue")
    return totals_df.select(LOAD_DAY, "source_system", "site_tag", "held_in", *measures)


def database_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert newly modified rows into last week's mirror of the partner table."""
    run = Run(spark, data_dir)
    prior_df = run.read("partner_rows_prior")
    mirror_table = run.upsert_table("mirror", prior_df.schema)
    mirror.refresh_mirror(mirror_table, prior_df)
    outcomes_df = mirror.refresh_mirror(mirror_table, run.read("partner_rows"))
    mirror_df = mirror_table.read().select(
        "row_id",
        "site_tag",
        "salesperson",
        "impressions",
        "revenue",
        "last_updated_time",
    )
    return mirror_df.join(outcomes_df, "row_id", "left").fillna({"outcome": "kept"})


def database_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between two full snapshots of the partner table."""
    run = Run(spark, data_dir)
    return mirror.diff_snapshots(
        run.read("partner_rows_prior"), run.read("partner_rows")
    )
