"""Enforce raw table retention by rolling up expired partitions into daily totals."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.jobs.maintenance import require_same_rows
from adweir.storage.catalog import LOAD_DAY, CatalogTable

SUMMARY_SCHEMA = (
    "source_system string, site_tag string, row_count bigint, impressions bigint, "
    "click_count bigint, revenue decimal(38,9)"
)


def compute_daily_totals(history: DataFrame) -> DataFrame:
    """Count rows and sum measures by load day, source system and site tag."""
    sums = (
        F.sum(name).alias(name) for name in ("impressions", "click_count", "revenue")
    )
    groups = history.groupBy(LOAD_DAY, "source_system", "site_tag")
    return groups.agg(F.count("*").alias("row_count"), *sums)


def expire_daily_partitions(
    raw: CatalogTable, summary: CatalogTable, today: date, keep_days: int = 14
) -> None:
    """Roll up partitions dated more than `keep_days` before `today` into `summary` and drop them.

    A partition is dropped from `raw` only after its stored totals are validated against its rows,
    so the next run completes an interrupted one. Its directory is then listed by `superseded()`.
    """
    expired_days = {
        day for day in raw.days() if day < today - timedelta(days=keep_days)
    }
    if not expired_days:
        return
    summary.settle()
    missing_totals = compute_daily_totals(
        raw.by_day(expired_days.difference(summary.days()))
    )
    summary.append(
        missing_totals.hint("rebalance", LOAD_DAY), f"expired-{uuid.uuid4().hex}"
    )
    require_same_rows(
        compute_daily_totals(raw.by_day(expired_days)), summary.by_day(expired_days)
    )
    raw.drop_days(expired_days)
