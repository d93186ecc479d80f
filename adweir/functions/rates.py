"""Per-impression rate metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_per_impression(amount: Column, impressions: Column) -> Column:
    """Return `amount` per impression as a double, or null unless `impressions` is positive."""
    return F.when(impressions > 0, amount.cast("double") / impressions)


def rate_per_thousand(amount: Column, impressions: Column) -> Column:
    """Return `amount` per 1,000 impressions as a double, or null unless `impressions` is positive."""
    return rate_per_impression(amount.cast("double") * 1000, impressions)


def compute_rounded_rpm(revenue: Column, impressions: Column) -> Column:
    """Compute revenue per 1,000 impressions (RPM), rounded half up to four decimal places.

    `impressions` must be positive. Decimal division already rounds, and double rounding can put the
    last digit off by one. To avoid this, revenue is split into an evenly divisible part and a
    remainder, which determines the rounding direction.
    """
    step = F.expr("0.0001BD")
    revenue_per_step = impressions * F.expr("0.0000001BD")
    remainder = F.abs(revenue) % revenue_per_step
    truncated = ((F.abs(revenue) - remainder) / impressions).cast(
        "decimal(36,7)"
    ) * 1000
    rounded = F.when(remainder * 2 >= revenue_per_step, truncated + step).otherwise(
        truncated
    )
    return F.when(revenue < 0, rounded * -1).otherwise(rounded).cast("decimal(38,4)")
