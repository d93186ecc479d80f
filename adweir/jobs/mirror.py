"""Mirror a partner's database table with incremental refreshes and full snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.times import to_epoch_micros, from_epoch_micros
from adweir.session import checkpoint_reliably
from adweir.storage.tables import LoadId, UpsertTable

# Excludes the partner's timestamp and label columns, which are overwritten on load.
COMPARED_COLUMNS = (
    "site_tag",
    "ad_type",
    "products",
    "impressions",
    "revenue",
    "salesperson",
    "salesperson_id",
    "click_count",
    "report_date",
    "remarks",
)


def refresh_mirror(
    mirror: UpsertTable,
    source: DataFrame,
    key: str = "row_id",
    ts_col: str = "last_updated_time",
) -> DataFrame:
    """Upsert source rows whose timestamp is null or at or after the mirror's watermark.

    Runs a full load if there is no watermark. The filter is pushed down to the source, which is
    read once. The new watermark is committed with the merged rows, so it is never ahead of them.
    Deletes and updates that do not advance the timestamp are missed; `diff_snapshots` finds those.

    Returns each extracted key with its `outcome`: inserted or replaced.
    """
    watermark = mirror.marks.get("stamp")
    existing_df = mirror.read()
    if watermark is not None:
        is_fresh = F.col(ts_col).isNull() | (
            F.col(ts_col) >= from_epoch_micros(F.lit(watermark))
        )
        source = source.filter(is_fresh)
    updates_df = checkpoint_reliably(source)
    max_timestamp = updates_df.agg(to_epoch_micros(F.max(ts_col))).first()[0]
    mirror.upsert(
        updates_df,
        LoadId("refresh", mirror.version + 1),
        partition=_get_key_range_partition(F.col(key)),
        merge=lambda target, updates: target.join(
            updates, key, "left_anti"
        ).unionByName(updates),
        marks={"stamp": watermark if max_timestamp is None else max_timestamp},
    )
    existing_keys = existing_df.select(key, F.lit("replaced").alias("outcome"))
    return (
        updates_df.select(key)
        .join(existing_keys, key, "left")
        .fillna({"outcome": "inserted"})
    )


def diff_snapshots(
    prior: DataFrame, current: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return a change feed with one row per `row_id` inserted, deleted or updated in `columns`."""
    old = prior.select("row_id", F.struct(*columns).alias("old"))
    new = current.select("row_id", F.struct(*columns).alias("new"))
    changed_cols = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in columns
    )
    kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )

    def compute_delta(name: str) -> Column:
        return F.zeroifnull(F.col("new")[name]) - F.zeroifnull(F.col("old")[name])

    return (
        old.join(new, "row_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "row_id",
            kind.alias("change_kind"),
            F.when(kind == "updated", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            compute_delta("impressions").alias("impressions_delta"),
            compute_delta("revenue").cast("decimal(38,9)").alias("revenue_delta"),
        )
    )


def _get_key_range_partition(key: Column) -> Column:
    """Partition by ranges of about four million keys, so recent inserts touch few partitions.

    The modulo caps the partition count, so sparse keys cannot each create their own partition.
    """
    return F.pmod(F.shiftright(key, 22), 1024)
