"""Batch maintenance jobs for the raw table.

These jobs use the history table's column names: `insert_id`, `event_time` and those in
`adweir.schema.COLUMN_OF_FIELD`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.errors import ConfigError, ImbalanceError
from adweir.operators.counts import count_by_window, add_trigger_timestamp
from adweir.operators.deidentify import reencrypt, tokenize_clear_values
from adweir.operators.lookup import join_lookup
from adweir.schema import FieldList
from adweir.session import cached
from adweir.storage.catalog import LOAD_DAY, CatalogTable, Sink
from adweir.storage.tables import AppendTable

SELLER_COLUMNS = ("salesperson", "salesperson_id")


def compact(
    table: Sink, time_column: str | None = None, rows_per_file: int = 2_000_000
) -> None:
    """Compact the small files from streaming appends into as few files as each day requires.

    For catalog tables, only day partitions with new loads are read, with no shuffle. Path-based
    tables are repartitioned by the date of `time_column`, with one task per output file. The new
    files are committed only after their row count and checksum are verified against the originals.
    """
    if isinstance(table, CatalogTable):
        table.merge_files(
            table.days_with_new_loads(), rows_per_file, verify=require_same_rows
        )
        return
    load_day = F.col(time_column).cast("date")
    day_key = F.xxhash64(load_day).alias("_day")
    file_counts_df = (
        table.read()
        .groupBy(day_key)
        .agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    )
    file_ranges_df = file_counts_df.withColumn(
        "_last", F.sum("_files").over(Window.orderBy("_day")) - 1
    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        # File path and row index distinguish duplicate rows and are stable across task retries.
        location_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
            "_place"
        )
        joined_df = join_lookup(
            df.select("*", day_key, location_hash), file_ranges_df, ["_day"], "left"
        )
        # Use explicit partition IDs, since hashing would give some tasks several files and others none.
        partition_id = F.col("_last") - F.pmod("_place", "_files")
        return joined_df.repartitionById(num_files, partition_id.cast("int"))

    with cached(file_ranges_df):
        if num_files := file_ranges_df.agg(F.sum("_files")).first()[0]:
            table.rewrite(
                repartition_by_file,
                partition_by={LOAD_DAY: load_day},
                verify=require_same_rows,
            )


def evolve_schema(table: CatalogTable, fields: FieldList) -> None:
    """Add new optional columns from `fields` to the table and reject any other schema change."""
    current_types = {column.name: column.dataType for column in table.schema}
    target_types = {column.name: column.dataType for column in fields.struct}
    if incompatible_columns := [
        name for name in current_types if target_types.get(name) != current_types[name]
    ]:
        raise ConfigError(f"the field list drops or retypes {incompatible_columns}")
    new_fields = fields.without(*current_types)
    if required_columns := [field.name for field in new_fields if field.required]:
        raise ConfigError(
            f"earlier rows have no value for the required fields {required_columns}"
        )
    if new_fields.names:
        table.add_columns(new_fields.struct)


def tokenize_history(
    table: Sink, key: str, columns: Sequence[str] = SELLER_COLUMNS
) -> None:
    """Tokenize seller values that earlier loads stored in plaintext. Safe to interrupt and rerun.

    Plaintext values remain on disk until the table's `superseded()` directories are removed.
    """
    table.rewrite(
        partial(tokenize_clear_values, columns=columns, key=key),
        verify=partial(require_same_rows, ignoring=columns),
    )


def rotate_key(table: Sink, columns: Sequence[str], old_key: str, new_key: str) -> None:
    """Re-encrypt `columns`. A wrong key or tampered value raises and leaves the table unchanged."""
    table.rewrite(
        partial(reencrypt, columns=columns, old_key=old_key, new_key=new_key),
        verify=partial(require_same_rows, ignoring=columns),
    )


def recount_windows(
    history_df: DataFrame, count_table: AppendTable, clock: datetime | None = None
) -> None:
    """Overwrite `count_table` with exact counts per tag and window, including late-arriving rows."""
    counts_df = count_by_window(history_df.withColumnRenamed("site_tag", "SiteTag"))
    count_table.rewrite(lambda _: add_trigger_timestamp(counts_df, clock))


def deduplicate_history(history_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load ID and time, keeping the earliest with a `copies` count.

    Uses an aggregation instead of a ranking window so duplicates are combined before the shuffle.
    """
    load_columns = ("last_updated_time", "insert_id")
    data_columns = [name for name in history_df.columns if name not in load_columns]
    # This sort-based aggregation is much faster when the leading key has high cardinality.
    deduplicated_df = history_df.groupBy(F.xxhash64(*data_columns), *data_columns).agg(
        F.min(F.struct(*load_columns)).alias("first"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("*", "first.*").select(*history_df.columns, "copies")


def write_deduplicated_history(
    history_df: DataFrame, target_table: AppendTable
) -> None:
    """Overwrite `target_table` with the history, deduplicating retried inserts and repeated snapshots."""
    target_table.rewrite(lambda _: deduplicate_history(history_df))


def require_same_rows(
    before: DataFrame, after: DataFrame, ignoring: Sequence[str] = ()
) -> None:
    """Raise unless both DataFrames have the same row count and order-independent checksum.

    For string columns in `ignoring`, only check that nulls and empty strings are preserved.
    """
    checksum_columns = (
        F.col(name) == "" if name in ignoring else F.col(name)
        for name in before.columns
    )
    checksum = F.xxhash64(*checksum_columns)
    signed_df = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    row_count_diff, checksum_diff = signed_df.agg(
        F.sum("_sign"), F.sum(checksum.cast("decimal(20,0)") * F.col("_sign"))
    ).first()
    if row_count_diff or checksum_diff:
        raise ImbalanceError(
            f"the rewrite changes the table's content (row difference {row_count_diff})"
        )
