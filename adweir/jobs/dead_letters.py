"""Replay dead-letter messages with lenient JSON parsing."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweir.functions.times import get_load_timestamp
from adweir.jobs.loader import is_loadable
from adweir.operators.decode import MESSAGE_LABEL, decode_messages
from adweir.schema import FieldList
from adweir.storage.catalog import LOAD_DAY, CatalogTable, Sink
from adweir.storage.tables import AppendTable

REPLAY_WRITER = "replay"


def build_recovered_schema(fields: FieldList) -> StructType:
    """Build the schema of the recovered records table written by `replay_dead_letters`."""
    id_schema = StructType.fromDDL("entry_id string, message_id bigint")
    return StructType([*id_schema, *fields.struct])


def replay_dead_letters(
    dead_letter_table: Sink,
    recovered_table: AppendTable,
    raw_table: Sink,
    fields: FieldList,
    *,
    label: str = MESSAGE_LABEL,
    clock: datetime | None = None,
) -> None:
    """Move messages rejected only for unquoted keys, single quotes or duplicate keys to `raw_table`.

    Replay is idempotent: `recovered_table` is written first and drives the updates to the other two
    tables, so the next run completes an interrupted one without loading any entry twice. Do not run
    replays concurrently. De-identified messages are skipped because their payloads were not stored.
    """
    pending_df = (
        dead_letter_table.read()
        .filter((F.col("feed") == "messages") & ~is_loadable())
        .join(recovered_table.read(), "entry_id", "left_anti")
    )
    messages_df = pending_df.select(
        F.col("input_id").alias("message_id"),
        F.col("entry_id").alias("input_name"),
        F.col("event_time").alias("publish_time"),
        F.col("content").alias("payload"),
    )
    valid_df = decode_messages(messages_df, fields, label, lenient=True).filter(
        F.col("reason").isNull()
    )
    recovered_df = valid_df.withColumnsRenamed(
        {"input_id": "message_id", "input_name": "entry_id"}
    )
    recovered_table.append(
        recovered_df.withColumn("LastUpdatedTime", get_load_timestamp(clock)),
        f"{REPLAY_WRITER}-{uuid.uuid4().hex}",
    )

    for load_name in recovered_table.loads.names():
        raw_table.append(recovered_table.read_loads([load_name]), load_name)
    _delete_recovered_entries(
        dead_letter_table, recovered_table.read().select("entry_id")
    )


def _delete_recovered_entries(
    dead_letter_table: Sink, recovered_ids_df: DataFrame
) -> None:
    """Delete recovered entries. For catalog tables, only affected day partitions are rewritten."""
    rewrite_kwargs = {}
    if isinstance(dead_letter_table, CatalogTable):
        days_df = (
            dead_letter_table.by_day()
            .join(recovered_ids_df, "entry_id", "left_semi")
            .select(LOAD_DAY)
            .distinct()
        )
        rewrite_kwargs["days"] = [day for [day] in days_df.collect()]
    dead_letter_table.rewrite(
        lambda df: df.join(recovered_ids_df, "entry_id", "left_anti"), **rewrite_kwargs
    )
