"""Route decoded records to the raw, quarantine and count tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.errors import InvalidRecordError
from adweir.functions.times import get_load_timestamp, interval_seconds
from adweir.operators.counts import (
    WINDOW_SECONDS,
    count_by_tag,
    count_by_window,
    add_trigger_timestamp,
    window_end,
)
from adweir.operators.decode import LINEAGE_SCHEMA
from adweir.operators.deidentify import Deidentifier
from adweir.session import run_concurrently
from adweir.storage.catalog import Sink
from adweir.storage.tables import AppendTable, LoadId

QUARANTINE_SCHEMA = (
    "entry_id string, feed string, reason string, bad_field string, SiteTag string, "
    f"event_time timestamp_ntz, {LINEAGE_SCHEMA}, LastUpdatedTime timestamp_ntz"
)

# Records with these reasons are excluded from counts but still written to the raw table.
MISSING_TAG_REASON = "missing_tag"
LATE = "late"


def is_loadable() -> Column:
    """Return whether a classified or quarantined record is eligible for the raw table."""
    return F.col("reason").isNull() | F.col("reason").isin(MISSING_TAG_REASON, LATE)


def classify_records(
    records: DataFrame,
    feed: str,
    deidentify: Deidentifier | None = None,
    *,
    lateness_seconds: int | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """De-identify a feed's records and set `reason` on those that cannot be counted.

    A message is late if it was delivered `lateness_seconds` or more after its window ended; None
    disables this check. Original content is retained only for invalid records, and never for a
    de-identified feed, whose quarantine entries reference the input instead of copying it.
    """
    exclusion_reason = F.when(F.col("SiteTag").isNull(), MISSING_TAG_REASON)
    if lateness_seconds is not None:
        late_cutoff = window_end(
            F.col("event_time"), window_seconds
        ) + interval_seconds(lateness_seconds)
        exclusion_reason = exclusion_reason.when(
            F.col("delivered_at") >= late_cutoff, LATE
        )
    retain_content = F.lit(deidentify is None) & (F.col("reason") != LATE)
    classified_df = records.withColumns(
        {"feed": F.lit(feed), "reason": F.coalesce("reason", exclusion_reason)}
    )
    classified_df = classified_df.withColumn(
        "content", F.when(retain_content, F.col("content"))
    )
    return deidentify(classified_df) if deidentify else classified_df


@dataclass(frozen=True)
class Loader:
    """Writes classified records to existing tables. Writes are idempotent per table and load ID.

    Counts are per window, or over the whole load if `window_seconds` is None. They cover only the
    current load, so the count table holds deltas. With `fail_on_fault`, an invalid record fails the
    load before anything is written. With `arrivals`, counting is delegated to that table's consumer;
    the table receives timestamps for all records and tags for countable records only.
    """

    raw: Sink
    quarantine: Sink
    counts: Sink | None = None
    clock: datetime | None = None
    window_seconds: int | None = WINDOW_SECONDS
    fail_on_fault: bool = False
    arrivals: AppendTable | None = None

    def load(self, records: DataFrame, load_id: LoadId) -> None:
        """Write `records`. They are read up to four times, so cache or materialize them first."""
        if self.fail_on_fault:
            _raise_on_invalid_records(records)
        records = records.withColumn("LastUpdatedTime", get_load_timestamp(self.clock))
        self.raw.append(records.filter(is_loadable()), load_id)
        run_concurrently(
            self.raw.spark,
            [
                lambda: self._quarantine(records, load_id),
                lambda: self._count(records, load_id),
            ],
        )

    def _quarantine(self, records: DataFrame, load_id: LoadId) -> None:
        quarantine_df = records.filter(F.col("reason").isNotNull())
        self.quarantine.append(quarantine_df.withColumn("entry_id", F.uuid()), load_id)

    def _count(self, records: DataFrame, load_id: LoadId) -> None:
        if self.arrivals:
            countable_tag = F.when(F.col("reason").isNull(), F.col("SiteTag"))
            self.arrivals.append(records.withColumn("SiteTag", countable_tag), load_id)
        if self.arrivals or self.counts is None:
            return
        countable_df = records.filter(F.col("reason").isNull())
        if self.window_seconds is None:
            deltas_df = count_by_tag(countable_df)
        else:
            deltas_df = count_by_window(
                countable_df, window_seconds=self.window_seconds
            )
        self.counts.append(add_trigger_timestamp(deltas_df, self.clock), load_id)


def _raise_on_invalid_records(records: DataFrame) -> None:
    invalid_df = records.filter(F.col("reason") != LATE).select(
        "feed", "input_id", "position", "reason"
    )
    if row := invalid_df.first():
        position_suffix = f", record {row.position}" if row.position else ""
        raise InvalidRecordError(
            f"{row.reason} in {row.feed} input {row.input_id}{position_suffix}"
        )
