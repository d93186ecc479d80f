"""Correct the counts of closed windows with late-arriving events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.jobs.loader import LATE
from adweir.operators.counts import (
    WINDOW_SECONDS,
    count_by_window,
    add_trigger_timestamp,
)
from adweir.storage.catalog import Sink
from adweir.storage.location import AnyPath
from adweir.storage.tables import LoadId
from adweir.streaming.base import StreamJob


class LateRepair(StreamJob):
    """Streams the ingest job's quarantine and appends deltas that count each late event once.

    This makes the count table consistent with the raw table without scanning the raw table.
    """

    def __init__(
        self,
        counts: Sink,
        checkpoint: AnyPath,
        *,
        window_seconds: int = WINDOW_SECONDS,
        clock: datetime | None = None,
    ) -> None:
        super().__init__(counts.spark, checkpoint)
        self.counts = counts
        self.window_seconds = window_seconds
        self.clock = clock

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("reason") == LATE).select("SiteTag", "event_time")

    def process(self, batch: DataFrame, load_id: LoadId) -> None:
        deltas = count_by_window(batch, window_seconds=self.window_seconds)
        self.counts.append(add_trigger_timestamp(deltas, self.clock), load_id)
