"""Windowed counts emitted as deltas, with early firings and a final firing at the window end.

Terminology follows Akidau et al., PVLDB 8(12), 2015: a pane is one firing of a window and contains
only the rows since the previous firing (discarding mode).

Each firing depends on the previous one, but only through the arrival timestamps. These are
aggregated into a bounded-size bitmap per window, which determines the window's few firing times.
Rows are then counted with map-side aggregation, so a hot tag's rows are never shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    floor_time,
    from_epoch_micros,
    interval_seconds,
)
from adweir.operators.counts import WINDOW_SECONDS, window_end
from adweir.operators.json_records import extract_site_tags
from adweir.operators.lookup import join_lookup
from adweir.session import cached
from adweir.storage.catalog import Sink
from adweir.storage.location import AnyPath
from adweir.storage.tables import LoadId
from adweir.streaming.base import StreamJob

PANE_SCHEMA = (
    "SiteTag string, window_start timestamp_ntz, pane_index bigint, pane_timing string, "
    "TagCount bigint, fired_at timestamp_ntz"
)
# Rows with a null tag are not counted, but still advance their feed's high-water mark.
ARRIVAL_SCHEMA = (
    "feed string, SiteTag string, event_time timestamp_ntz, delivered_at timestamp_ntz"
)

# Times are epoch microseconds. A row with a non-null `at` is an arrival buffered until the clock
# reaches it. Any other row is a window's open pane, which fires at `due`.
_STATE_SCHEMA = "SiteTag string, end bigint, at bigint, pane_index bigint, TagCount bigint, due bigint"
_WINDOW_KEY = ["SiteTag", "end"]
# Each window's bitmap is split into spans of one bigint, with one bit per microsecond.
_SPAN_MICROS = 64

# A window's firing times: each is `delay` after the first arrival not covered by an earlier firing.
_FIRING_TIMES_SQL = """
aggregate(spans, array_compact(array(due)), (dues, span) -> transform(
    array(CASE WHEN size(dues) = 0 OR element_at(dues, -1) <= span.start THEN span.instants
               WHEN element_at(dues, -1) >= span.start + 64 THEN 0L
               ELSE span.instants & shiftleft(-1L, int(element_at(dues, -1) - span.start)) END),
    unfired -> if(unfired = 0, dues, array_append(dues, span.start + {delay} + if(
        shiftleft(unfired, 1) = 0, 63, bit_count(~unfired & (unfired - 1)))))
)[0])
"""


class FeedPanes(StreamJob):
    """Appends EARLY and ON_TIME panes per tag and window, from a stream of `ARRIVAL_SCHEMA`.

    The earliest pending arrival schedules a firing `delay_seconds` later. Arrivals at or after the
    window end are dropped. The clock is the minimum `delivered_at` high-water mark across `feeds`,
    and rows ahead of it are buffered. The output is therefore independent of feed interleaving and
    batch boundaries, provided each feed is ordered. The clock is monotonic: a late row is treated
    as arriving at the current clock time.
    """

    def __init__(
        self,
        panes: Sink,
        checkpoint: AnyPath,
        feeds: Sequence[str] = (),
        *,
        window_seconds: int = WINDOW_SECONDS,
        delay_seconds: float = 1,
    ) -> None:
        super().__init__(panes.spark, checkpoint)
        self.panes = panes
        self.feeds = feeds
        self.window_seconds = window_seconds
        self.delay = max(round(delay_seconds * MICROS_PER_SECOND), _SPAN_MICROS)
        self.state = self._state_table(_STATE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "feed",
            "SiteTag",
            to_epoch_micros(window_end(F.col("event_time"), self.window_seconds)).alias(
                "end"
            ),
            to_epoch_micros(F.coalesce("delivered_at", "event_time")).alias("at"),
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        if self.state.has_load(load_id):
            return
        with cached(batch_df):
            feed_progress = self.state.marks.get("reached", {})
            for feed, latest in batch_df.groupBy("feed").agg(F.max("at")).collect():
                feed_progress = feed_progress | {
                    feed: max(latest, feed_progress.get(feed, latest))
                }
            feed_times = [
                feed_progress.get(feed) for feed in self.feeds or feed_progress
            ]
            clock = None if None in feed_times else min(feed_times, default=None)
            self._fire(load_id, batch_df.drop("feed"), clock, feed_progress)

    def drain(self) -> None:
        """Advance the clock to close all open windows, as if the input had ended."""
        state_df = self.state.read()
        max_window_end = state_df.agg(F.max("end")).first()[0]
        if max_window_end is not None:
            empty_df = state_df.select(*_WINDOW_KEY, "at").limit(0)
            load_id = self.state.next_load("drain")
            self._fire(load_id, empty_df, max_window_end, self.state.marks["reached"])

    def unfired(self) -> int:
        """Return the number of ingested rows not yet emitted in a pane."""
        return (
            self.state.read().agg(F.sum(F.coalesce("TagCount", F.lit(1)))).first()[0]
            or 0
        )

    def _fire(
        self,
        load_id: LoadId,
        batch_df: DataFrame,
        clock: int | None,
        feed_progress: dict,
    ) -> None:
        state_df = self.state.read()
        prev_clock = self.state.marks.get("clock")
        clock = max(
            (time for time in (clock, prev_clock) if time is not None), default=None
        )
        arrivals_df = (
            batch_df.withColumn("at", F.greatest("at", F.lit(prev_clock)))
            .filter("SiteTag IS NOT NULL AND at < end")
            .union(state_df.select(*batch_df.columns).filter("at IS NOT NULL"))
        )
        is_due = F.coalesce(F.col("at") <= F.lit(clock), F.lit(False))
        with cached(
            find_firings(arrivals_df.filter(is_due), state_df, self.delay)
        ) as windows_df:
            with cached(
                count_panes(arrivals_df.filter(is_due), windows_df, clock)
            ) as panes_df:
                self.panes.append(
                    self._described(panes_df.filter("pane_timing IS NOT NULL")), load_id
                )
                open_panes_df = panes_df.filter("pane_timing IS NULL")
                new_state_df = open_panes_df.unionByName(
                    arrivals_df.filter(~is_due), allowMissingColumns=True
                )
                self.state.replace(
                    new_state_df,
                    load_id,
                    marks={"clock": clock, "reached": feed_progress},
                )

    def _described(self, fired_df: DataFrame) -> DataFrame:
        end = from_epoch_micros(F.col("end"))
        fired_at = from_epoch_micros(F.least("due", "end"))
        return fired_df.withColumns(
            {
                "window_start": end - interval_seconds(self.window_seconds),
                "window_end": end,
                "fired_at": fired_at,
                "LastUpdatedTimestamp": floor_time(fired_at, 1),
            }
        )


class DeltaPanes(FeedPanes):
    """Emits panes for a single message stream. On a live topic, use `with_heartbeat`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_cols = {"feed": F.lit("messages"), "event_time": F.col("publish_time")}
        return super().prepare(extract_site_tags(stream).withColumns(arrival_cols))


def find_firings(arrivals_df: DataFrame, state_df: DataFrame, delay: int) -> DataFrame:
    """Return each window's stored open pane (index and count) and firing times (`dues`).

    The firing times start with that pane.
    """
    offset = F.pmod("at", F.lit(_SPAN_MICROS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
    spans_df = arrivals_df.groupBy(
        *_WINDOW_KEY, (F.col("at") - offset).alias("start")
    ).agg(F.bit_or(bit).alias("instants"))
    span = F.when(F.col("start").isNotNull(), F.struct("start", "instants"))
    return (
        spans_df.unionByName(state_df.filter("at IS NULL"), allowMissingColumns=True)
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.max("due").alias("due"),
            F.zeroifnull(F.max("pane_index")).alias("first_index"),
            F.zeroifnull(F.max("TagCount")).alias("unfired"),
        )
        .withColumn("dues", F.expr(_FIRING_TIMES_SQL.format(delay=delay)))
        .drop("spans", "due")
    )


def count_panes(
    arrivals_df: DataFrame, windows_df: DataFrame, clock: int | None
) -> DataFrame:
    """Count rows per pane up to `clock`. An open window's last pane has a null `pane_timing`."""

    def count_firings_until(time: Column) -> Column:
        return F.size(F.filter("dues", lambda firing_time: firing_time <= time))

    def build_pane_cols(offset: Column, count: Column) -> list[Column]:
        timing = F.when(offset < last_offset, "EARLY").when(
            F.col("end") <= F.lit(clock), "ON_TIME"
        )
        return [
            *_WINDOW_KEY,
            (F.col("first_index") + offset).alias("pane_index"),
            timing.alias("pane_timing"),
            F.get("dues", offset).alias("due"),
            count.alias("TagCount"),
        ]

    last_offset = count_firings_until(F.least(F.lit(clock), F.col("end") - 1))
    stored_pane = build_pane_cols(F.lit(0), F.col("unfired"))
    last_pane = build_pane_cols(last_offset, F.lit(0))
    return (
        join_lookup(arrivals_df, windows_df, _WINDOW_KEY)
        .select(build_pane_cols(count_firings_until(F.col("at")), F.lit(1)))
        .union(
            windows_df.select(
                F.inline(F.array(F.struct(stored_pane), F.struct(last_pane)))
            )
        )
        .groupBy(*_WINDOW_KEY, "pane_index", "pane_timing", "due")
        .agg(F.sum("TagCount").alias("TagCount"))
    )
