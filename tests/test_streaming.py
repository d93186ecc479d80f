"""Test streaming jobs batch by batch. Recreating the job for each batch also tests restarts."""

import random
from collections import Counter
from functools import partial
from operator import itemgetter
from time import monotonic

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.functions.times import get_load_timestamp, interval_seconds
from adweir.operators.counts import count_by_window
from adweir.operators.json_records import get_tagged_deliveries
from adweir.plans import sql
from adweir.session import run_concurrently
from adweir.sources.base import ParquetSource
from adweir.sources.files import WatchedFolder
from adweir.sources.replay import ReplaySource
from adweir.sources.topics import with_heartbeat
from adweir.storage.location import Location
from adweir.storage.tables import AppendTable, LoadId, UpsertTable
from adweir.streaming import alerts, panes, repeats, rollups, sessions, watermark
from adweir.streaming.heavy_hitters import HeavyHitters
from tests import awkward_tables
from tests import brute_force as slow
from tests.support import (
    ParquetStreamFolder,
    Tables,
    assert_same_rows,
    timestamp_at,
    crash_before,
    make_file_row,
    make_message,
    get_physical_plan,
    values,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamFolder(spark, tmp_path / "inbox", "bus_messages")


@pytest.fixture
def saved(tmp_path):
    return tmp_path / "checkpoint"


@pytest.fixture
def new_table(spark, tmp_path):
    def create_table(table_cls, schema):
        return table_cls.create(
            spark, tmp_path / f"table{len(list(tmp_path.iterdir()))}", schema
        )

    return create_table


def tag(name, published=0, delivered=None, message_id=0):
    return make_message(message_id, {"SiteTag": name}, published, delivered)


def test_panes_fire_as_processing_time_advances(inbox, saved, new_table):
    table = new_table(AppendTable, panes.PANE_SCHEMA)

    def run_batch(*deliveries):
        panes.DeltaPanes(table, saved).catch_up(inbox.add(*deliveries))
        return values(table.read(), "pane_index", "pane_timing", "TagCount", "fired_at")

    first = (0, "EARLY", 2, timestamp_at(2))
    second = (1, "EARLY", 1, timestamp_at(3))
    assert run_batch(tag("a", 1), tag("a", 1.999)) == []
    assert run_batch(tag("a", 2)) == [first]
    with crash_before(UpsertTable, "replace"):
        run_batch(tag("a", 29))
    assert run_batch() == [first, second]
    assert run_batch(tag("a", 5, delivered=30)) == [
        first,
        second,
        (2, "ON_TIME", 1, timestamp_at(30)),
    ]
    assert len(run_batch(tag("a", 5, delivered=6))) == 3


def test_hot_window_panes_have_microsecond_precision(inbox, saved, new_table):
    rng = random.Random(1)
    deliveries = [tag("hot", rng.randrange(29_000_000) / 1e6) for _ in range(25_000)]
    deliveries.sort(key=itemgetter("delivered_at"))
    job = panes.DeltaPanes(new_table(AppendTable, panes.PANE_SCHEMA), saved)
    job.catch_up(inbox.add(*deliveries[:22_000]))
    job.catch_up(inbox.add(*deliveries[22_000:]))
    job.drain()
    job.drain()
    assert_same_rows(job.panes.read(), slow.panes(deliveries))


def test_hot_window_is_partially_aggregated_before_shuffle(spark):
    range_df = spark.range(64_000, numPartitions=8)
    arrivals_df = range_df.selectExpr("string(id < 0) SiteTag", "64000L end", "id at")
    state_df = spark.createDataFrame([], panes._STATE_SCHEMA)
    windows_df = panes.find_firings(arrivals_df, state_df, delay=10_047)
    counts_df = panes.count_panes(arrivals_df, windows_df, clock=64_000)
    assert values(counts_df, "pane_index", "TagCount") == list(
        enumerate([10_047] * 6 + [3_718])
    )
    # Arrivals are joined and partially aggregated within each partition, before any shuffle.
    plan = get_physical_plan(counts_df)
    stage = plan[plan.index("partial_sum") : plan.index("Range")]
    assert (
        "BroadcastHashJoin" in stage and "Exchange" not in stage and "Arrow" not in plan
    )


def test_rows_written_scale_with_batch_size_not_table_size(spark, saved, new_table):
    job = rollups.WindowCounts(
        new_table(UpsertTable, rollups.WindowCounts.schema), saved
    )
    publish_time = get_load_timestamp(timestamp_at(0)) + F.col(
        "id"
    ) % 2 * interval_seconds(3600)
    for batch_id in range(20):
        batch_df = spark.range(100 * batch_id, 100 * batch_id + 100).withColumn(
            "publish_time", publish_time
        )
        job.process(
            batch_df.withColumn("SiteTag", F.col("id").cast("string")),
            LoadId("job", batch_id),
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in saved.parent.rglob("*.parquet")
    )
    assert values(job.read(), "TagCount") == [1] * 2_000 and rows_written < 3 * 2_000
    with pytest.raises(ConfigError, match="partial"):
        job.table.read()


def test_heartbeat_fires_panes_on_idle_topic(inbox, saved, new_table):
    job = panes.DeltaPanes(new_table(AppendTable, panes.PANE_SCHEMA), saved)
    query = job.start(with_heartbeat(inbox.add(tag("a"))), poll_seconds=1)
    try:
        deadline = monotonic() + 60
        while job.panes.read().isEmpty() and monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert values(job.panes.read(), "pane_timing", "TagCount") == [
        ("EARLY", 1),
        ("ON_TIME", 0),
    ]


def test_micro_batch_results_match_single_pass(spark, tmp_path, new_table):
    awkward_tables.write(tmp_path)
    tables = Tables(tmp_path)
    panes_job = panes.DeltaPanes(
        new_table(AppendTable, panes.PANE_SCHEMA), tmp_path / "panes"
    )
    silence_job = alerts.ProducerSilenceAlerts(
        new_table(AppendTable, alerts.SILENCE_SCHEMA), tmp_path / "quiet"
    )
    counts_table = new_table(AppendTable, watermark.TIMED_COUNT_SCHEMA)
    counts_job = watermark.WatermarkCounts(counts_table, tmp_path / "counts")
    source = ParquetSource(f"{tables.folder}/bus_messages.parquet")
    replay = ReplaySource(
        source, "delivered_at", Location(spark, tmp_path / "replay"), 7
    )
    stream_df = replay.stream(spark)
    for _ in replay:
        run_concurrently(
            spark,
            (
                partial(job.catch_up, stream_df)
                for job in (panes_job, silence_job, counts_job)
            ),
        )
    panes_job.drain()

    assert_same_rows(panes_job.panes.read(), slow.panes(tables["bus_messages"]))
    assert_same_rows(
        silence_job.silences(),
        tables.sql(sql.load_sql_statements()["producer_silence_alerts"]),
    )
    accepted_rows = [
        row
        for row in slow.with_watermarks(tables["bus_messages"])
        if row["overdue"] < 0
    ]
    expected = Counter((row["SiteTag"], row["window_start"]) for row in accepted_rows)
    totals = values(counts_job.totals(), "SiteTag", "window_start", "TagCount")
    assert {(site_tag, start): count for site_tag, start, count in totals} == expected


def test_watermark_closes_windows_handles_late_data_and_evicts_state(
    inbox, saved, new_table
):
    counts_table = new_table(AppendTable, watermark.TIMED_COUNT_SCHEMA)
    dropped_table = new_table(AppendTable, watermark.DROPPED_SCHEMA)

    def run_batch(*deliveries):
        job = watermark.WatermarkCounts(
            counts_table, saved, dropped=dropped_table, lateness_seconds=60
        )
        job.catch_up(inbox.add(*deliveries))
        return values(job.open_windows.read(), "window_start")

    assert run_batch(tag("a", 1), tag("a", 40)) == [timestamp_at(0), timestamp_at(30)]
    assert run_batch(tag("a", 2, delivered=599)) == [timestamp_at(0), timestamp_at(30)]
    assert counts_table.read().isEmpty()
    with crash_before(UpsertTable, "replace"):
        run_batch(
            tag("a", 3, delivered=600),
            tag("a", 31, delivered=601),
            tag("a", 90, delivered=602),
        )
    assert run_batch(tag("a", 4, delivered=1200, message_id=9)) == [timestamp_at(90)]
    assert values(counts_table.read(), "window_start", "pane_timing", "TagCount") == [
        (timestamp_at(0), "LATE", 1),
        (timestamp_at(0), "ON_TIME", 2),
        (timestamp_at(30), "ON_TIME", 2),
    ]
    assert values(dropped_table.read(), "message_id", "watermark_time") == [
        (9, timestamp_at(90))
    ]


def test_window_counts_support_native_spark_watermark(spark, inbox, saved, tmp_path):
    stream_df = get_tagged_deliveries(
        inbox.add(tag("a", 1), tag("a", 29), tag("a", 30))
    )
    events_df = stream_df.withColumn(
        "event_time", F.col("publish_time").cast("timestamp")
    )
    counts_df = count_by_window(events_df.withWatermark("event_time", "0 seconds"))
    output_path = str(tmp_path / "out")
    writer = counts_df.writeStream.trigger(availableNow=True)
    writer.start(output_path, checkpointLocation=str(saved)).awaitTermination()
    assert values(spark.read.parquet(output_path), "SiteTag", "TagCount") == [("a", 2)]


def test_redeliveries_are_deduplicated_after_batch_replay(inbox, saved, new_table):
    counts_table = new_table(UpsertTable, repeats.DistinctMessageCounts.schema)

    def run_batch(*deliveries):
        repeats.DistinctMessageCounts(counts_table, saved).catch_up(
            inbox.add(*deliveries)
        )

    run_batch(
        tag("later", 0, 2, message_id=1),
        tag("first", 0, 1, message_id=1),
        make_message(2, "{"),
    )
    # Deleting the checkpoint commit makes Spark replay a batch whose output is already stored.
    for commit_file in (saved / "progress" / "commits").iterdir():
        commit_file.unlink()
    run_batch(
        tag("again", 0, 10**6, message_id=1), tag("mended", 0, 10**6, message_id=2)
    )
    run_batch(tag("first", 0, 10**7, message_id=3))
    totals_df = repeats.DistinctMessageCounts(counts_table, saved).read()
    assert values(totals_df, "SiteTag", "TagCount") == [("first", 2)]


def test_late_message_merges_sessions_across_hour_boundary(inbox, saved, new_table):
    table = new_table(UpsertTable, sessions.SESSION_SCHEMA)

    def run_batch(*publish_times):
        job = sessions.TagSessions(table, saved)
        job.catch_up(
            inbox.add(*(tag("a", publish_time) for publish_time in publish_times))
        )
        return values(job.read(), "session_start", "session_end", "TagCount")

    old_session = (timestamp_at(-5000), timestamp_at(-5000), 1)
    assert run_batch(-5000, 3580, 3640) == [
        old_session,
        (timestamp_at(3580), timestamp_at(3580), 1),
        (timestamp_at(3640), timestamp_at(3640), 1),
    ]
    assert run_batch(3610) == [old_session, (timestamp_at(3580), timestamp_at(3640), 3)]
    assert len(table.latest_partitions) == 1
    assert run_batch(3670.000001)[-1] == (
        timestamp_at(3670.000001),
        timestamp_at(3670.000001),
        1,
    )


def test_top_tags_are_updated_after_crash_between_table_writes(inbox, saved, new_table):
    counts_table = new_table(UpsertTable, rollups.TopTags.schema)
    top_tags_table = new_table(UpsertTable, rollups.TopTags.leader_schema)

    def run_batch(*deliveries):
        rollups.TopTags(counts_table, top_tags_table, saved, places=1).catch_up(
            inbox.add(*deliveries)
        )
        return values(top_tags_table.read(), "window_start", "SiteTag", "window_share")

    assert run_batch(tag("b"), tag("a"), tag("c", 3600)) == [
        (timestamp_at(0), "a", 0.5),
        (timestamp_at(3600), "c", 1.0),
    ]
    with crash_before(top_tags_table, "replace"):
        run_batch(tag("b"), tag("b"))
    assert run_batch() == [(timestamp_at(0), "b", 0.75), (timestamp_at(3600), "c", 1.0)]


def test_sliding_counts_accumulate_across_batches(inbox, saved, new_table):
    counts_table = new_table(UpsertTable, rollups.SlidingCounts.schema)
    for publish_time in (30, 0):
        job = rollups.SlidingCounts(counts_table, saved, steps=2)
        job.catch_up(inbox.add(tag("a", publish_time)))
    expected = [(timestamp_at(-30), 1), (timestamp_at(0), 2), (timestamp_at(30), 1)]
    assert values(job.read(), "window_start", "TagCount") == expected


def test_totals_are_seeded_once_across_restarts(spark, inbox, saved, new_table):
    totals_table = new_table(UpsertTable, rollups.TagTotals.schema)
    seed_df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("z", 0)], "site_tag string, tag_count bigint"
    )
    for publish_time in (9, 3):
        job = rollups.TagTotals(totals_table, saved)
        job.seed(seed_df)
        job.catch_up(inbox.add(tag("a", publish_time)))
    assert values(job.read(), *totals_table.schema.names) == [
        ("a", 12, timestamp_at(9)),
        ("z", 0, None),
    ]


def test_older_version_does_not_overwrite_newer_version(
    spark, tmp_path, saved, new_table
):
    history_source = ParquetStreamFolder(spark, tmp_path / "history", "ad_history")
    current_table = new_table(UpsertTable, rollups.CurrentVersions.schema)
    for insert_id, updated_time, impressions in [(2, 20, 7), (3, 20, None), (9, 10, 5)]:
        version = {
            "insert_id": insert_id,
            "last_updated_time": timestamp_at(updated_time),
            "impressions": impressions,
        }
        job = rollups.CurrentVersions(current_table, saved)
        job.catch_up(history_source.add(version))
    assert values(job.read(), "insert_id", "impressions", "first_loaded") == [
        (3, None, timestamp_at(10))
    ]


def test_new_tag_alerts_once(spark, inbox, saved, new_table):
    table = new_table(AppendTable, alerts.NEW_TAG_SCHEMA)
    history_df = spark.createDataFrame([("known",), (None,)], "site_tag string")
    for batch in (
        [tag("known"), tag("new", message_id=5), tag("new", message_id=4)],
        [tag("new", 9)],
    ):
        alerts.NewTagAlerts(table, history_df, saved).catch_up(inbox.add(*batch))
    assert values(table.read(), "SiteTag", "message_id") == [("new", 4)]


def test_silence_alert_fires_once_before_producer_resumes(inbox, saved, new_table):
    events_table = new_table(AppendTable, alerts.SILENCE_SCHEMA)

    def run_batch(publish_time, producer=None):
        job = alerts.ProducerSilenceAlerts(events_table, saved)
        job.catch_up(inbox.add(make_message(0, "", publish_time, producer=producer)))
        return values(events_table.read(), "alert_at", "resumed_at")

    assert run_batch(0, "edge") == run_batch(120) == []
    with crash_before(UpsertTable, "replace"):
        run_batch(121)
    assert run_batch(122) == run_batch(300) == [(timestamp_at(120), None)]
    assert run_batch(400, "edge") == [
        (timestamp_at(120), None),
        (timestamp_at(120), timestamp_at(400)),
    ]


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(spark, inbox, saved):
    batches = [
        [f"rare-{n}-{k}" for k in range(60)] * 2 + ["steady"] * 20 for n in range(4)
    ]
    batches[-1] += ["burst"] * 70
    for batch in batches:
        job = HeavyHitters(spark, saved, counters=20)
        job.catch_up(inbox.add(*map(tag, batch)))
        assert job.summary.read().count() <= 20
    exact_counts = Counter(sum(batches, []))
    report_rows = values(
        job.report(share=0.1), "SiteTag", "approx_count", "total_count"
    )
    assert [row[0] for row in report_rows] == ["burst", "steady"]
    for site_tag, estimate, total in report_rows:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[site_tag] - estimate <= total / 21
        )


def test_duplicate_files_are_excluded_from_load_folder(
    spark, tmp_path, saved, new_table
):
    file_source = ParquetStreamFolder(spark, tmp_path / "files", "csv_files")
    ledger_table = new_table(AppendTable, repeats.LEDGER_SCHEMA)

    def run_batch(*file_rows):
        repeats.DuplicateFileFilter(ledger_table, tmp_path / "load", saved).catch_up(
            file_source.add(*file_rows)
        )

    with crash_before(repeats, "drop_files"):
        run_batch(make_file_row(5, b"x"), make_file_row(4, b"x"))
    run_batch(
        make_file_row(1, b"x", arrived=-1), make_file_row(2, b"y", arrived=0.000001)
    )
    assert values(ledger_table.read(), "file_id", "original_file_id") == [
        (1, 4),
        (2, 2),
        (4, 4),
        (5, 4),
    ]
    deduplicated_df = WatchedFolder(f"{tmp_path}/load/*").read(spark)
    expected = [(2, timestamp_at(0.000001), b"y"), (4, timestamp_at(0), b"x")]
    assert values(deduplicated_df, "file_id", "arrived_at", "file_bytes") == expected
