from collections import Counter
from contextlib import suppress
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import DataFrameWriter

from adweir.operators.decode import API_LABEL, DATABASE_LABEL
from adweir.plans import loading
from tests import awkward_tables
from tests import brute_force as slow
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_multi_source_ingest(spark, tables):
    assert_same_rows(
        loading.multi_source_ingest(spark, tables.folder), slow.get_raw_rows(tables)
    )


def test_multi_source_tag_counts(spark, tables):
    on_time = [
        slow.message_record(m) for m in tables["bus_messages"] if not slow.is_late(m)
    ]
    records = slow.parse_feed_records(tables) | {"messages": on_time}
    rows = [row for feed in records.values() for row in slow.filter_accepted(feed)]
    expected = slow.window_counts(rows, LastUpdatedTimestamp=slow.RUN_CLOCK)
    assert_same_rows(loading.multi_source_tag_counts(spark, tables.folder), expected)


def test_multi_source_delta_panes(spark, tables):
    tagged_rows = [row for row in slow.arrivals(tables) if row["SiteTag"] is not None]
    expected = list(slow.compute_panes(tagged_rows))
    for pane in expected:
        pane["window_end"] = pane["window_start"] + slow.WINDOW
        pane["LastUpdatedTimestamp"] = pane.pop("fired_at").replace(microsecond=0)
    assert_same_rows(loading.multi_source_delta_panes(spark, tables.folder), expected)


def test_catalog_table_ingest(spark, tables):
    entries = [
        ("raw", row["last_updated_time"], row["site_tag"], 1, row["revenue"])
        for row in tables["ad_history"]
    ]
    entries += [
        (
            "counts",
            row["last_updated_timestamp"],
            row["site_tag"],
            row["tag_count"],
            None,
        )
        for row in tables["tag_count_log"]
    ]
    for row in slow.arrivals(tables):
        entries.append(("raw", slow.RUN_CLOCK, row["SiteTag"], 1, row["Revenue"]))
        if row["SiteTag"] is not None and not slow.is_late(row):
            entries.append(("counts", slow.RUN_CLOCK, row["SiteTag"], 1, None))
    groups = slow.group_rows(
        entries, lambda entry: (entry[0], entry[1].date(), entry[2])
    )
    expected = [
        dict(zip(("table_kind", "load_day", "SiteTag"), key))
        | {"total": slow.total(rows, 3), "revenue": slow.total(rows, 4)}
        for key, rows in groups.items()
    ]
    assert_same_rows(loading.catalog_table_ingest(spark, tables.folder), expected)


def test_catalog_table_ingest_compacts_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    awkward_tables.write(tmp_path)
    loading.catalog_table_ingest(spark, str(tmp_path))
    for table in ("raw", "counts"):
        rewrites = [plan for plan in plans if f"_{table}[" in plan]
        assert rewrites and not any(
            "Exchange" in plan or "Sort" in plan for plan in rewrites
        )


def test_catalog_table_ingest_loads_history_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        # With fewer concurrent writers than day partitions, Spark sorts a task's rows to write them.
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writes.append(
            (
                " ".join(writer._df.inputFiles()),
                get_physical_plan(writer._df),
                max_writers,
            )
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    awkward_tables.write(tmp_path)
    loading.catalog_table_ingest(spark, str(tmp_path))
    for table in ("ad_history", "tag_count_log"):
        [(_, plan, max_writers)] = [
            write for write in writes if f"/{table}.parquet" in write[0]
        ]
        assert "Exchange" not in plan and "Sort" not in plan and max_writers > 31


def test_ingest_relaunch_snapshots(spark, tables):
    first_run_time = slow.RUN_CLOCK - timedelta(hours=1)
    prior_snapshot = map(slow.database_record, tables["partner_rows_prior"])
    rows = [
        row | {"LastUpdatedTime": first_run_time, "late": False}
        for row in prior_snapshot
    ]
    for row in slow.arrivals(tables):
        load_time = (
            first_run_time if row["delivered_at"] < first_run_time else slow.RUN_CLOCK
        )
        for run_time in (
            (first_run_time, slow.RUN_CLOCK) if row["feed"] == "api" else [load_time]
        ):
            rows.append(row | {"LastUpdatedTime": run_time, "late": slow.is_late(row)})
    groups = slow.group_rows(rows, itemgetter("SiteTag", "LastUpdatedTime"))
    expected = [
        {
            "SiteTag": tag,
            "LastUpdatedTime": run_time,
            "row_count": len(group),
            "snapshot_rows": sum(
                row["SourceSystem"] in (API_LABEL, DATABASE_LABEL) for row in group
            ),
            "revenue": slow.total(group, "Revenue"),
            "TagCount": sum(tag is not None and not row["late"] for row in group),
        }
        for (tag, run_time), group in groups.items()
    ]
    assert_same_rows(loading.ingest_relaunch_snapshots(spark, tables.folder), expected)


def test_ingest_schema_migration(spark, tables):
    new_fields = {"Currency": "STRING", "Viewable": "INTEGER", "ServedAt": "TIMESTAMP"}
    expected = []
    for delivery in tables["bus_messages"]:
        if isinstance(row := slow.message_record(delivery), dict):
            is_pre_migration = delivery["delivered_at"] < slow.RUN_CLOCK - timedelta(
                hours=1
            )
            payload = {} if is_pre_migration else slow.parse_json(delivery["payload"])
            with suppress(ValueError):
                expected.append(
                    row
                    | {
                        n: slow.cast_value(payload.get(n), new_fields[n])
                        for n in new_fields
                    }
                )
    assert_same_rows(loading.ingest_schema_migration(spark, tables.folder), expected)


def test_late_window_repair(spark, tables):
    rows = slow.filter_accepted(map(slow.message_record, tables["bus_messages"]))
    expected = slow.window_counts(rows, LastUpdatedTimestamp=slow.RUN_CLOCK)
    assert_same_rows(loading.late_window_repair(spark, tables.folder), expected)


def test_multi_source_batch_load(spark, tables):
    counts = Counter(
        row["SiteTag"]
        for row in slow.get_raw_rows(tables)
        if row["SiteTag"] is not None
    )
    expected = [
        {"SiteTag": tag, "TagCount": n, "LastUpdatedTimestamp": slow.RUN_CLOCK}
        for tag, n in counts.items()
    ]
    assert_same_rows(loading.multi_source_batch_load(spark, tables.folder), expected)


def test_api_snapshot_ingest(spark, tables):
    expected = slow.filter_accepted(slow.parse_feed_records(tables)["api"])
    assert_same_rows(loading.api_snapshot_ingest(spark, tables.folder), expected)


def test_message_stream_ingest(spark, tables):
    expected = slow.filter_accepted(slow.parse_feed_records(tables)["messages"])
    assert_same_rows(loading.message_stream_ingest(spark, tables.folder), expected)


def test_csv_watch_ingest(spark, tables):
    expected = slow.filter_accepted(slow.parse_feed_records(tables)["csv"])
    assert_same_rows(loading.csv_watch_ingest(spark, tables.folder), expected)


def test_compressed_archive_backfill(spark, tables):
    records = [
        r
        for file in tables["csv_archives"]
        for r in slow.parse_csv_records(slow.decompress_file(file))
    ]
    assert_same_rows(
        loading.compressed_archive_backfill(spark, tables.folder),
        slow.filter_accepted(records),
    )


def test_ingest_restart_recovery(spark, tables):
    first_run_time = slow.RUN_CLOCK - timedelta(hours=1)
    feeds = slow.parse_feed_records(tables)
    loaded = [(row, True) for row in feeds["api"] + feeds["database"]]
    loaded += [
        (slow.message_record(m), m["delivered_at"] < first_run_time)
        for m in tables["bus_messages"]
    ]
    loaded += [
        (r, f["arrived_at"] < first_run_time)
        for f in tables["csv_files"]
        for r in slow.parse_csv_records(f)
    ]
    rows = [
        row | {"LastUpdatedTime": first_run_time if in_first_run else slow.RUN_CLOCK}
        for row, in_first_run in loaded
        if isinstance(row, dict)
    ]
    expected = [
        {
            "SourceSystem": source,
            "LastUpdatedTime": run_time,
            "row_count": len(group),
            "tagged_rows": sum(row["SiteTag"] is not None for row in group),
            "revenue": slow.total(group, "Revenue"),
        }
        for (source, run_time), group in slow.group_rows(
            rows, itemgetter("SourceSystem", "LastUpdatedTime")
        ).items()
    ]
    assert_same_rows(loading.ingest_restart_recovery(spark, tables.folder), expected)


def test_file_to_topic_relay(spark, tables):
    expected = [
        {
            "payload_text": message["payload"].decode(),
            "payload_bytes": len(message["payload"]),
            "attribute_count": 0,
        }
        for message in slow.get_relayed_messages(tables)
    ]
    assert_same_rows(loading.file_to_topic_relay(spark, tables.folder), expected)


def test_relay_ingest_counts(spark, tables):
    expected = slow.window_counts(
        slow.filter_accepted(
            map(slow.message_record, slow.get_relayed_messages(tables))
        )
    )
    for row in expected:
        del row["window_end"]
    assert_same_rows(loading.relay_ingest_counts(spark, tables.folder), expected)


def test_publish_batches(spark, tables):
    result_df = loading.publish_batches(spark, tables.folder)
    expected = [
        {
            "file_id": message["file_id"],
            "line_no": message["line_no"],
            "payload_bytes": len(message["payload"]),
        }
        for message in slow.get_relayed_messages(tables)
    ]
    assert_same_rows(result_df.drop("batch_id"), expected)
    batches = slow.group_rows(collect_rows(result_df), itemgetter("batch_id"))
    assert None not in batches
    for batch in batches.values():
        assert len(batch) <= 1000
        assert len(batch) == 1 or slow.total(batch, "payload_bytes") <= 100_000
    total_bytes = slow.total(expected, "payload_bytes") or 0
    assert (
        len(batches)
        <= len(tables["relay_files"]) + len(expected) / 1000 + total_bytes / 50_000
    )
