"""Tests for catalog tables as seen by SQL readers across retries, crashes and maintenance."""

import uuid
from collections import Counter
from datetime import date

import pytest

from adweir.errors import (
    ConfigError,
    ImbalanceError,
    MissingTableError,
    WriteConflictError,
)
from adweir.jobs import maintenance, retention
from adweir.jobs.dead_letters import build_recovered_schema, replay_dead_letters
from adweir.jobs.ingest import IngestJob, IngestOptions
from adweir.jobs.loader import QUARANTINE_SCHEMA
from adweir.jobs.repair import LateRepair
from adweir.schema import Field, FieldList
from adweir.sources.base import ParquetSource
from adweir.storage.catalog import LOAD_DAY, CatalogTable, open_sink
from adweir.storage.tables import AppendTable, LoadId
from tests.support import (
    ParquetStreamFolder,
    timestamp_at,
    crash_before,
    make_df,
    make_message,
    get_physical_plan,
    values,
)

FIRST_DAY = date(2024, 1, 31)
SECOND_DAY = date(2024, 2, 1)


@pytest.fixture
def new_table(spark, tmp_path):
    def create_table(folder, schema, time_column):
        name = f"t{uuid.uuid4().hex}"
        return CatalogTable.create(spark, name, tmp_path / folder, schema, time_column)

    return create_table


@pytest.fixture
def raw(spark, new_table):
    table = new_table(
        "the raw table", make_history_df(spark).schema, "last_updated_time"
    )
    for batch_id in range(2):
        table.append(make_history_df(spark, 0, 1), LoadId("job", batch_id))
    return table


def make_history_df(spark, *days):
    rows = [
        {"insert_id": day, "last_updated_time": timestamp_at(day * 86_400)}
        for day in days
    ]
    return make_df(spark, "ad_history", rows)


def files(table):
    """Return the load day and file path of each row, sorted by day."""
    files_df = table.spark.sql(
        f"SELECT load_day, _metadata.file_path FROM {table.name}"
    )
    return values(files_df, *files_df.columns)


def test_open_sink_raises_for_missing_table(spark):
    with pytest.raises(MissingTableError):
        open_sink(spark, "absent")


def test_day_filter_prunes_partitions_and_empty_loads_write_no_files(
    spark, tmp_path, raw
):
    first_day_df = spark.sql(f"SELECT * FROM {raw.name} WHERE load_day = '{FIRST_DAY}'")
    assert "PartitionFilters: [isnotnull(load_day" in get_physical_plan(first_day_df)
    paths_before = set(tmp_path.rglob("*"))
    assert not raw.append(make_history_df(spark), LoadId("idle", 0))
    assert (
        set(tmp_path.rglob("*")) == paths_before
        and len(list(tmp_path.glob("*/_loads/job/*"))) == 1
    )


def test_history_backfill_writes_one_file_per_day(spark, tmp_path, new_table):
    table = new_table("raw", make_history_df(spark).schema, "last_updated_time")
    for _ in range(2):
        make_history_df(spark, *range(45)).coalesce(1).write.parquet(
            str(tmp_path / "history"), mode="append"
        )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert table.append_history(history_df, "history") and not table.append_history(
        history_df, "history"
    )
    assert not table.append_history(make_history_df(spark), "nothing")
    assert len(files(table)) == 90 and len(set(files(table))) == 45


def test_compaction_skips_unchanged_partitions_and_keeps_retries_idempotent(spark, raw):
    maintenance.compact(raw)
    compacted = files(raw)
    assert len(compacted) == 4 and len(set(compacted)) == 2
    reopened = open_sink(spark, raw.name)
    assert not any(
        reopened.append(make_history_df(spark, 0), LoadId("job", n)) for n in (0, 1)
    )

    raw.append(make_history_df(spark, 1), LoadId("job", 2))
    maintenance.compact(raw)
    recompacted = files(raw)
    assert (
        recompacted[:2] == compacted[:2]
        and len(recompacted) == 5
        and len(set(recompacted)) == 2
    )
    assert raw.written_by("job").count() == 5 and len(raw.superseded()) == 3


@pytest.mark.parametrize("is_named", [True, False])
def test_compaction_writes_each_day_in_a_separate_task(
    spark, tmp_path, new_table, is_named
):
    history_df = make_history_df(spark, *range(12), *range(12))
    if is_named:
        table = new_table("raw", history_df.schema, "last_updated_time")
    else:
        table = AppendTable.create(spark, tmp_path / "raw", history_df.schema)
    table.append(history_df, "history")
    maintenance.compact(table, "last_updated_time")
    # File names identify the job and task that wrote them.
    day_files = values(table.read(), "insert_id", "_metadata.file_name")
    assert [day for day, _ in day_files] == sorted([*range(12)] * 2)
    assert len(set(day_files)) == len({name for _, name in day_files}) == 12


def test_compaction_splits_large_partition_across_tasks_and_limits_rows_per_file(
    spark, new_table
):
    table = new_table("raw", make_history_df(spark).schema, "last_updated_time")
    table.append(make_history_df(spark, *[0] * 70).coalesce(1), "large")
    table.append(make_history_df(spark, *[0] * 50).repartition(10), "small")
    maintenance.compact(table, rows_per_file=40)
    row_counts = Counter(values(table.read(), "_metadata.file_name"))
    assert (
        row_counts.total() == 120
        and max(row_counts.values()) <= 40
        and len(row_counts) < 6
    )
    assert len({name.split("-")[1] for name in row_counts}) == 3


def test_interrupted_load_or_rewrite_is_recovered(spark, raw):
    with crash_before(raw, "_move_in"):
        raw.append(make_history_df(spark, 1, 2), "cut")
    assert not raw.append(make_history_df(spark, 9), "cut")
    with crash_before(raw, "_switch_to"):
        maintenance.compact(raw)
    assert values(raw.read(), "insert_id") == [0, 0, 1, 1, 1, 2]
    raw.settle()
    assert len(files(raw)) == 6 and len(set(files(raw))) == 3


def test_rewrite_raises_conflict_and_preserves_concurrent_append(spark, raw):
    with pytest.raises(WriteConflictError):
        raw.rewrite(
            lambda df: df,
            verify=lambda *_: raw.append(make_history_df(spark, 0), "meanwhile"),
        )
    raw.settle()
    assert len(set(files(raw))) == 5


def test_interrupted_retention_does_not_double_count(spark, raw, new_table):
    summary = new_table("summary", retention.SUMMARY_SCHEMA, LOAD_DAY)
    for step, table in (("_move_in", summary), ("drop_days", raw)):
        with crash_before(table, step):
            retention.expire_daily_partitions(raw, summary, SECOND_DAY, keep_days=0)
    retained_files = files(raw)[2:]
    retention.expire_daily_partitions(raw, summary, SECOND_DAY, keep_days=0)
    assert values(summary.by_day(), LOAD_DAY, "row_count") == [(FIRST_DAY, 2)]
    assert files(raw) == retained_files and raw.superseded()[0].endswith(
        f"load_day={FIRST_DAY}"
    )

    summary.append(retention.compute_daily_totals(raw.by_day().limit(1)), "wrong")
    with pytest.raises(ImbalanceError):
        retention.expire_daily_partitions(raw, summary, date(2025, 1, 1))
    assert files(raw) == retained_files


def test_schema_evolution_allows_only_new_optional_fields(new_table):
    old_fields = (Field("tag", "STRING"), Field("loaded", "TIMESTAMP"))
    table = new_table("narrow", FieldList(old_fields).struct, "loaded")
    retyped = Field("tag", "INTEGER")
    required = Field("n", "INTEGER", required=True)
    for incompatible_fields in (
        old_fields[1:],
        (retyped, old_fields[1]),
        (*old_fields, required),
    ):
        with pytest.raises(ConfigError):
            maintenance.evolve_schema(table, FieldList(incompatible_fields))
    for _ in range(2):
        maintenance.evolve_schema(
            table, FieldList((*old_fields, Field("n", "INTEGER")))
        )
    assert table.schema.names == ["tag", "loaded", "n"]


def test_catalog_quarantine_replays_by_partition_and_repair_stream_resumes(
    spark, tmp_path, new_table
):
    fields = FieldList.bundled("raw")
    inbox = ParquetStreamFolder(spark, tmp_path / "inbox", "bus_messages")
    raw = new_table("raw", fields.struct, "LastUpdatedTime")
    quarantine = new_table("bad rows", QUARANTINE_SCHEMA, "LastUpdatedTime")
    counts = new_table(
        "counts", FieldList.bundled("window_counts").struct, "LastUpdatedTimestamp"
    )
    recovered = AppendTable.create(
        spark, tmp_path / "recovered", build_recovered_schema(fields)
    )
    ingest_args = raw.name, quarantine.name, str(tmp_path / "ingest"), counts.name

    def ingest_and_repair(clock_seconds, late_tag, *extra_messages):
        inbox.add(
            make_message(1, {"SiteTag": late_tag})
            | {"delivered_at": timestamp_at(3_600)},
            *extra_messages,
        )
        IngestJob(
            spark,
            IngestOptions(
                *ingest_args, messages=inbox_source, clock=timestamp_at(clock_seconds)
            ),
        ).catch_up()
        repair_job.catch_up(ParquetSource.of_appends(quarantine).stream(spark))

    inbox_source = ParquetSource(str(inbox.folder))
    repair_job = LateRepair(counts, tmp_path / "repair")
    ingest_and_repair(0, "a")
    ingest_and_repair(86_400, "b", make_message(2, '{SiteTag: "loose"}'))
    for _ in range(2):
        replay_dead_letters(quarantine, recovered, raw, fields)
    ingest_and_repair(86_400, "c")

    assert quarantine.superseded() == [f"{quarantine.root}/{LOAD_DAY}={SECOND_DAY}"]
    assert (
        values(quarantine.read(), "SiteTag")
        == values(counts.read(), "SiteTag")
        == ["a", "b", "c"]
    )
    assert values(raw.read(), "SiteTag") == ["a", "b", "c", "loose"]
