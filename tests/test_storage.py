import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adweir.errors import ConfigError, MissingTableError, WriteConflictError
from adweir.session import run_concurrently
from adweir.storage.location import Location
from adweir.storage.tables import AppendTable, LoadId, UpsertTable, open_table
from tests.support import values


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable.create(spark, tmp_path / "a table", "id bigint, note string")


@pytest.fixture
def totals(spark, tmp_path):
    return UpsertTable.create(spark, tmp_path / "totals", "id bigint, n bigint")


def increment_counts(totals, ids_df, load_id, **kwargs):
    totals.upsert(
        ids_df.withColumn("n", F.lit(1)),
        load_id,
        partition=F.floor(F.col("id") / 2),
        merge=lambda existing_df, updates_df: existing_df.union(updates_df)
        .groupBy("id")
        .agg(F.sum("n").alias("n")),
        **kwargs,
    )


def test_opening_missing_table_raises_and_creates_no_files(spark, tmp_path):
    with pytest.raises(MissingTableError):
        AppendTable(spark, tmp_path / "absent")
    assert not list(tmp_path.iterdir())


def test_create_does_not_overwrite_existing_table(spark, table):
    table.append(spark.range(2), "first")
    with pytest.raises(WriteConflictError):
        AppendTable.create(spark, table.path, "other string")
    assert values(table.read(), "id") == [0, 1]


def test_append_matches_columns_by_name(spark, table):
    table.append(
        spark.range(1).select(F.lit("dropped").alias("extra"), F.lit(7).alias("id")),
        "a",
    )
    assert values(table.read(), "id", "note") == [(7, None)]


def test_empty_load_leaves_no_directory(spark, table):
    assert not table.append(spark.range(9).filter("id < 0"), "empty")
    assert not os.listdir(table.loads.path) and table.read_loads(["empty"]).isEmpty()


def test_append_rejects_missing_required_column(spark, tmp_path):
    strict_table = AppendTable.create(
        spark, tmp_path / "strict", "id bigint, note string not null"
    )
    with pytest.raises(ConfigError, match="note"):
        strict_table.append(spark.range(1), "a")


@pytest.mark.parametrize("load", ["../elsewhere", "_hidden", "a/b", "a*", ""])
def test_append_rejects_path_unsafe_load_ids(spark, table, load):
    with pytest.raises(ConfigError):
        table.append(spark.range(1), load)


def test_load_is_committed_exactly_once_with_concurrent_writers(spark, table):
    results = []
    run_concurrently(
        spark, [lambda: results.append(table.append(spark.range(3), "same"))] * 4
    )
    assert sorted(results) == [False, False, False, True]
    assert not table.append(spark.range(3), "same")
    assert values(table.read(), "id") == [0, 1, 2]


def test_publish_preserves_first_write_on_rename_conflict(spark, tmp_path, monkeypatch):
    target = Location(spark, tmp_path / "target")
    assert target.publish(
        lambda staging_dir: (staging_dir / "note").write_json("first")
    )
    monkeypatch.setattr(target, "exists", lambda: False)
    assert not target.publish(
        lambda staging_dir: (staging_dir / "note").write_json("second")
    )
    assert (target / "note").read_json() == "first"
    assert not list(tmp_path.rglob("_draft*"))


def test_failed_load_exposes_no_rows_and_can_be_retried(spark, table):
    df = spark.range(0, 8, numPartitions=8)
    with pytest.raises(Exception, match="last task"):
        table.append(
            df.filter(F.assert_true(F.col("id") < 7, "last task").isNull()), "a"
        )
    assert table.read().isEmpty()
    assert table.append(df, "a")
    assert table.read().count() == 8


def test_rewrite_preserves_concurrent_appends_and_keeps_retries_idempotent(
    spark, table
):
    table.append(spark.range(1, 3), "old")

    def scale_ids_with_concurrent_append(df):
        table.append(spark.range(5, 6), "meanwhile")
        return df.withColumn("id", F.col("id") * 10)

    table.rewrite(scale_ids_with_concurrent_append)
    assert not table.append(spark.range(1, 3), "old")
    assert values(table.read(), "id") == [5, 10, 20]


def test_concurrent_rewrites_conflict_on_second_commit(spark, table):
    table.append(spark.range(2), "a")

    def truncate_with_concurrent_rewrite(df):
        table.rewrite(lambda current_df: current_df)
        return df.limit(0)

    with pytest.raises(WriteConflictError):
        table.rewrite(truncate_with_concurrent_rewrite)
    assert values(table.read(), "id") == [0, 1]


def test_deleting_superseded_files_does_not_affect_readers_or_retries(
    spark, table, totals
):
    idle_reader = UpsertTable(spark, totals.path)
    for batch_id in range(2):
        table.append(spark.range(2), LoadId("job", batch_id))
        table.rewrite(lambda df: df)
        increment_counts(totals, spark.range(2), LoadId("job", batch_id))
    stale_paths = table.superseded() + totals.superseded()
    assert sum(map(os.path.isdir, stale_paths)) == 3
    for path in stale_paths:
        (shutil.rmtree if os.path.isdir(path) else os.remove)(path)
    assert not list(Path(table.loads.path).rglob("*.parquet"))
    assert not table.append(spark.range(2), LoadId("job", 1))
    assert values(open_table(spark, table.path).read(), "id") == [0, 0, 1, 1]
    assert values(open_table(spark, totals.path).read(), "n") == [2, 2]
    assert values(idle_reader.read(), "n") == [2, 2]


def test_upsert_rewrites_only_affected_partitions(spark, totals):
    increment_counts(totals, spark.range(-2, 4), LoadId("job", 0))
    increment_counts(totals, spark.range(3, 5), LoadId("job", 1), marks={"seen": 5})
    assert totals.latest_partitions == [1, 2]
    assert values(totals.read(), "id", "n") == [(n, 1 + (n == 3)) for n in range(-2, 5)]
    assert totals.marks == {"seen": 5}


def test_upsert_skips_committed_loads_after_reopening(spark, totals):
    for batch_id in (0, 1, 1, 0):
        increment_counts(
            UpsertTable(spark, totals.path), spark.range(1), LoadId("job", batch_id)
        )
    assert values(totals.read(), "n") == [2]
