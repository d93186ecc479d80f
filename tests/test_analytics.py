"""Analytics tests for data volumes and edge cases that the sample tables do not cover."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from adweir.analytics import models, reports, sketches
from adweir.plans import catalog, sql
from adweir.streaming.rollups import get_top_tags
from tests import awkward_tables
from tests.support import (
    Tables,
    assert_same_rows,
    timestamp_at,
    make_df,
    get_physical_plan,
    collect_rows,
    values,
)

CUTOFF = date(2024, 1, 24)


@pytest.fixture
def history(spark, sample):
    return spark.read.parquet(f"{sample.folder}/ad_history.parquet")


def is_held_out():
    return F.col("event_time").cast("date") >= CUTOFF


@pytest.mark.parametrize(
    "model, measure, prediction",
    [
        (models.expected_click_rates, "click_count", "predicted_rate"),
        (models.estimated_revenues, "revenue", "estimated_revenue"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    history, model, measure, prediction
):
    label = F.col(measure)
    is_scored = is_held_out() & label.between(0, F.col("impressions"))
    zeroed_df = history.withColumn(measure, F.when(is_scored, 0).otherwise(label))
    expected = collect_rows(model(history, CUTOFF).select("insert_id", prediction))
    assert_same_rows(model(zeroed_df, CUTOFF).select("insert_id", prediction), expected)


def test_holdout_rows_do_not_leak_into_forecast(history):
    expected = collect_rows(
        models.forecast_tag_volume(history, CUTOFF).drop("actual_count")
    )
    train_only_forecast_df = models.forecast_tag_volume(
        history.filter(~is_held_out()), CUTOFF
    )
    assert_same_rows(train_only_forecast_df.drop("actual_count"), expected)


def test_clustering_handles_fewer_tags_than_clusters(spark):
    history_df = make_df(
        spark, "ad_history", [{"site_tag": "only", "event_time": timestamp_at(0)}] * 20
    )
    assert values(
        models.cluster_tags_by_traffic(history_df), "peak_hour", "segment"
    ) == [(22, 0)]


def test_sketches_stay_accurate_and_small_at_high_cardinality(spark):
    def make_source_df(name, start, end):
        day = F.lit("2024-01-01").cast("timestamp_ntz")
        columns = {
            "source_system": F.lit(name),
            "event_time": day,
            "last_updated_time": day,
        }
        tags_df = spark.range(start, end).select(
            F.col("id").cast("string").alias("site_tag")
        )
        return tags_df.withColumns(columns)

    history_df = make_source_df("a", 0, 300_000).union(
        make_source_df("b", 200_000, 400_000)
    )
    [(union_count, shared_count)] = values(
        sketches.estimate_source_overlap(history_df), "approx_union", "approx_shared"
    )
    assert (union_count, shared_count) == pytest.approx((400_000, 100_000), abs=12_000)
    daily_df = sketches.build_daily_tag_sketches(history_df)
    assert all(len(sketch) <= 17_000 for sketch in values(daily_df, "tags"))
    overall_df = sketches.estimate_distinct_tags(daily_df).filter(
        "source_system IS NULL AND load_day IS NULL"
    )
    assert values(overall_df, "approx_tags") == pytest.approx([400_000], rel=0.03)


def test_top_tags_applies_limit_before_shuffle(spark):
    counts_df = spark.range(99).selectExpr(
        "id % 2 AS window_start", "id AS SiteTag", "id AS TagCount"
    )
    assert "row_number(), 5, Partial" in get_physical_plan(get_top_tags(counts_df, 5))


@pytest.mark.parametrize(
    "name",
    [
        "lateness_tolerance_audit",
        "resent_file_skip",
        "seller_identity_clusters",
        "site_tag_variants",
    ],
)
def test_results_match_with_broadcasts_disabled(spark, tmp_path, no_broadcasts, name):
    awkward_tables.write(tmp_path)
    expected = Tables(tmp_path).sql(sql.load_sql_statements()[name])
    assert_same_rows(catalog.discover_runs()[name](spark, str(tmp_path)), expected)


def test_cube_scales_tag_shuffle_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(reports, "_CUBE_ROWS_PER_TASK", 10, raising=False)
    rows = [
        {
            "site_tag": f"tag-{n % 30}",
            "source_system": ("a", None)[n % 2],
            "event_time": timestamp_at(0),
        }
        for n in range(119)
    ]
    cube_df = reports.build_delivery_cube(
        make_df(spark, "ad_history", [*rows, {"source_system": "b"}])
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_physical_plan(cube_df)
    )
    tag_shuffles = [
        re.sub(r"#\d+", "", keys) for keys in shuffles if "site_tag" in keys
    ]
    assert tag_shuffles == [
        "site_tag, 12",
        "source_system, ad_type, event_day, site_tag, 4",
    ]
    columns = ("rolled_up", "source_system", "row_count", "distinct_tags")
    actual = set(values(cube_df.filter("rolled_up IN (3, 7)"), *columns))
    assert actual == {
        (3, "a", 60, 15),
        (3, None, 59, 15),
        (3, "b", 1, 0),
        (7, None, 120, 30),
    }
