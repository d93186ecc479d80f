import math

import numpy as np
import pytest

from adweir.plans import reporting
from tests.support import assert_same_rows, collect_rows, values

USABLE_ROWS_SQL = "(SELECT DISTINCT * FROM ad_history WHERE event_time IS NOT NULL AND impressions > 0)"
CLICK_RATE_ROWS_SQL = f"(SELECT *, click_count / impressions AS rate FROM {USABLE_ROWS_SQL} WHERE rate BETWEEN 0 AND 1)"
HOLDOUT_PREDICATE = "event_time >= '2024-01-24'"
TIMESTAMPED_ROWS_SQL = (
    "(SELECT * FROM ad_history WHERE site_tag IS NOT NULL AND event_time IS NOT NULL)"
)


def test_approx_distinct_tags(spark, tables):
    result = reporting.approx_distinct_tags(spark, tables.folder)
    expected = tables.sql(
        """SELECT source_system, last_updated_time::DATE AS load_day, count(*) AS row_count,
                  count(DISTINCT site_tag) AS tags
           FROM ad_history WHERE site_tag IS NOT NULL AND source_system IS NOT NULL
           GROUP BY CUBE (source_system, load_day) HAVING count(*) > 0"""
    )
    exact_tag_counts = {
        (row["source_system"], row["load_day"]): row.pop("tags") for row in expected
    }
    assert_same_rows(result.drop("approx_tags"), expected)
    for source, day, estimate in values(
        result, "source_system", "load_day", "approx_tags"
    ):
        assert estimate == pytest.approx(exact_tag_counts[source, day], rel=0.05, abs=2)


def test_approx_source_overlap(spark, tables):
    keys_by_source = {}
    for row in tables.sql(
        f"SELECT * FROM {TIMESTAMPED_ROWS_SQL} WHERE source_system IS NOT NULL"
    ):
        keys_by_source.setdefault(row["source_system"], set()).add(
            (row["site_tag"], row["event_time"].date())
        )
    result = reporting.approx_source_overlap(spark, tables.folder)
    actual = values(result, *result.columns)
    assert [row[:2] for row in actual] == sorted(
        (a, b) for a in keys_by_source for b in keys_by_source if a < b
    )
    for a, b, approx_union, approx_intersection in actual:
        tolerance = max(0.05 * len(keys_by_source[a] | keys_by_source[b]), 2)
        assert (
            abs(approx_union - len(keys_by_source[a] | keys_by_source[b])) <= tolerance
        )
        assert (
            abs(approx_intersection - len(keys_by_source[a] & keys_by_source[b]))
            <= tolerance
            and 0 <= approx_intersection <= approx_union
        )


def test_click_rate_model_scores_all_holdout_rows(spark, tables):
    result = reporting.click_rate_model(spark, tables.folder)
    expected_sql = f"SELECT insert_id, rate AS observed_rate FROM {CLICK_RATE_ROWS_SQL} WHERE {HOLDOUT_PREDICATE}"
    assert_same_rows(result.drop("predicted_rate"), tables.sql(expected_sql))
    assert all(0 <= rate <= 1 for rate in values(result, "predicted_rate"))


def test_click_rate_model_beats_mean_baseline_on_holdout(spark, sample):
    rates_pdf = reporting.click_rate_model(spark, sample.folder).toPandas()
    [train_stats] = sample.sql(
        f"SELECT avg(rate) AS mean FROM {CLICK_RATE_ROWS_SQL} WHERE NOT {HOLDOUT_PREDICATE}"
    )
    model_mae = (rates_pdf.predicted_rate - rates_pdf.observed_rate).abs().mean()
    assert (
        model_mae <= 0.65 * (train_stats["mean"] - rates_pdf.observed_rate).abs().mean()
    )


def test_revenue_model_scores_all_holdout_and_null_revenue_rows(spark, tables):
    result = reporting.missing_revenue_model(spark, tables.folder)
    expected_sql = f"SELECT insert_id, revenue FROM {USABLE_ROWS_SQL} WHERE revenue IS NULL OR {HOLDOUT_PREDICATE}"
    assert_same_rows(result.drop("estimated_revenue"), tables.sql(expected_sql))
    assert all(
        0 < estimate < math.inf for estimate in values(result, "estimated_revenue")
    )


def test_revenue_model_beats_constant_price_baseline_on_holdout(spark, sample):
    [train_stats] = sample.sql(
        f"SELECT geomean(revenue / impressions) AS price FROM {USABLE_ROWS_SQL} "
        f"WHERE revenue > 0 AND NOT {HOLDOUT_PREDICATE}"
    )
    impressions_by_id = {
        row["insert_id"]: row["impressions"] for row in sample["ad_history"]
    }
    model_error = baseline_error = 0
    for row in collect_rows(
        reporting.missing_revenue_model(spark, sample.folder).where("revenue > 0")
    ):
        model_error += abs(math.log(row["estimated_revenue"] / float(row["revenue"])))
        baseline_error += abs(
            math.log(
                impressions_by_id[row["insert_id"]]
                * train_stats["price"]
                / float(row["revenue"])
            )
        )
    assert 0 < model_error <= 0.4 * baseline_error


def test_forecast_covers_a_week_for_every_known_tag(spark, tables):
    result = reporting.tag_volume_forecast(spark, tables.folder)
    expected = tables.sql(
        f"""SELECT known.site_tag, event_day, count(event_time) AS actual_count
            FROM (SELECT DISTINCT site_tag, DATE '2024-01-24' + unnest(range(7))::INT AS event_day
                  FROM {TIMESTAMPED_ROWS_SQL} WHERE NOT {HOLDOUT_PREDICATE}) known
            LEFT JOIN {TIMESTAMPED_ROWS_SQL} seen
                ON seen.site_tag = known.site_tag AND event_time::DATE = event_day
            GROUP BY ALL"""
    )
    assert_same_rows(result.drop("forecast_count"), expected)
    assert all(
        0 <= forecast < math.inf for forecast in values(result, "forecast_count")
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    lagged_counts_sql = f"SELECT site_tag, event_time::DATE + 7, count(*) FROM {TIMESTAMPED_ROWS_SQL} GROUP BY ALL"
    last_week_counts = {
        (tag, day): count
        for tag, day, count in map(dict.values, sample.sql(lagged_counts_sql))
    }
    model_error = baseline_error = 0
    for row in collect_rows(reporting.tag_volume_forecast(spark, sample.folder)):
        model_error += abs(row["forecast_count"] - row["actual_count"])
        baseline_error += abs(
            last_week_counts.get((row["site_tag"], row["event_day"]), 0)
            - row["actual_count"]
        )
    assert 0 < model_error <= 0.85 * baseline_error


def count_by_hour(tables):
    counts = {}
    for row in tables.sql(
        f"SELECT site_tag, hour(event_time) AS h FROM {TIMESTAMPED_ROWS_SQL}"
    ):
        counts.setdefault(row["site_tag"], np.zeros(24, int))[row["h"]] += 1
    return {
        tag: hourly_counts
        for tag, hourly_counts in counts.items()
        if hourly_counts.sum() >= 20
    }


def test_segments_cover_all_high_traffic_tags(spark, tables):
    result = reporting.site_traffic_segments(spark, tables.folder)
    expected = [
        {
            "site_tag": tag,
            "row_count": int(hourly_counts.sum()),
            "peak_hour": int(hourly_counts.argmax()),
        }
        for tag, hourly_counts in count_by_hour(tables).items()
    ]
    assert_same_rows(result.drop("segment"), expected)
    assert set(values(result, "segment")) <= {0, 1, 2, 3}


def test_segments_converge_with_low_within_cluster_variance(spark, sample):
    tags, segments = zip(
        *values(
            reporting.site_traffic_segments(spark, sample.folder), "site_tag", "segment"
        )
    )
    counts, segments = count_by_hour(sample), np.array(segments)
    profiles = np.array([counts[tag] / counts[tag].sum() for tag in tags])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.7 * total_sum_of_squares
