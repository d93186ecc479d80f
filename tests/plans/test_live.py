from collections import Counter
from operator import itemgetter

from adweir.plans import live
from tests import brute_force as slow
from tests.support import assert_same_rows, collect_rows

tag_and_window = itemgetter("SiteTag", "window_start")


def test_early_delta_panes(spark, tables):
    assert_same_rows(
        live.early_delta_panes(spark, tables.folder), slow.panes(tables["bus_messages"])
    )


def test_watermark_on_time_count(spark, tables):
    deliveries = slow.with_watermarks(tables["bus_messages"])
    max_publish_time = max((row["publish_time"] for row in deliveries), default=None)
    counts = Counter(tag_and_window(row) for row in deliveries if row["overdue"] < 0)
    expected = [
        {
            "SiteTag": tag,
            "window_start": start,
            "window_end": start + slow.WINDOW,
            "TagCount": n,
        }
        for (tag, start), n in counts.items()
        if start + slow.WINDOW <= max_publish_time
    ]
    assert_same_rows(live.watermark_on_time_count(spark, tables.folder), expected)


def test_late_row_capture(spark, tables):
    columns = (
        "message_id",
        "delivered_at",
        "SiteTag",
        "window_start",
        "watermark_time",
    )
    late_rows = [
        row
        for row in slow.with_watermarks(tables["bus_messages"])
        if row["overdue"] >= 0
    ]
    expected = [{name: row[name] for name in columns} for row in late_rows]
    assert_same_rows(live.late_row_capture(spark, tables.folder), expected)


def test_allowed_lateness_counts(spark, tables):
    accepted = [
        row
        for row in slow.with_watermarks(tables["bus_messages"])
        if row["overdue"] < 300
    ]
    expected = [
        {
            "SiteTag": tag,
            "window_start": start,
            "on_time_count": sum(row["overdue"] < 0 for row in rows),
            "late_count": sum(row["overdue"] >= 0 for row in rows),
            "TagCount": len(rows),
        }
        for (tag, start), rows in slow.group_rows(accepted, tag_and_window).items()
    ]
    assert_same_rows(live.allowed_lateness_counts(spark, tables.folder), expected)


def test_redelivery_dedup_counts(spark, tables):
    messages = slow.group_rows(
        tables["bus_messages"], itemgetter("message_id")
    ).values()
    first_deliveries = [
        min(deliveries, key=itemgetter("delivered_at")) for deliveries in messages
    ]
    counts = Counter(map(tag_and_window, slow.get_tagged_deliveries(first_deliveries)))
    expected = [
        {"SiteTag": tag, "window_start": start, "TagCount": n}
        for (tag, start), n in counts.items()
    ]
    assert_same_rows(live.redelivery_dedup_counts(spark, tables.folder), expected)


def test_sliding_window_tag_counts(spark, tables):
    counts = Counter(
        (row["SiteTag"], row["window_start"] - offset * slow.WINDOW)
        for row in slow.get_tagged_deliveries(tables["bus_messages"])
        for offset in range(10)
    )
    expected = [
        {
            "SiteTag": tag,
            "window_start": start,
            "window_end": start + 10 * slow.WINDOW,
            "TagCount": n,
        }
        for (tag, start), n in counts.items()
    ]
    assert_same_rows(live.sliding_window_tag_counts(spark, tables.folder), expected)


def test_tag_activity_sessions(spark, tables):
    sessions, latest_session = [], {}
    for row in sorted(
        slow.get_tagged_deliveries(tables["bus_messages"]),
        key=itemgetter("publish_time"),
    ):
        tag, time = row["SiteTag"], row["publish_time"]
        if (
            tag not in latest_session
            or time - latest_session[tag]["session_end"] > slow.WINDOW
        ):
            latest_session[tag] = {"SiteTag": tag, "session_start": time, "TagCount": 0}
            sessions.append(latest_session[tag])
        latest_session[tag].update(
            session_end=time, TagCount=latest_session[tag]["TagCount"] + 1
        )
    assert_same_rows(live.tag_activity_sessions(spark, tables.folder), sessions)


def test_running_tag_totals_upsert(spark, tables):
    logged = slow.group_rows(tables["tag_count_log"], itemgetter("site_tag"))
    streamed = slow.group_rows(
        slow.get_tagged_deliveries(tables["bus_messages"]), itemgetter("SiteTag")
    )
    expected = [
        {
            "SiteTag": tag,
            "TagCount": (slow.total(logged[tag], "tag_count") or 0)
            + len(streamed[tag]),
            "last_publish_time": max(
                (row["publish_time"] for row in streamed[tag]), default=None
            ),
        }
        for tag in {*logged, *streamed}
    ]
    assert_same_rows(live.running_tag_totals_upsert(spark, tables.folder), expected)


def test_top_tags_per_window(spark, tables):
    expected = []
    windows = slow.group_rows(
        slow.get_tagged_deliveries(tables["bus_messages"]), itemgetter("window_start")
    )
    for start, rows in windows.items():
        counts = Counter(row["SiteTag"] for row in rows)
        for rank, tag in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:5], 1
        ):
            share = counts[tag] / len(rows)
            expected.append(
                {
                    "window_start": start,
                    "place": rank,
                    "SiteTag": tag,
                    "TagCount": counts[tag],
                    "window_share": share,
                }
            )
    assert_same_rows(live.top_tags_per_window(spark, tables.folder), expected)


def test_window_revenue_metrics(spark, tables):
    feeds = slow.parse_feed_records(tables)
    rows = slow.filter_accepted(feeds["messages"] + feeds["csv"])
    groups = slow.group_rows(
        rows, lambda row: (row["SourceSystem"], slow.floor_time(row["event_time"]))
    )
    expected = []
    for (source, start), group in groups.items():
        metrics = {
            name: slow.total(group, name)
            for name in ("Impressions", "Clicks", "Revenue")
        }
        has_rate = metrics["Revenue"] is not None and (metrics["Impressions"] or 0) > 0
        metrics["revenue_per_thousand"] = (
            float(1000 * metrics["Revenue"] / metrics["Impressions"])
            if has_rate
            else None
        )
        expected.append(
            metrics
            | {"SourceSystem": source, "window_start": start, "row_count": len(group)}
        )
    assert_same_rows(live.window_revenue_metrics(spark, tables.folder), expected)


def test_new_tag_alerts(spark, tables):
    by_tag = slow.group_rows(
        slow.get_tagged_deliveries(tables["bus_messages"]), itemgetter("SiteTag")
    )
    known_tags = {row["site_tag"] for row in tables["ad_history"]}
    expected = [
        {
            "SiteTag": tag,
            "first_delivered_at": rows[0]["delivered_at"],
            "message_id": rows[0]["message_id"],
        }
        for tag, rows in by_tag.items()
        if tag not in known_tags
    ]
    assert_same_rows(live.new_tag_alerts(spark, tables.folder), expected)


def test_stream_heavy_hitters(spark, tables):
    counts = Counter(
        row["SiteTag"] for row in slow.get_tagged_deliveries(tables["bus_messages"])
    )
    total = counts.total()
    heavy_hitters = collect_rows(live.stream_heavy_hitters(spark, tables.folder))
    assert {row["SiteTag"] for row in heavy_hitters} >= {
        tag for tag, n in counts.items() if 100 * n >= total
    }
    for row in heavy_hitters:
        assert row["total_count"] == total
        assert counts[row["SiteTag"]] >= 0.008 * total
        assert abs(row["approx_count"] - counts[row["SiteTag"]]) <= 0.002 * total
