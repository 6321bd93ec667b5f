"""A hand-computed day pins the minute totals and the daily statistics' meaning.

The events are made up for the test: three regions, window edges, a NULL
measure mix and an event just after midnight.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from netusage.operators.checks import availability, validation_summary
from netusage.operators.daily import daily_all_regions, daily_by_region, daily_stats, most_active
from netusage.operators.metrics import window_metrics
from netusage.operators.reports import daily_report, recent_activity, top_regions
from tests.helpers import events_df, ts

GOLDEN = [
    ("e1", "7701001****", "call", "outgoing", 100, None, None, "Almaty", 1001, "2025-11-09 10:00:05"),
    ("e2", "7701002****", "call", "incoming", 200, None, None, "Almaty", 1001, "2025-11-09 10:00:59.999999"),
    ("e3", "7701001****", "call", "outgoing", 600, None, None, "Almaty", 1002, "2025-11-09 10:01:00"),
    ("e4", "7701003****", "call", "incoming", 60, None, None, "Astana", 2001, "2025-11-09 10:00:10"),
    ("e5", "7701003****", "data_session", None, 3600, 256.0, None, "Astana", 2001, "2025-11-09 10:00:20"),
    ("e6", "7701004****", "data_session", None, 1800, 128.0, None, "Astana", 2002, "2025-11-09 10:00:40"),
    ("e7", "7701004****", "sms", "outgoing", None, None, None, "Astana", 2002, "2025-11-09 10:01:30"),
    ("e8", "7701005****", "balance_recharge", None, None, None, 2000.0, "Shymkent", None, "2025-11-09 23:59:59"),
    ("e9", "7701001****", "service_activation", None, None, None, None, "Almaty", None, "2025-11-10 00:00:00"),
]

DAY = dt.date(2025, 11, 9)


@pytest.fixture(scope="module")
def minutes(spark):
    return window_metrics(events_df(spark, GOLDEN)).cache()


def test_minute_totals(minutes):
    got = {
        (r.window_start.strftime("%H:%M"), r.event_type, r.region): (
            r.event_count,
            r.total_duration,
            r.total_data_mb,
            r.total_amount,
        )
        for r in minutes.collect()
    }
    assert got == {
        ("10:00", "call", "Almaty"): (2, 300, None, None),
        ("10:00", "call", "Astana"): (1, 60, None, None),
        ("10:00", "data_session", "Astana"): (2, 5400, 384.0, None),
        ("10:01", "call", "Almaty"): (1, 600, None, None),
        ("10:01", "sms", "Astana"): (1, None, None, None),
        ("23:59", "balance_recharge", "Shymkent"): (1, None, None, 2000.0),
        ("00:00", "service_activation", "Almaty"): (1, None, None, None),
    }


def _day_rows(df):
    out = {}
    for r in df.where(df.date == DAY).collect():
        out[(r.event_type, r.region)] = tuple(
            None if v is None else round(v, 6)
            for v in (
                r.total_events,
                r.total_duration_hours,
                r.total_data_tb,
                r.total_amount,
                r.avg_duration_seconds,
                r.avg_data_per_user_mb,
            )
        )
    return out


EXPECTED_DAY = {
    ("call", "Almaty"): (3, 0.25, None, None, 450.0, None),
    ("call", "Astana"): (1, 0.016667, None, None, 60.0, None),
    ("data_session", "Astana"): (2, 1.5, 0.000366, None, 5400.0, 384.0),
    ("sms", "Astana"): (1, None, None, None, None, None),
    ("balance_recharge", "Shymkent"): (1, None, None, 2000.0, None, None),
    ("call", "ALL"): (4, 0.266667, None, None, 320.0, None),
    ("data_session", "ALL"): (2, 1.5, 0.000366, None, 5400.0, 384.0),
    ("sms", "ALL"): (1, None, None, None, None, None),
    ("balance_recharge", "ALL"): (1, None, None, 2000.0, None, None),
    ("most_active", "Almaty"): (3, 0.25, None, None, 450.0, None),
}


def test_daily_stats_golden(minutes):
    assert _day_rows(daily_stats(minutes)) == EXPECTED_DAY


def test_row_kinds_agree_with_combined_table(minutes):
    combined = _day_rows(daily_stats(minutes))
    parts = {}
    for part in (daily_by_region(minutes), daily_all_regions(minutes), most_active(daily_by_region(minutes))):
        parts.update(_day_rows(part))
    assert parts == combined


def test_null_region_is_its_own_group_not_all(spark):
    rows = [
        ("a", "7701001****", "call", "outgoing", 100, None, None, None, 1001, "2025-11-09 10:00:05"),
        ("b", "7701001****", "call", "outgoing", 50, None, None, "ALL", 1001, "2025-11-09 10:00:06"),
    ]
    stats = daily_stats(window_metrics(events_df(spark, rows)))
    got = Counter((r.event_type, r.region, r.total_events) for r in stats.collect())
    # The NULL region is a region row; a region literally named ALL is a region row too,
    # and the all-region row counts both.
    assert got == Counter([("call", None, 1), ("call", "ALL", 1), ("call", "ALL", 2), ("most_active", None, 1)])


def test_reports_on_golden_day(spark, minutes):
    stats = daily_stats(minutes)
    report = daily_report(stats, DAY)
    assert report.count() == 6
    assert report.first().total_events == 3
    summary = validation_summary(stats, DAY, DAY).first()
    assert (summary.total_records, summary.event_types, summary.regions, summary.has_rows) == (10, 5, 4, True)
    top = [(r["rank"], r.region, None if r.data_tb is None else float(r.data_tb)) for r in top_regions(minutes, DAY).collect()]
    assert top == [(1, "Astana", 0.0004), (2, "Almaty", None), (3, "Shymkent", None)]
    recent = [tuple(r) for r in recent_activity(minutes, ts("2025-11-09 10:30:00")).collect()]
    assert recent == [("call", 3, 4), ("data_session", 1, 2), ("sms", 1, 1)]
    gate = availability(minutes, DAY, dt.date(2025, 11, 10)).collect()
    assert [(r.records, r.available) for r in gate] == [(6, True), (1, True)]


def test_most_active_ties_go_to_smallest_region_then_type(spark):
    rows = [
        ("a", "7701001****", "sms", "outgoing", None, None, None, "Zhelken", 1001, "2025-11-09 10:00:05"),
        ("b", "7701001****", "call", "outgoing", 20, None, None, "Ornabad", 1001, "2025-11-09 10:00:06"),
        ("c", "7701001****", "sms", "outgoing", None, None, None, "Ornabad", 1001, "2025-11-09 10:00:07"),
    ]
    top = most_active(daily_by_region(window_metrics(events_df(spark, rows)))).collect()
    assert [(r.event_type, r.region, r.total_events, r.total_duration_hours) for r in top] == [
        ("most_active", "Ornabad", 1, 20 / 3600)
    ]
