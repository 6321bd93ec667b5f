"""Operational reports over minute metrics and stored daily statistics.

Report parameters (the day, the "now" of a recent-activity view) are plain
arguments.  When a caller wants "the latest day in the data", the value is
read once with a one-row aggregate and then used as a literal, so the report's
own scan gets a pushed-down range filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.numeric import to_rounded_decimal
from netusage.functions.text import mask_msisdn
from netusage.functions.time import utc_date
from netusage.schema import ALL_REGIONS_LABEL
from netusage.sources.tables import between_days


def latest(df: DataFrame, column: str):
    """The largest value of a column (None on an empty table)."""
    return df.agg(F.max(column)).first()[0]


def latest_day(metrics: DataFrame) -> dt.date | None:
    """UTC date of the latest window start of the metrics."""
    return df_first(metrics.agg(utc_date(F.max("window_start"))))


def df_first(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def recent_activity(metrics: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Metric rows and events per event type with window start in [as_of - lookback, as_of].

    ``windows`` counts metric rows, one per (minute, region), replays too.
    Ordered by events, busiest first, ties by type with NULL first.
    """
    start = as_of - lookback
    recent = metrics.where(F.col("window_start").between(F.lit(start), F.lit(as_of)))
    out = recent.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("event_count").cast("long").alias("total_events")
    )
    return out.orderBy(F.col("total_events").desc(), F.col("event_type").asc_nulls_first())


def region_traffic_by_day(metrics: DataFrame) -> DataFrame:
    """Data traffic per (UTC date of window start, region), in MB and in TB to 4 places."""
    agg = metrics.groupBy(utc_date("window_start").alias("date"), "region").agg(
        F.sum("total_data_mb").alias("data_mb")
    )
    return agg.select(
        "date", "region", "data_mb", to_rounded_decimal(F.col("data_mb") / 1024 / 1024, 4).alias("data_tb")
    )


def _traffic_order():
    # Rounded traffic, largest first with NULL last; ties by region, NULL first.
    return [F.col("data_tb").desc_nulls_last(), F.col("region").asc_nulls_first()]


def top_regions(metrics: DataFrame, day: dt.date, k: int = 5) -> DataFrame:
    """The k regions with the most data traffic on one UTC day, ranked 1..k.

    The ranking is over the per-region totals only (one row per region), so
    the single ordered task it needs holds at most the number of regions.
    """
    traffic = region_traffic_by_day(between_days(metrics, "window_start", day, day))
    w = Window.orderBy(*_traffic_order())
    ranked = traffic.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "region", "data_tb").orderBy("rank")


def top_regions_per_day(metrics: DataFrame, k: int = 5) -> DataFrame:
    """For every UTC date, the k regions with the most data traffic, ranked 1..k."""
    w = Window.partitionBy("date").orderBy(*_traffic_order())
    ranked = region_traffic_by_day(metrics).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int"), "region", "data_tb")


def daily_report(stats: DataFrame, day: dt.date) -> DataFrame:
    """One day's stored statistics without the ``ALL`` rows, busiest first.

    Rows with a NULL region go too; ``most_active`` rows stay.  Traffic is
    shown in TB to 4 places and the amount to 2, both rounded half away from
    zero from their decimal text.
    """
    rows = stats.where((F.col("date") == F.lit(day)) & (F.col("region") != F.lit(ALL_REGIONS_LABEL)))
    return rows.select(
        "date",
        "event_type",
        "region",
        "total_events",
        to_rounded_decimal("total_data_tb", 4).alias("data_tb"),
        to_rounded_decimal("total_amount", 2).alias("amount"),
    ).orderBy(F.col("total_events").desc(), F.col("event_type").asc_nulls_first(), F.col("region").asc_nulls_first())


def data_per_user_by_day(events: DataFrame) -> DataFrame:
    """Data traffic per UTC date and region, divided by the distinct numbers that caused it.

    Numbers are masked first, so a number's masked and full forms are one user.
    Traffic is summed per user before it is summed per region: a region holding
    most events reaches its final group as one row per user and task.
    """
    used = events.where(F.col("timestamp").isNotNull() & F.col("msisdn").isNotNull() & F.col("data_mb").isNotNull())
    per_user = used.groupBy(utc_date("timestamp").alias("date"), "region", mask_msisdn("msisdn").alias("user")).agg(
        F.sum("data_mb").alias("data_mb")
    )
    totals = per_user.groupBy("date", "region").agg(
        F.count(F.lit(1)).alias("users"), F.sum("data_mb").alias("total_data_mb")
    )
    return totals.withColumn("data_per_user_mb", F.col("total_data_mb") / F.col("users"))
