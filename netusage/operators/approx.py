"""Approximate distribution statistics over the event archive.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which aggregate partially in every task, so their cost per
group is bounded however many events a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.functions.time import utc_date

# Relative standard error of the distinct-count sketch; 1% keeps the error
# well inside 5% on every group.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_numbers(events: DataFrame) -> DataFrame:
    """Per (UTC date, region): exact event count and approximate distinct numbers.

    Numbers are compared as exact text, so masked and unmasked forms differ.
    """
    timed = events.where(F.col("timestamp").isNotNull())
    return timed.groupBy(utc_date("timestamp").alias("date"), "region").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("msisdn", DISTINCT_RSD).cast("long").alias("numbers"),
    )


def duration_percentiles(events: DataFrame) -> DataFrame:
    """Per (UTC date, event type): events with a duration, and approximate p50 and p95 durations."""
    timed = events.where(F.col("timestamp").isNotNull() & F.col("duration_seconds").isNotNull())
    agg = timed.groupBy(utc_date("timestamp").alias("date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("duration_seconds", [0.5, 0.95], QUANTILE_ACCURACY).alias("_p"),
    )
    return agg.select(
        "date",
        "event_type",
        "events",
        F.col("_p")[0].cast("int").alias("p50_seconds"),
        F.col("_p")[1].cast("int").alias("p95_seconds"),
    )


def arrival_delay_profile(decoded: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """How late records arrive, per UTC date of the event time, to tune a stream's watermark delay.

    ``decoded`` holds usable decoded records with ``arrival`` and ``timestamp``.
    ``lag`` is arrival minus event time in seconds (negative when a producer's
    clock runs ahead).  Per date: records, approximate p50/p95/p99 and the
    largest lag, the share of records arriving more than ``delay_seconds``
    after their event time (candidates to be dropped by a watermark of that
    delay) and the share arriving before their event time.
    """
    lag = (F.unix_micros("arrival") - F.unix_micros("timestamp")) / F.lit(1_000_000)
    timed = decoded.select(utc_date("timestamp").alias("date"), lag.alias("lag"))
    agg = timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_p"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg((F.col("lag") > delay_seconds).cast("double")).alias("share_over_delay"),
        F.avg((F.col("lag") < 0).cast("double")).alias("share_ahead"),
    )
    return agg.select(
        "date",
        "records",
        F.col("_p")[0].alias("p50_lag_seconds"),
        F.col("_p")[1].alias("p95_lag_seconds"),
        F.col("_p")[2].alias("p99_lag_seconds"),
        "max_lag_seconds",
        "share_over_delay",
        "share_ahead",
    )
