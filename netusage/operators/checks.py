"""Checks around the daily rollup: the input gate and the output validation."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netusage.functions.time import utc_date
from netusage.operators.daily import daily_stats
from netusage.schema import DAILY_COLUMNS
from netusage.sources.tables import between_days

log = logging.getLogger(__name__)


class NoInputError(RuntimeError):
    """Raised when a day that must be rolled up has no minute metrics."""


def date_range(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date first..last (a calendar spine of bounded size)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def availability(metrics: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per date first..last: metric rows starting that UTC day, and whether the rollup may run.

    The metrics are filtered to the range at the scan and counted per date in
    one aggregation; the calendar spine supplies dates without rows.
    """
    counts = between_days(metrics, "window_start", first, last).groupBy(utc_date("window_start").alias("date")).agg(
        F.count(F.lit(1)).alias("records")
    )
    spine = date_range(metrics.sparkSession, first, last)
    out = spine.join(counts, "date", "left").select("date", F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    return out.withColumn("available", F.col("records") > 0).orderBy("date")


def require_available(report: DataFrame) -> DataFrame:
    """Fail when any date of an availability report has no input rows."""
    missing = [r["date"] for r in report.where(~F.col("available")).select("date").collect()]
    if missing:
        raise NoInputError(f"no minute metrics for {', '.join(str(d) for d in missing)}")
    return report


def validation_summary(stats: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per date first..last: stored rows and distinct non-NULL types and regions.

    Labels such as ``ALL`` and ``most_active`` count as values; a date without
    rows gives zeros and ``has_rows`` false.
    """
    rows = stats.where(F.col("date").between(F.lit(first), F.lit(last)))
    counts = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("event_type").alias("event_types"),
        F.count_distinct("region").alias("regions"),
    )
    spine = date_range(stats.sparkSession, first, last)
    out = spine.join(counts, "date", "left").select(
        "date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_records", "event_types", "regions")]
    )
    return out.withColumn("has_rows", F.col("total_records") > 0).orderBy("date")


def warn_empty_days(summary: DataFrame) -> list[dt.date]:
    """Log a warning for each date of a validation summary without rows; never fails."""
    empty = [r["date"] for r in summary.where(~F.col("has_rows")).select("date").collect()]
    for day in empty:
        log.warning("daily statistics for %s have no rows", day)
    return empty


def minute_coverage(metrics: DataFrame) -> DataFrame:
    """Per UTC date: how many of its 1,440 minutes have metric rows, and the longest gap between them.

    A stream that was down leaves a run of minutes without rows; a quiet day
    has rows spread over the day.  ``longest_gap_minutes`` is the largest
    number of minutes without rows between two covered minutes of the date
    (0 when covered minutes are consecutive).  The per-date window holds at
    most 1,440 distinct minutes, whatever the data volume.
    """
    minutes = metrics.select(utc_date("window_start").alias("date"), F.col("window_start")).distinct()
    w = Window.partitionBy("date").orderBy("window_start")
    gap = (F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(w))) / 60 - 1
    with_gap = minutes.withColumn("_gap", gap)
    out = with_gap.groupBy("date").agg(
        F.count(F.lit(1)).alias("covered_minutes"),
        F.min("window_start").alias("first_minute"),
        F.max("window_start").alias("last_minute"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap_minutes"),
    )
    return out.select(
        "date",
        "covered_minutes",
        (F.col("covered_minutes") / F.lit(1440)).alias("coverage"),
        "first_minute",
        "last_minute",
        "longest_gap_minutes",
    )


def reconcile_daily(stored: DataFrame, metrics: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys of the stored daily table that don't agree with a rollup of the minute metrics.

    Only dates with metric rows are compared.  ``status`` is ``missing`` (not
    stored), ``extra`` (only stored), ``repeated`` (several rows on a side) or
    ``changed`` (a figure differs by more than ``tolerance`` of the larger one).
    Both sides are stacked and grouped once, which also matches NULL keys.
    """
    key, figures = DAILY_COLUMNS[:3], DAILY_COLUMNS[3:]
    dates = metrics.select(utc_date("window_start").alias("date")).distinct()
    old = stored.select(*DAILY_COLUMNS).join(dates, "date", "left_semi").withColumn("_stored", F.lit(True))
    new = daily_stats(metrics).select(*DAILY_COLUMNS).withColumn("_stored", F.lit(False))

    sides = {"old": F.col("_stored"), "new": ~F.col("_stored")}
    totals = []
    for side, mine in sides.items():
        totals.append(F.count(F.when(mine, 1)).alias(f"{side}_rows"))
        totals.append(F.sum(F.when(mine, F.col("total_events"))).alias(f"{side}_events"))
        # With one row on a side, the maximum is that row's figure.
        totals += [F.max(F.when(mine, F.col(c))).alias(f"{side}_{c}") for c in figures]
    both = old.unionByName(new).groupBy(*key).agg(*totals)

    changed = F.lit(False)
    for c in figures:
        a, b = F.col(f"old_{c}"), F.col(f"new_{c}")
        apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        changed = changed | (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))
    status = (
        F.when(F.col("old_rows") == 0, "missing")
        .when(F.col("new_rows") == 0, "extra")
        .when((F.col("old_rows") > 1) | (F.col("new_rows") > 1), "repeated")
        .when(changed, "changed")
    )
    return both.select(
        *key, status.alias("status"), F.col("old_events").alias("stored_events"), F.col("new_events").alias("current_events")
    ).where(F.col("status").isNotNull())
