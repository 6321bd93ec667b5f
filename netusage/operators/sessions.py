"""Calls and data sessions in progress at the same time, for planning network capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from netusage.schema import DURATION_RANGES


def peak_sessions(events: DataFrame) -> DataFrame:
    """Sessions per UTC date, event type and region, and the most in progress at one instant.

    A session runs from its event time to ``duration_seconds`` later, the end
    excluded; types without a duration and durations that break the event
    contract are left out.  ``peak_at`` is the first instant of the peak and
    ``session_hours`` the time in progress within the date.

    Sessions are cut at full hours.  Whatever is in progress at an hour's start
    begins there anew, so each hour is counted for itself and a busy region is
    spread over as many tasks as there are hours.
    """
    kind, seconds = F.col("event_type"), F.col("duration_seconds")
    valid = F.lit(False)
    for name, (low, high) in DURATION_RANGES.items():
        valid |= (kind == name) & seconds.between(low, high)
    begin = F.unix_micros("timestamp")
    sessions = events.where(valid & F.col("timestamp").isNotNull()).select(
        "event_type", "region", begin.alias("begin"), (begin + seconds.cast("long") * 1_000_000).alias("end")
    )
    hour_of = lambda micros: micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))
    hours = F.sequence(hour_of(F.col("begin")), hour_of(F.col("end") - 1), F.lit(MICROS_PER_HOUR))
    parts = sessions.select("*", F.explode(hours).alias("hour")).select(
        "event_type", "region", "hour",
        F.greatest("begin", "hour").alias("from"),
        F.least(F.col("end"), F.col("hour") + MICROS_PER_HOUR).alias("to"),
        # A session counts once on a date: in the hour where it begins, or at midnight.
        ((F.col("begin") >= F.col("hour")) | (F.pmod("hour", F.lit(MICROS_PER_DAY)) == 0)).cast("long").alias("counts"),
    )
    change = lambda at, by, counts, micros: F.struct(at.alias("at"), F.lit(by).alias("by"), counts.alias("counts"), micros.alias("micros"))
    none = F.lit(0).cast("long")
    both = F.array(change(F.col("from"), 1, F.col("counts"), F.col("to") - F.col("from")), change(F.col("to"), -1, none, none))
    group = ["event_type", "region", "hour"]
    changes = parts.select(*group, F.inline(both)).groupBy(*group, "at").agg(
        F.sum("by").alias("by"), F.sum("counts").alias("counts"), F.sum("micros").alias("micros")
    )
    running = F.sum("by").over(Window.partitionBy(*group).orderBy("at"))
    in_progress = changes.withColumn("highest", F.struct((-running).alias("less"), "at"))
    date = utc_date(F.timestamp_micros("hour")).alias("date")
    found = in_progress.groupBy(date, "event_type", "region").agg(
        F.sum("counts").alias("sessions"), F.min("highest").alias("highest"), (F.sum("micros") / MICROS_PER_HOUR).alias("session_hours")
    )
    return found.select(
        "date", "event_type", "region", "sessions",
        (-F.col("highest.less")).alias("peak_sessions"),
        F.timestamp_micros("highest.at").alias("peak_at"),
        "session_hours",
    )
