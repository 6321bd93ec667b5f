"""Expected events per region and hour, one day ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date

HISTORY_DAYS = 7


def hourly_forecast(events: DataFrame, regions: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Events per date, UTC hour and region beside what was expected the day before.

    The expected number is the region's daily average over the last ``days``
    days, spread over the hours as all regions together were.  It rests only on
    events loaded before the date begins.  Every date with events is forecast
    but the first ``days``, and so is the day after the last, whose ``events``
    are null.  ``regions`` lists the regions (column value) to report; events of
    others, and those without a time, don't count.

    ``events`` holds each event once.  They are first summed by date, hour,
    region and load date; all later steps work on these few rows.
    """
    known = regions.select(F.col("value").alias("region")).distinct()
    hour = (F.pmod(F.unix_micros("timestamp"), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")
    counts = events.where("timestamp IS NOT NULL").join(known, "region", "left_semi").groupBy(
        utc_date("timestamp").alias("event_date"), utc_date("created_at").alias("loaded"), hour.alias("hour"), "region"
    ).agg(F.count(F.lit(1)).alias("n"))

    # An event counts for the dates up to ``days`` later that begin after it was loaded.
    first, last = F.greatest("event_date", "loaded") + F.expr("INTERVAL 1 DAY"), F.col("event_date") + F.expr(f"INTERVAL {days} DAYS")
    dates = F.when(first <= last, F.sequence(first.cast("date"), last.cast("date"))).otherwise(F.array())
    history = counts.select("event_date", "hour", "region", "n", F.explode(dates).alias("date"))
    by_region = history.groupBy("date", "region").agg(F.sum("n").alias("region_events"))
    by_hour = history.groupBy("date", "hour").agg(F.sum("n").alias("hour_events"))
    whole = history.groupBy("date").agg(F.sum("n").alias("all_events"), F.count_distinct("event_date").alias("held"))

    dated = counts.groupBy(F.col("event_date").alias("date")).agg(F.lit(True).alias("past"))
    after = dated.agg((F.max("date") + F.expr("INTERVAL 1 DAY")).cast("date").alias("date"), F.lit(False).alias("past"))
    wanted = dated.withColumn("nth", F.row_number().over(Window.orderBy("date"))).where(F.col("nth") > days).drop("nth")
    wanted = wanted.unionByName(after.where("date IS NOT NULL"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    cells = wanted.select("date", "past", hours).select(
        "*", F.explode(known.agg(F.collect_list("region")).scalar()).alias("region")
    )

    seen = counts.groupBy(F.col("event_date").alias("date"), "hour", "region").agg(F.sum("n").alias("seen"))
    joined = cells.join(seen, ["date", "hour", "region"], "left").join(whole, "date", "left")
    joined = joined.join(by_region, ["date", "region"], "left").join(by_hour, ["date", "hour"], "left")
    expected = F.col("region_events") / F.col("held") * F.col("hour_events") / F.col("all_events")
    return joined.select(
        "date", "hour", "region",
        F.when(F.col("past"), F.coalesce("seen", F.lit(0))).alias("events"),
        F.coalesce(expected, F.lit(0.0)).alias("forecast"),
    )
