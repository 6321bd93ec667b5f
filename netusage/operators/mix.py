"""Traffic mix: observed shares of regions, types and local hours against the plan.

Observed counts come from one grouping-sets aggregation over the events (one
scan, one shuffle, map-side partial counts).  The planned weights are a dimension
table joined to the aggregated rows, never to the raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.time import daily_load_total, local_hour, time_band, utc_date

DIMENSIONS = ["region", "event_type"]


def _expected(weights: DataFrame) -> DataFrame:
    """weights with ``expected_share`` = weight / the dimension's total weight."""
    total = F.sum("weight").over(Window.partitionBy("dimension"))
    return weights.select("dimension", "value", (F.col("weight") / total).alias("expected_share"))


def _observed(events: DataFrame, by: list[str]) -> DataFrame:
    """(by..., dimension, value, events) for the region and event_type dimensions."""
    agg = events.groupingSets([by + ["region"], by + ["event_type"]], *by, "region", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.grouping("region").alias("_g")
    )
    dim = F.when(F.col("_g") == 0, F.lit("region")).otherwise(F.lit("event_type"))
    value = F.when(F.col("_g") == 0, F.col("region")).otherwise(F.col("event_type"))
    return agg.select(*by, dim.alias("dimension"), value.alias("value"), "events")


def _mix(events: DataFrame, weights: DataFrame, by: list[str]) -> DataFrame:
    observed = _observed(events, by)
    # Every listed value appears for every group of ``by``, with 0 events if unseen.
    listed = weights.select("dimension", "value")
    if by:
        listed = observed.select(*by, "dimension").distinct().join(listed, "dimension")
    rows = observed.unionByName(listed.withColumn("events", F.lit(0).cast("long")))
    merged = rows.groupBy(*by, "dimension", "value").agg(F.sum("events").alias("events"))
    total = F.sum("events").over(Window.partitionBy(*by, "dimension"))
    shares = merged.withColumn("share", F.try_divide(F.col("events").cast("double"), total))
    out = shares.join(_expected(weights), ["dimension", "value"], "left")
    return out.select(*by, "dimension", "value", "events", "share", "expected_share")


def traffic_mix(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Per dimension and value: events, observed share and planned share.

    Values are exact text and NULL is a value; listed values without events
    appear with 0; unlisted values have a NULL planned share.
    """
    return _mix(events, weights, [])


def traffic_mix_by_day(events: DataFrame, weights: DataFrame) -> DataFrame:
    """:func:`traffic_mix` per UTC date of the event time; events without a time are left out."""
    dated = events.where(F.col("timestamp").isNotNull()).withColumn("date", utc_date("timestamp"))
    return _mix(dated, weights, ["date"])


def activity_by_local_hour(events: DataFrame, offset_hours: int = 6) -> DataFrame:
    """Events per local hour (fixed UTC offset) against the planned load factors.

    One row per hour 0-23, also hours without events.  ``share`` is the hour's
    part of all counted events (0 if none); ``expected_share`` is the hour's
    factor over the sum of the 24 factors.
    """
    spark = events.sparkSession
    timed = events.where(F.col("timestamp").isNotNull())
    counts = timed.groupBy(local_hour("timestamp", offset_hours).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("events")
    )
    band, factor = time_band(F.col("local_hour"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("local_hour"))
    hours = hours.select("local_hour", band.alias("band"), factor.alias("load_factor"))
    joined = hours.join(counts, "local_hour", "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("long"))
    total = F.sum("events").over(Window.partitionBy(F.lit(0)))
    return joined.select(
        "local_hour",
        "band",
        "load_factor",
        "events",
        F.coalesce(F.try_divide(F.col("events").cast("double"), total), F.lit(0.0)).alias("share"),
        (F.col("load_factor") / F.lit(daily_load_total())).alias("expected_share"),
    ).orderBy("local_hour")
