"""Traffic spike alerts on minute metrics.

A minute is a spike when its event count is far above the recent normal for
its (event_type, region): at least ``min_events`` events and more than
``threshold`` sample standard deviations above the mean of the same group's
counts over the preceding ``lookback`` (the minute itself excluded).

The normal is judged by time.  A covered minute, one in which any group has a
row, counts as zero for every group without a row there, so a burst after a
silence is an alert.  Minutes of an outage have no rows at all and don't count;
at least ``min_history`` covered minutes are needed to judge from.

Replayed metric rows are removed first, so a replay never looks like a spike.
Trailing windows are evaluated per hour bucket: each row is placed in its own
hour and, as context only, in the following hours that its lookback reaches.  A
group holding a third of all rows is therefore still split into hour-sized
tasks instead of one task per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.operators.quality import drop_metric_replays

BUCKET_SECONDS = 3600


def _placed(rows: DataFrame, lookback: int) -> DataFrame:
    """Rows repeated in every hour bucket they serve; ``_shift`` 0 marks a row's own hour."""
    reach = -(-lookback // BUCKET_SECONDS)
    seconds = F.unix_seconds("window_start")
    shifted = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("_shift"))
    bucket = F.floor(seconds / F.lit(BUCKET_SECONDS)) + F.col("_shift")
    return shifted.select("*", bucket.alias("_bucket"), seconds.alias("_t"))


def spike_alerts(
    metrics: DataFrame,
    lookback_minutes: int = 60,
    threshold: float = 3.0,
    min_events: int = 5,
    min_history: int = 10,
) -> DataFrame:
    """Minutes whose traffic jumps sharply above normal for their type and region.

    Output: the finding columns event_id (always NULL), event_type,
    anomaly_type ``traffic_spike`` and anomaly_description, then window_start,
    region, event_count, baseline_mean, baseline_stddev and baseline_minutes.
    """
    lookback = lookback_minutes * 60
    # One count per (minute, type, region); several written versions of a
    # minute are added up, as a daily rollup would.
    minutes = (
        drop_metric_replays(metrics)
        .groupBy("window_start", "event_type", "region")
        .agg(F.sum("event_count").alias("event_count"))
    )
    covered = metrics.select("window_start").distinct()
    by_time = Window.partitionBy("_bucket").orderBy("_t").rangeBetween(-lookback, -1)
    history = (
        _placed(covered, lookback)
        .select("window_start", "_shift", F.count(F.lit(1)).over(by_time).alias("baseline_minutes"))
        .where((F.col("_shift") == 0) & (F.col("baseline_minutes") >= min_history))
        .drop("_shift")
    )
    by_group = Window.partitionBy("event_type", "region", "_bucket").orderBy("_t").rangeBetween(-lookback, -1)
    count = F.col("event_count").cast("double")
    seen = (
        _placed(minutes, lookback)
        .select(
            "window_start",
            "event_type",
            "region",
            "event_count",
            "_shift",
            F.coalesce(F.sum(count).over(by_group), F.lit(0.0)).alias("_sum"),
            F.coalesce(F.sum(count * count).over(by_group), F.lit(0.0)).alias("_squares"),
        )
        .where((F.col("_shift") == 0) & (F.col("event_count") >= min_events))
    )
    n, total, squares = (F.col(c).cast("double") for c in ("baseline_minutes", "_sum", "_squares"))
    spread = n * squares - total * total
    # Compared in whole numbers, so that exactly ``threshold`` deviations are no alert.
    above = n * F.col("event_count") - total
    jumps = (above > 0) & (above * above * (n - 1) > F.lit(float(threshold) ** 2) * n * spread)
    alerts = seen.join(history, "window_start").where(jumps).select(
        "window_start",
        "event_type",
        "region",
        "event_count",
        (total / n).alias("baseline_mean"),
        F.sqrt(spread / (n * (n - 1))).alias("baseline_stddev"),
        "baseline_minutes",
    )
    description = F.format_string(
        "%s UTC, region %s: %d events in the minute against a normal %.2f (sd %.2f) over %d earlier minutes",
        F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "yyyy-MM-dd HH:mm"),
        F.coalesce("region", F.lit("unknown")),
        F.col("event_count"),
        F.col("baseline_mean"),
        F.col("baseline_stddev"),
        F.col("baseline_minutes"),
    )
    return alerts.select(
        F.lit(None).cast("string").alias("event_id"),
        "event_type",
        F.lit("traffic_spike").alias("anomaly_type"),
        description.alias("anomaly_description"),
        "window_start",
        "region",
        "event_count",
        "baseline_mean",
        "baseline_stddev",
        "baseline_minutes",
    )
