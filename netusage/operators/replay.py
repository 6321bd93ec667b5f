"""What the minute-metrics stream keeps and drops, reconstructed in batch.

The live stream reads the topic in micro-batches of ``trigger`` seconds of
arrival time.  Each batch runs with the watermark left by the batches before
it: the latest event time seen so far minus ``delay``.  A record whose window
ends at or before that watermark is dropped as late, and a window is written
once the watermark passes its end.

Auditing that policy over a topic's history needs no stream: the watermark
of every batch is a running maximum over the per-batch maxima of event time.
Batches are bounded by the time span, not by the data (2,880 per day at 30 s),
and the running maximum is computed per day plus a prefix over days, so no
task holds more than one day of batch maxima.  Records are then joined to
their batch's watermark on the batch number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.time import minute_start
from netusage.operators.metrics import window_metrics
from netusage.session import run_folder

DEFAULT_TRIGGER_SECONDS = 30
DEFAULT_DELAY_SECONDS = 120
WINDOW_SECONDS = 60


def arrival_batch(arrival: str, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> Column:
    """Number of the micro-batch that reads a record arriving at ``arrival``."""
    m = F.unix_micros(F.col(arrival))
    size = trigger_seconds * 1_000_000
    return ((m - F.pmod(m, F.lit(size))) / F.lit(size)).cast("long")


def batch_maxima(events: DataFrame, arrival: str = "arrival", trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> DataFrame:
    """(batch, batch_max): the latest event time of every arrival batch holding usable events."""
    return events.groupBy(arrival_batch(arrival, trigger_seconds).alias("batch")).agg(F.max("timestamp").alias("batch_max"))


def carried_maxima(maxima: DataFrame) -> DataFrame:
    """The last batch and, as the one before it, all earlier ones together: all that later records need."""
    last = maxima.agg(F.max("batch")).scalar()
    batch = F.when(F.col("batch") < last, last - 1).otherwise(last)
    return maxima.groupBy(batch.alias("batch")).agg(F.max("batch_max").alias("batch_max"))


def batch_watermarks(
    per_batch: DataFrame, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """(batch, watermark) for every arrival batch of :func:`batch_maxima`.

    The first batch has no watermark (NULL): nothing is late yet.
    """
    batches_per_day = 86_400 // trigger_seconds
    per_batch = per_batch.withColumn("day", F.floor(F.col("batch") / F.lit(batches_per_day)))
    # Latest event time of the earlier batches of the same day ...
    within = Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_before_in_day", F.max("batch_max").over(within))
    # ... and of all earlier days (one row per day, a small ordered window).
    days = per_batch.groupBy("day").agg(F.max("batch_max").alias("day_max"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before_day", F.max("day_max").over(earlier)).select("day", "_before_day")
    seen = F.greatest("_before_in_day", "_before_day")
    out = per_batch.join(days, "day").select(
        "batch", (seen - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark")
    )
    return out


def classify_lateness(
    events: DataFrame,
    arrival: str = "arrival",
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Each usable record with its batch watermark and ``late`` flag.

    ``late`` is true when the record's minute window ends at or before the
    watermark in force for its arrival batch.  ``earlier`` holds the maxima of
    records that arrived before ``events`` (see :func:`carried_maxima`).
    """
    # One row per arrival batch, stored so that Spark knows its size and can
    # broadcast it; a burst batch is then not gathered into one task.
    path = run_folder(events.sparkSession, "batch-watermarks")
    maxima = batch_maxima(events, arrival, trigger_seconds)
    if earlier is not None:
        maxima = maxima.unionByName(earlier).groupBy("batch").agg(F.max("batch_max").alias("batch_max"))
    batch_watermarks(maxima, trigger_seconds, delay_seconds).write.parquet(path)
    marks = events.sparkSession.read.parquet(path)
    tagged = events.withColumn("batch", arrival_batch(arrival, trigger_seconds)).join(marks, "batch")
    window_start = minute_start("timestamp")
    window_end = window_start + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    late = F.coalesce(window_end <= F.col("watermark"), F.lit(False))
    return tagged.withColumn("window_start", window_start).withColumn("late", late).drop("batch")


def late_drops(classified: DataFrame) -> DataFrame:
    """Records the stream drops as late: partition, offset, arrival, event_time, window_start, watermark."""
    return classified.where("late").select(
        "partition", "offset", "arrival", F.col("timestamp").alias("event_time"), "window_start", "watermark"
    )


def final_watermark(events: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS):
    """Watermark after the last batch: latest event time minus the delay (a one-row DataFrame)."""
    return events.agg((F.max("timestamp") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("final_watermark"))


def closed_windows(minutes: DataFrame, final: DataFrame) -> DataFrame:
    """Minute rows whose window ended at or before the final watermark (the ones a stream has written)."""
    return minutes.where(F.col("window_end") <= final.scalar())


def stream_minute_totals(classified: DataFrame, final: DataFrame) -> DataFrame:
    """The minute totals the stream writes: kept records, closed windows only."""
    kept = classified.where(~F.col("late")).drop("window_start")
    return closed_windows(window_metrics(kept), final)


def late_loss_by_window(batch_minutes: DataFrame, stream_minutes: DataFrame, final: DataFrame) -> DataFrame:
    """Closed windows where the stream counted fewer events than a batch recount.

    Keys are matched NULL-safely; a window the stream never wrote has
    ``stream_count`` 0.  The summed ``lost`` equals the number of late drops.
    """
    key = ["window_start", "event_type", "region"]
    b = closed_windows(batch_minutes, final).select(*key, F.col("event_count").alias("batch_count"))
    s = stream_minutes.select(*[F.col(k).alias(f"_s_{k}") for k in key], F.col("event_count").alias("stream_count"))
    cond = [b[k].eqNullSafe(s[f"_s_{k}"]) for k in key]
    joined = b.join(s, cond, "left").select(*key, "batch_count", F.coalesce("stream_count", F.lit(0)).cast("long").alias("stream_count"))
    return joined.where(F.col("batch_count") > F.col("stream_count")).withColumn(
        "lost", F.col("batch_count") - F.col("stream_count")
    )
