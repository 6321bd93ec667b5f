"""Minute totals that late records still correct.

The plain minute-metrics stream drops a record whose minute is already closed.
This one keeps it in a table of its own and adds it to its minute.

A micro-batch is judged by its records' arrival times, as if they had been read
every ``trigger_seconds``.  After an outage, when one batch holds hours of
records, the same ones are late as without it.

Every batch stores its own share of the minute totals first.  The stretches of
time that it touches are then summed up anew from all shares and replaced as a whole, so a
batch repeated after a failure changes nothing.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netusage.operators import replay
from netusage.operators.decode import decode_messages, usable_events
from netusage.sources.sinks import replace_partitions, write_batch_idempotently
from netusage.streaming.jobs import StreamSettings, start_batches

log = logging.getLogger(__name__)

STRETCH_SECONDS = 6 * 3600
"""Corrected minutes are replaced together for this long: a folder of a quarter of a day."""

KEY = ["window_start", "event_type", "region"]
SHARES = (
    "window_start timestamp, event_type string, region string, event_count long, total_duration long, total_data_mb double,"
    " total_amount double, late_count long, stretch long, batch_id long"
)
MAXIMA = "batch long, batch_max timestamp, batch_id long"


@dataclasses.dataclass(frozen=True)
class CorrectedTables:
    """Where the stream writes: corrected minutes, late records, and what it needs to go on."""

    folder: str

    @property
    def minutes(self) -> str:
        return f"{self.folder}/minutes"

    @property
    def late(self) -> str:
        return f"{self.folder}/late_records"

    @property
    def shares(self) -> str:
        return f"{self.folder}/batch_shares"

    @property
    def maxima(self) -> str:
        return f"{self.folder}/latest_times"


def _totals(rows: DataFrame, columns: list[str], **named) -> DataFrame:
    sums = {"event_count": "event_count", "total_duration": "total_duration", "total_data_mb": "total_data_mb", "total_amount": "total_amount", "late_count": "late_count"}
    return rows.groupBy(*columns).agg(*(F.sum(source).alias(name) for name, source in (sums | named).items()))


def write_corrected_batch(events: DataFrame, batch_id: int, tables: CorrectedTables, trigger_seconds: int, delay_seconds: int) -> None:
    """Add one micro-batch of usable records to the tables; repeating it changes nothing."""
    spark = events.sparkSession
    earlier = None
    if batch_id:
        known = spark.read.schema(MAXIMA).parquet(tables.maxima).where(F.col("batch_id") < batch_id)
        earlier = known.where(F.col("batch_id") == known.agg(F.max("batch_id")).scalar()).drop("batch_id")
    judged = replay.classify_lateness(
        events, trigger_seconds=trigger_seconds, delay_seconds=delay_seconds, earlier=earlier
    ).persist()
    try:
        write_batch_idempotently(replay.late_drops(judged), batch_id, tables.late)
        counted = judged.withColumns({"event_count": F.lit(1).cast("long"), "late_count": F.col("late").cast("long")})
        shares = _totals(counted, KEY, total_duration="duration_seconds", total_data_mb="data_mb", total_amount="amount")
        stretch = F.floor(F.unix_seconds("window_start") / STRETCH_SECONDS)
        write_batch_idempotently(shares.withColumn("stretch", stretch), batch_id, tables.shares, ["stretch"])
        maxima = replay.batch_maxima(judged, trigger_seconds=trigger_seconds)
        if earlier is not None:
            maxima = maxima.unionByName(earlier).groupBy("batch").agg(F.max("batch_max").alias("batch_max"))
        write_batch_idempotently(replay.carried_maxima(maxima), batch_id, tables.maxima)
    finally:
        judged.unpersist()
    _correct_minutes(spark, batch_id, tables, delay_seconds)


def _correct_minutes(spark: SparkSession, batch_id: int, tables: CorrectedTables, delay_seconds: int) -> None:
    """Sum up the stretches in which the batch changed or closed a minute, and replace them."""
    maxima = spark.read.schema(MAXIMA).parquet(tables.maxima)
    latest = lambda before: maxima.where(F.col("batch_id") < before).agg(F.max("batch_max")).first()[0]
    newest, previous = latest(batch_id + 1), latest(batch_id)
    if newest is None:
        return
    end = F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    delay = F.expr(f"INTERVAL {delay_seconds} SECONDS")
    shares = spark.read.schema(SHARES).parquet(tables.shares).where(F.col("batch_id") <= batch_id)
    closed = shares.where(end <= F.lit(newest) - delay)
    touched = F.col("batch_id") == batch_id
    if previous is not None:
        touched |= end > F.lit(previous) - delay
    stretches = closed.where(touched).select("stretch").distinct()
    minutes = _totals(closed.join(stretches, "stretch", "left_semi"), [*KEY, "stretch"])
    minutes = minutes.withColumns({"window_end": end, "processed_at": F.current_timestamp()})
    replace_partitions(minutes, tables.minutes, ["stretch"], files_per_partition=1)


def start_corrected_metrics_stream(
    records: DataFrame,
    tables: CorrectedTables,
    settings: StreamSettings,
    trigger_seconds: int = replay.DEFAULT_TRIGGER_SECONDS,
    delay_seconds: int = replay.DEFAULT_DELAY_SECONDS,
) -> StreamingQuery:
    """Keep the minute totals right as records arrive, late ones included.

    A minute is stored once the watermark passes it, and again whenever a late
    record corrects it: one row per minute, type and region, whose
    ``late_count`` tells how many of its records came too late.  The late records
    themselves, with the watermark that each missed, are kept beside it.
    Records must arrive in about the order of their arrival times.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        events = usable_events(decode_messages(batch.withColumnRenamed("timestamp", "arrival"), keep=["partition", "offset", "arrival"]))
        write_corrected_batch(events, batch_id, tables, trigger_seconds, delay_seconds)
        log.info("batch %d: corrected minutes written", batch_id)

    return start_batches(records, write, settings)
