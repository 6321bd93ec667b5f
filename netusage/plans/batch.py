"""Batch jobs over the usage tables: decoding, minute totals and daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.functions.json import event_json
from netusage.operators import daily as daily_ops
from netusage.operators.decode import DECODED_COLUMNS, decode_messages, usable_events
from netusage.operators.metrics import window_metrics
from netusage.operators.numbering import numbered
from netusage.operators.quality import deduplicate_events, drop_metric_replays, quarantine
from netusage.operators.reports import latest_day
from netusage.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from netusage.session import run_folder
from netusage.sources.sinks import publish_messages_to_folder, publish_topic, write_quarantine
from netusage.sources.tables import between_days, read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events")


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "real_time_metrics")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_messages")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded: (partition, offset), decodable, field_errors and the ten fields."""
    return decode_messages(_messages(spark, data_dir)).select("partition", "offset", *DECODED_COLUMNS)


def encode_events(events: DataFrame) -> DataFrame:
    """Events as JSON topic messages: (event_id, value)."""
    return events.select("event_id", event_json().alias("value"))


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived event as an unkeyed JSON record to a topic folder; return (event_id, value).

    The messages are written once, with their event id kept alongside for
    tracing, and the returned rows are read back from what was written.
    """
    folder = f"{run_folder(spark, 'publish')}/messages"
    encoded = encode_events(_events(spark, data_dir))
    publish_messages_to_folder(encoded, folder, keep=["event_id"])
    return spark.read.parquet(folder).select("event_id", F.col("value").cast("string").alias("value"))


def archive_topic_replay(
    spark: SparkSession, data_dir: str, topic: str = "network_usage_replay", partitions: int = 3
) -> DataFrame:
    """Publish the event archive as a topic of complete records, in load order; return the topic.

    The records have the layout of the live topic, so every streaming job can be
    run over them.  Each takes the time its event was loaded as its arrival.
    """
    order = [F.col(c).asc_nulls_last() for c in ("created_at", "event_id", "timestamp", *EVENT_FIELDS[1:9])]
    placed = numbered(_events(spark, data_dir).select(*EVENT_FIELDS, "created_at"), order)
    folder = f"{run_folder(spark, 'topic-replay')}/topic"
    publish_topic(
        placed.select(
            F.lit(topic).alias("topic"),
            (F.col("position") % partitions).cast("int").alias("partition"),
            F.expr(f"position div {partitions}").alias("offset"),
            F.col("created_at").alias("arrival"),
            event_json().cast("binary").alias("value"),
        ),
        folder,
    )
    columns = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).select(*columns)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic records that cannot feed the metrics to the quarantine table; return them."""
    folder = f"{run_folder(spark, 'quarantine')}/quarantine"
    write_quarantine(quarantine(_messages(spark, data_dir)), folder)
    return spark.read.parquet(folder).select("partition", "offset", "arrival", "reason", "payload")


def minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute totals per event type and region over the typed event archive."""
    return window_metrics(_events(spark, data_dir))


def minute_metrics_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute totals over the whole topic history, with nothing dropped as late."""
    return window_metrics(usable_events(decode_messages(_messages(spark, data_dir), keep=[])))


def minute_metrics_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute totals counting each archived event once (first load per event_id)."""
    return window_metrics(deduplicate_events(_events(spark, data_dir)))


def metrics_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored minute metrics of the latest UTC day, selected by window start."""
    metrics = _metrics(spark, data_dir)
    day = latest_day(metrics)
    if day is None:
        return metrics.limit(0)
    return between_days(metrics, "window_start", day, day)


def daily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per (event type, region) of the stored minute metrics."""
    return daily_ops.daily_by_region(_metrics(spark, data_dir))


def daily_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per event type over all regions (region ``ALL``)."""
    return daily_ops.daily_all_regions(_metrics(spark, data_dir))


def daily_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest (event type, region) pair of every day, as a ``most_active`` row."""
    return daily_ops.most_active(daily_ops.daily_by_region(_metrics(spark, data_dir)))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of every day of the stored minute metrics."""
    return daily_ops.daily_stats(_metrics(spark, data_dir))


def daily_stats_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics after removing replayed metric writes."""
    return daily_ops.daily_stats(drop_metric_replays(_metrics(spark, data_dir)))


def daily_stats_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics end to end from the typed event archive through minute totals."""
    return daily_ops.daily_stats(window_metrics(_events(spark, data_dir)))


def backfill_daily_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics end to end from the raw topic: decode, minute totals, daily rollup."""
    events = usable_events(decode_messages(_messages(spark, data_dir), keep=[]))
    return daily_ops.daily_stats(window_metrics(events))


def masked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event archive with every number masked to seven characters and four asterisks."""
    from netusage.functions.text import mask_msisdn

    events = _events(spark, data_dir)
    return events.withColumn("msisdn", mask_msisdn("msisdn"))


