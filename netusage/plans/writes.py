"""Jobs that change stored tables: daily replacement, backfills, compaction, archive merge.

Each job first copies the given stored table into a fresh table below the
session's shared folder, runs the write there, and returns that table read
back, so the input tables themselves are never modified.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.functions.time import utc_date
from netusage.operators.archive import first_arrivals, unseen_events
from netusage.operators.decode import decode_messages
from netusage.operators.quality import deduplicate_events, drop_metric_replays
from netusage.operators.reports import latest_day
from netusage.plans.daily_jobs import backfill_days, read_daily_table, run_daily_job, run_nightly
from netusage.plans.reports import GATE_RANGE
from netusage.schema import ARCHIVE_COLUMNS, DAILY_SCHEMA, METRIC_COLUMNS
from netusage.session import run_folder
from netusage.sources.sinks import archive_buckets, clustered, create_keyed_archive, rewrite_partitions, write_table
from netusage.sources.stream_tables import read_stream_table
from netusage.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def stage_daily_table(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Copy the stored daily statistics into a date-partitioned table; returns its path."""
    path = f"{folder}/daily_stats"
    stored = read_table(spark, data_dir, "stored_daily_stats").select(*DAILY_SCHEMA.fieldNames())
    write_table(clustered(stored, ["date"]), path, ["date"])
    return path


def stage_metrics_table(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Copy the stored minute metrics into a table partitioned by UTC date; returns its path."""
    path = f"{folder}/real_time_metrics"
    metrics = read_table(spark, data_dir, "real_time_metrics").select(*METRIC_COLUMNS)
    write_table(clustered(metrics.withColumn("date", utc_date("window_start")), ["date"]), path, ["date"])
    return path


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every day present in the minute metrics and replace those days in the daily table."""
    folder = run_folder(spark, "daily-backfill")
    table = stage_daily_table(spark, data_dir, folder)
    backfill_days(spark, read_table(spark, data_dir, "real_time_metrics"), table)
    return read_daily_table(spark, table)


def daily_stats_job(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Roll one day (default: the latest day of the metrics) into the daily table and return the table."""
    folder = run_folder(spark, "daily-job")
    table = stage_daily_table(spark, data_dir, folder)
    metrics_path = table_path(data_dir, "real_time_metrics")
    day = day or latest_day(spark.read.parquet(metrics_path))
    if day is not None:
        run_daily_job(spark, metrics_path, table, day)
    return read_daily_table(spark, table)


def nightly_daily_run(
    spark: SparkSession, data_dir: str, first: dt.date = GATE_RANGE[0], last: dt.date = GATE_RANGE[1]
) -> DataFrame:
    """Gate, roll up, replace and validate each date of a range; returns the per-date summary."""
    folder = run_folder(spark, "nightly")
    table = stage_daily_table(spark, data_dir, folder)
    metrics_path = table_path(data_dir, "real_time_metrics")
    result = run_nightly(spark, metrics_path, table, first, last)
    return result.summary


def compact_metric_replays(spark: SparkSession, table_path: str, days: list[dt.date] | None = None) -> list[dt.date]:
    """Remove replayed writes from a date-partitioned metrics table, rewriting only affected days.

    With ``days`` given, exactly those days are rewritten (replays removed,
    and a stream table's per-batch partitions merged into one), which is the
    routine compaction of closed days.  Otherwise the affected days are found
    with one aggregation.  See :func:`netusage.sources.sinks.rewrite_partitions`
    for how the days are swapped in.  Returns the days rewritten; a clean
    table is left alone.
    """
    table = read_stream_table(spark, table_path)
    if days is None:
        content = [c for c in METRIC_COLUMNS if c != "processed_at"]
        repeated = table.groupBy("date", *content).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        days = sorted(r["date"] for r in repeated.select("date").distinct().collect())
    if not days:
        return []
    cleaned = drop_metric_replays(table.where(F.col("date").isin(days))).withColumn("date", utc_date("window_start"))
    rewrite_partitions(table, table_path, "date", cleaned, run_folder(spark, "metrics-compaction"))
    log.info("compacted %d days of minute metrics", len(days))
    return days


def compact_archive_days(spark: SparkSession, archive_path: str, days: list[dt.date], files_per_day: int = 8) -> None:
    """Merge the per-batch partitions a stream wrote for closed event dates of the archive.

    Rows are kept as they are (the archive keeps every record); only their
    files are rewritten, ``files_per_day`` files per date (a day of a busy
    archive is large, so it is split by a hash of the rows).
    """
    if not days:
        return
    archive = read_stream_table(spark, archive_path, "event_date")
    rows = archive.where(F.col("event_date").isin(days))
    rewrite_partitions(archive, archive_path, "event_date", rows, run_folder(spark, "archive-compaction"), files_per_day)


def metrics_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute metrics table after removing replayed writes, rewritten in place."""
    folder = run_folder(spark, "metrics-cleanup")
    path = stage_metrics_table(spark, data_dir, folder)
    compact_metric_replays(spark, path)
    return spark.read.parquet(path).select(*METRIC_COLUMNS)


def merge_into_archive(spark: SparkSession, decoded: DataFrame, table: str) -> None:
    """Insert decoded events whose event_id the archive lacks; existing rows are never touched.

    ``table`` was made by :func:`netusage.sources.sinks.create_keyed_archive`.
    The new events are stored first, so that the join's plan starts from a table
    and takes over the archive's buckets.
    """
    staged, archive = f"{run_folder(spark, 'archive-merge-source')}/source", spark.table(table)
    first_arrivals(decoded).write.parquet(staged)
    unseen_events(spark.read.parquet(staged), archive, archive_buckets(archive, table)).write.insertInto(table)


def archive_merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed event archive after merging the decoded topic into it."""
    folder = run_folder(spark, "archive-merge")
    table = "events_" + folder.rpartition("-")[2]
    create_keyed_archive(deduplicate_events(read_table(spark, data_dir, "usage_events")), table, f"{folder}/events", buckets=16)
    messages = read_table(spark, data_dir, "usage_messages").withColumnRenamed("timestamp", "arrival")
    merge_into_archive(spark, decode_messages(messages, keep=["partition", "offset", "arrival"]), table)
    return spark.table(table).select(*ARCHIVE_COLUMNS)
