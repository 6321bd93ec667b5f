"""The daily rollup and its scheduled runs: roll up, replace days, validate.

The stored daily table is a Parquet table partitioned by ``date``.  Replacing
a day swaps its partition with dynamic partition overwrite in one commit,
other days are untouched, and a day without metric rows writes nothing, so
every job here can be rerun with the same result.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import re
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.functions.time import utc_date
from netusage.operators.checks import availability, validation_summary, warn_empty_days
from netusage.operators.daily import daily_stats
from netusage.schema import DAILY_SCHEMA
from netusage.session import shared_dir
from netusage.sources.sinks import replace_partitions
from netusage.sources.tables import read_metrics

log = logging.getLogger(__name__)

_DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def parse_run_date(text: str) -> dt.date:
    """The run date of a job argument; rejects anything but a valid YYYY-MM-DD."""
    if not isinstance(text, str) or not _DATE_TEXT.match(text):
        raise ValueError(f"run date must be YYYY-MM-DD, got {text!r}")
    return dt.date.fromisoformat(text)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily table in its column order."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_SCHEMA.fieldNames())


def stamp(stats: DataFrame) -> DataFrame:
    """Daily rows stamped with the write time, in table order."""
    return stats.withColumn("created_at", F.current_timestamp()).select(*DAILY_SCHEMA.fieldNames())


def replace_days(stats: DataFrame, table_path: str) -> None:
    """Replace the dates present in ``stats`` in the daily table; other dates stay.

    Empty input leaves the table unchanged.
    """
    # A day has at most a few thousand rows: one file per date.
    replace_partitions(stamp(stats), table_path, ["date"], files_per_partition=1)


def run_daily_job(spark: SparkSession, metrics_path: str, table_path: str, day: dt.date) -> int:
    """Roll one UTC day of minute metrics into the daily table; returns rows written.

    Reads only the day's metric rows (half-open range on ``window_start``).
    With no rows nothing is written and 0 is returned.
    """
    if not isinstance(day, dt.date):
        raise TypeError("day must be a datetime.date")
    metrics = read_metrics(spark, metrics_path, day, day)
    stats = daily_stats(metrics).persist()
    try:
        rows = stats.count()
        if rows == 0:
            log.warning("no minute metrics for %s; daily table left unchanged", day)
            return 0
        replace_days(stats, table_path)
        log.info("wrote %d daily rows for %s", rows, day)
        return rows
    finally:
        stats.unpersist()


def backfill_days(spark: SparkSession, metrics: DataFrame, table_path: str) -> None:
    """Recompute every date present in the metrics and replace those dates in one commit."""
    replace_days(daily_stats(metrics), table_path)


@dataclass
class NightlyResult:
    """Per-date outcome of a nightly run and the dates that had no input."""

    summary: DataFrame
    missing: list[dt.date]

    @property
    def ok(self) -> bool:
        return not self.missing


def run_nightly(spark: SparkSession, metrics_path: str, table_path: str, first: dt.date, last: dt.date) -> NightlyResult:
    """Gate, roll up, replace and validate every date first..last.

    * gate: count each date's metric rows (one aggregation over the range);
    * roll up every available date in one pass and replace those dates;
    * validate the stored table after the write (rows, distinct types and
      regions per date); a date without rows only warns;
    * dates without input are left untouched, reported ``no_data`` and make
      the run as a whole report failure once the other dates are done.
    """
    shared_dir(spark)  # the summary is checkpointed below the shared folder
    metrics = read_metrics(spark, metrics_path, first, last)
    gate = availability(metrics, first, last).persist()
    try:
        available = [r["date"] for r in gate.where("available").select("date").collect()]
        missing = [r["date"] for r in gate.where(~F.col("available")).select("date").collect()]
        if available:
            wanted = metrics.where(utc_date("window_start").isin(available))
            replace_days(daily_stats(wanted), table_path)
        stored = read_daily_table(spark, table_path)
        checked = validation_summary(stored, first, last)
        warn_empty_days(checked.where(F.col("date").isin(available)) if available else checked.limit(0))
        summary = gate.join(checked, "date", "left").select(
            "date",
            "records",
            "available",
            *[F.when(F.col("available"), F.col(c)).alias(c) for c in ("total_records", "event_types", "regions")],
            F.when(F.col("available"), F.lit("ok")).otherwise(F.lit("no_data")).alias("status"),
        )
        # Materialise in the shared folder: the summary must not change when the table does later.
        summary = summary.checkpoint(eager=True)
    finally:
        gate.unpersist()
    if missing:
        log.error("nightly run: no input for %s", ", ".join(str(d) for d in missing))
    return NightlyResult(summary.orderBy("date"), missing)


def main(argv: list[str] | None = None) -> int:
    """Command line for the daily rollup.

    ``--date D`` rolls up one UTC day and exits with status 1 if it had no input; ``--from D1 --to D2`` runs the nightly
    gate/rollup/validation over a range and exits with status 1 when any day
    had no input (after doing the others).  Malformed dates are rejected.
    """
    parser = argparse.ArgumentParser(description="Roll minute metrics into the daily statistics table.")
    parser.add_argument("--date", help="UTC day to roll up, YYYY-MM-DD")
    parser.add_argument("--from", dest="first", help="first day of a nightly run, YYYY-MM-DD")
    parser.add_argument("--to", dest="last", help="last day of a nightly run, YYYY-MM-DD")
    parser.add_argument("--metrics", required=True, help="minute metrics table (Parquet)")
    parser.add_argument("--table", required=True, help="daily statistics table (Parquet, partitioned by date)")
    args = parser.parse_args(argv)
    try:
        if args.date:
            first = last = parse_run_date(args.date)
        elif args.first and args.last:
            first, last = parse_run_date(args.first), parse_run_date(args.last)
        else:
            parser.error("give --date, or --from and --to")
    except ValueError as err:
        parser.error(str(err))
    if last < first:
        parser.error("--to is before --from")
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"daily-stats-{first}-{last}").getOrCreate()
    if args.date:
        return 0 if run_daily_job(spark, args.metrics, args.table, first) else 1
    result = run_nightly(spark, args.metrics, args.table, first, last)
    result.summary.show((last - first).days + 1, truncate=False)
    return 0 if result.ok else 1


if __name__ == "__main__":
    sys.exit(main())


__all__ = [
    "NightlyResult",
    "backfill_days",
    "main",
    "parse_run_date",
    "read_daily_table",
    "replace_days",
    "run_daily_job",
    "run_nightly",
]
