"""Daily statistics kept up to date from successive, overlapping dumps of the topic.

Loaded records are kept in a table partitioned by event date.  A small table
beside it lists the ranges of offsets already loaded, so a new dump is compared
with a few ranges instead of every record ever kept.  Only the dates that gain
events are read again, rolled up and replaced in the daily table.

A load counts once its ranges are stored, which is its last step.  Records of a
load that failed before are never read.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netusage.operators.daily import daily_stats
from netusage.operators.metrics import window_metrics
from netusage.operators.offsets import RECORD_PLACE, held_ranges, placed_records, unseen_records
from netusage.plans.daily_jobs import read_daily_table, replace_days
from netusage.schema import DAILY_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA
from netusage.session import run_folder
from netusage.sources.tables import read_table

log = logging.getLogger(__name__)

LOAD = T.StructField("load", T.StringType())
RECORDS_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA[c] for c in RECORD_PLACE]
    + [EVENT_SCHEMA[c] for c in ("event_type", "region", "duration_seconds", "data_mb", "amount", "timestamp")]
    + [T.StructField("event_date", T.DateType()), LOAD]
)
RANGES_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA["topic"], MESSAGE_SCHEMA["partition"]]
    + [T.StructField(c, T.LongType()) for c in ("stretch", "first_offset", "last_offset")]
    + [LOAD]
)


def _ranges(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(RANGES_SCHEMA).parquet(f"{folder}/offset_ranges")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # The limit tells Spark that there are no rows: it then plans no join with them.
        return spark.createDataFrame([], RANGES_SCHEMA).limit(0)


def load_dump(spark: SparkSession, messages: DataFrame, folder: str, table_path: str) -> list[dt.date]:
    """Add a dump's unseen records to ``folder`` and refresh the dates they fall on; returns those dates.

    The daily table is replaced before the load counts: a run that fails in
    between finds the same records new again and repeats the same refresh.
    Loading a dump twice changes nothing.
    """
    load, ranges = uuid.uuid4().hex, _ranges(spark, folder)
    new = placed_records(unseen_records(messages, ranges)).withColumn("load", F.lit(load))
    new.hint("rebalance", "event_date").write.mode("append").partitionBy("load", "event_date").parquet(f"{folder}/records")
    records = spark.read.schema(RECORDS_SCHEMA).parquet(f"{folder}/records")
    added = records.where(F.col("load") == load)
    days = sorted(r.event_date for r in added.where("event_date IS NOT NULL").select("event_date").distinct().collect())
    counted = records.join(ranges.select("load").distinct(), "load", "left_semi").unionByName(added)
    replace_days(daily_stats(window_metrics(counted.where(F.col("event_date").isin(days)))), table_path)
    held_ranges(added).withColumn("load", F.lit(load)).hint("rebalance").write.mode("append").parquet(f"{folder}/offset_ranges")
    log.info("refreshed %d days", len(days))
    return days


def incremental_topic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table after a second topic dump; ``refreshed`` marks the dates that gained events."""
    folder = run_folder(spark, "topic-loads")
    loads, table = f"{folder}/loads", f"{folder}/daily_stats"
    load_dump(spark, read_table(spark, data_dir, "usage_messages"), loads, table)
    days = load_dump(spark, read_table(spark, data_dir, "usage_messages_next"), loads, table)
    return read_daily_table(spark, table).select(*DAILY_COLUMNS, F.col("date").isin(days).alias("refreshed"))
