"""Plan shape: filters reach the scan, scans read only needed columns, no Python runs in the jobs."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from netusage.operators.daily import daily_stats
from netusage.plans import batch, reports
from netusage.sources.sinks import write_batch_idempotently
from netusage.sources.tables import read_metrics


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_is_pushed_to_parquet(spark, sf001):
    df = read_metrics(spark, f"{sf001}/real_time_metrics.parquet", dt.date(2025, 11, 15))
    plan = _plan(df)
    pushed = plan[plan.index("PushedFilters: ") :].split("\n")[0]
    assert "GreaterThanOrEqual(window_start" in pushed and "LessThan(window_start" in pushed


def test_daily_stats_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(daily_stats(spark.read.parquet(f"{sf001}/real_time_metrics.parquet")))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "processed_at" not in schema and "window_end" not in schema
    # One scan: region rows and all-region rows share one aggregation.
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


@pytest.mark.parametrize(
    "job",
    [
        batch.backfill_daily_from_messages,
        batch.daily_stats_from_events,
        batch.decoded_messages,
        reports.message_contract_violations,
        reports.traffic_mix_by_day,
        reports.duplicate_event_ids,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_payload_parsed_once(spark, sf001):
    plan = _plan(batch.minute_metrics_from_messages(spark, sf001))
    assert plan.count("from_json(") == 1 or plan.count("from_json(StructField(event_id") == 1


def test_payload_checked_once(spark, sf001):
    # The check for a second value in the text occurs once, not in every decoded column.
    for job in (batch.decoded_messages, batch.minute_metrics_from_messages):
        optimized = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("[^}]*") == 1


def test_replayed_batch_replaces_its_own_rows(spark):
    path = tempfile.mkdtemp(prefix="netusage-replay-") + "/metrics"
    batch_rows = spark.range(3).select(F.col("id").alias("n"), F.lit("2025-11-09").cast("date").alias("date"))
    write_batch_idempotently(batch_rows, 7, path, ["date"])
    write_batch_idempotently(batch_rows, 8, path, ["date"])
    write_batch_idempotently(batch_rows, 7, path, ["date"])  # replay of batch 7
    counts = {r.batch_id: r["count"] for r in spark.read.parquet(path).groupBy("batch_id").count().collect()}
    assert counts == {7: 3, 8: 3}


def test_hot_keys_are_reduced_before_the_shuffle(spark, sf001):
    from netusage.operators.quality import deduplicate_events

    events = spark.read.parquet(f"{sf001}/usage_events.parquet")
    plan = _plan(deduplicate_events(events))
    tree = plan.split("\n\n")[0]
    # A partial group limit sits below the exchange, a final one above it.
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")
    daily = _plan(daily_stats(spark.read.parquet(f"{sf001}/real_time_metrics.parquet")))
    assert "partial_sum(event_count" in daily


def test_a_batch_is_written_as_one_file_per_partition(spark):
    import glob

    path = tempfile.mkdtemp(prefix="netusage-files-") + "/metrics"
    rows = spark.range(200).repartition(16).select(
        F.col("id").alias("n"), F.when(F.col("id") < 100, F.lit("2025-11-09")).otherwise(F.lit("2025-11-10")).cast("date").alias("date")
    )
    write_batch_idempotently(rows, 3, path, ["date"])
    for day in ("2025-11-09", "2025-11-10"):
        assert len(glob.glob(f"{path}/date={day}/batch_id=3/*.parquet")) == 1


def test_hash_split_clustering_is_deterministic(spark):
    from netusage.sources.sinks import clustered

    df = spark.range(1000).select((F.col("id") % 3).alias("day"), F.col("id"))
    first = clustered(df, ["day"], 4)
    second = clustered(df.repartition(7), ["day"], 4)
    def placement(d):
        return sorted((r.day, r.id, r.p) for r in d.select("day", "id", F.spark_partition_id().alias("p")).collect())

    assert placement(first) == placement(second)
    assert first.select("day", F.spark_partition_id().alias("p")).distinct().count() <= 12


@pytest.mark.parametrize("job", [batch.backfill_daily_from_messages, reports.activity_by_local_hour, reports.data_availability])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        in_utc = job(spark, sf001).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        elsewhere = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(map(repr, in_utc)) == sorted(map(repr, elsewhere))


def test_multi_day_read_is_a_half_open_range(spark, sf001):
    from netusage.functions.time import utc_date

    path = f"{sf001}/real_time_metrics.parquet"
    first, last = dt.date(2025, 11, 10), dt.date(2025, 11, 12)
    got = read_metrics(spark, path, first, last)
    days = {r[0] for r in got.select(utc_date("window_start")).distinct().collect()}
    assert days <= {first, dt.date(2025, 11, 11), last}
    everything = spark.read.parquet(path)
    want = everything.where(utc_date("window_start").between(F.lit(first), F.lit(last)))
    assert got.count() == want.count()
