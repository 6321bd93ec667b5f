"""Write jobs: replacing days is idempotent, empty days write nothing, failures are reported."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from netusage.operators.checks import NoInputError, availability, require_available
from netusage.operators.daily import daily_stats
from netusage.plans import daily_jobs, writes
from netusage.plans.daily_jobs import parse_run_date, read_daily_table, run_daily_job, run_nightly
from netusage.schema import METRIC_COLUMNS
from netusage.functions.time import utc_date
from netusage.operators.reports import latest_day
from netusage.sources.stream_tables import COMPACTED_BATCH, read_stream_table


def _folder() -> str:
    return tempfile.mkdtemp(prefix="netusage-jobs-test-")


def _staged(spark, data_dir):
    folder = _folder()
    table = writes.stage_daily_table(spark, data_dir, folder)
    metrics = writes.stage_metrics_table(spark, data_dir, folder)
    return table, metrics


def _snapshot(df):
    return sorted(
        (tuple("" if v is None else str(v) for v in r) for r in df.drop("created_at").collect()),
    )


def test_parse_run_date_rejects_malformed():
    assert parse_run_date("2025-11-09") == dt.date(2025, 11, 9)
    for bad in ["2025-11-9", "2025-02-30", "20251109", "2025-11-09' OR 1=1 --", ""]:
        with pytest.raises(ValueError):
            parse_run_date(bad)
    with pytest.raises(SystemExit):
        daily_jobs.main(["--date", "not-a-date", "--metrics", "m", "--table", "t"])


def test_daily_job_replaces_only_its_day_and_reruns_identically(spark, sf001):
    table, metrics = _staged(spark, sf001)
    before = read_daily_table(spark, table).cache()
    before.count()
    day = latest_day(spark.read.parquet(metrics))
    rows = run_daily_job(spark, metrics, table, day)
    first = read_daily_table(spark, table)
    others = before.where(F.col("date") != F.lit(day))
    assert others.exceptAll(first.where(F.col("date") != F.lit(day))).count() == 0
    assert first.where(F.col("date") == F.lit(day)).count() == rows > 0
    expected = daily_stats(spark.read.parquet(metrics).where(utc_date("window_start") == F.lit(day)))
    assert _snapshot(first.where(F.col("date") == F.lit(day)).drop("created_at")) == _snapshot(expected)
    snap = _snapshot(first)
    run_daily_job(spark, metrics, table, day)
    assert _snapshot(read_daily_table(spark, table)) == snap


def test_daily_job_on_a_day_without_metrics_writes_nothing(spark, sf001):
    table, metrics = _staged(spark, sf001)
    snap = _snapshot(read_daily_table(spark, table))
    assert run_daily_job(spark, metrics, table, dt.date(2024, 1, 1)) == 0
    assert _snapshot(read_daily_table(spark, table)) == snap


def test_nightly_run_reports_missing_days_after_doing_the_others(spark, sf001):
    table, metrics = _staged(spark, sf001)
    first, last = dt.date(2025, 11, 1), dt.date(2025, 11, 30)
    result = run_nightly(spark, metrics, table, first, last)
    summary = result.summary.collect()
    assert len(summary) == 30
    missing = [r.date for r in summary if r.status == "no_data"]
    assert missing == result.missing and not result.ok
    for r in summary:
        if r.status == "ok":
            assert r.total_records > 0 and r.records > 0
        else:
            assert r.total_records is None and r.records == 0
    gate = availability(spark.read.parquet(metrics), first, last)
    if missing:
        with pytest.raises(NoInputError):
            require_available(gate)


def test_metrics_compaction_is_idempotent(spark, sf001):
    folder = _folder()
    path = writes.stage_metrics_table(spark, sf001, folder)
    days = writes.compact_metric_replays(spark, path)
    once = spark.read.parquet(path).select(*METRIC_COLUMNS)
    snap = _snapshot(once)
    assert writes.compact_metric_replays(spark, path) == []
    assert _snapshot(spark.read.parquet(path).select(*METRIC_COLUMNS)) == snap
    assert isinstance(days, list)


def test_archive_merge_inserts_only_unseen_ids_and_never_shuffles_the_archive(spark, sf0001):
    from netusage.operators.archive import first_arrivals, unseen_events
    from netusage.operators.decode import decode_messages
    from netusage.sources.sinks import archive_buckets, create_keyed_archive

    merged = writes.archive_merge_messages(spark, sf0001)
    assert merged.groupBy("event_id").count().where("count > 1").count() == 0
    create_keyed_archive(merged, "merged_events", _folder() + "/events", buckets=5)
    archive = spark.table("merged_events")
    assert archive_buckets(archive, "merged_events") == 5
    messages = spark.read.parquet(f"{sf0001}/usage_messages.parquet").withColumnRenamed("timestamp", "arrival")
    decoded = decode_messages(messages, keep=["partition", "offset", "arrival"])
    # Merging the same records again inserts nothing.
    writes.merge_into_archive(spark, decoded, "merged_events")
    assert spark.table("merged_events").count() == merged.count()
    staged = _folder() + "/source"
    first_arrivals(decoded).write.parquet(staged)
    new = unseen_events(spark.read.parquet(staged), archive, 5)
    plan = new._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin") :].splitlines()
    # The archive is the join's last input: no exchange stands between its scan and the join.
    scan = max(i for i, line in enumerate(join) if "FileScan" in line)
    side = next(i for i in range(scan, 0, -1) if "+- Sort" in join[i])
    assert "Bucketed: true" in join[scan] and not any("Exchange" in line for line in join[side:])


def test_compaction_keeps_the_stream_table_layout(spark):
    from netusage.sources.sinks import write_batch_idempotently
    from tests.helpers import ts

    path = _folder() + "/metrics"
    row = (ts("2025-11-09 10:00:00"), ts("2025-11-09 10:01:00"), "call", 3, 90, None, None, "Zhelken")
    other = (ts("2025-11-10 10:00:00"), ts("2025-11-10 10:01:00"), "sms", 1, None, None, None, "Zhelken")
    schema = "window_start timestamp, window_end timestamp, event_type string, event_count bigint, total_duration bigint, total_data_mb double, total_amount double, region string, processed_at timestamp"
    first = spark.createDataFrame([row + (ts("2025-11-09 10:03:00"),), other + (ts("2025-11-10 10:03:00"),)], schema)
    replay = spark.createDataFrame([row + (ts("2025-11-09 12:00:00"),)], schema)  # a replayed write, made up
    for batch_id, df in ((1, first), (2, replay)):
        write_batch_idempotently(df.withColumn("date", utc_date("window_start")), batch_id, path, ["date"])
    assert writes.compact_metric_replays(spark, path) == [dt.date(2025, 11, 9)]
    table = read_stream_table(spark, path)
    assert table.count() == 2
    kept = table.where(F.col("date") == F.lit(dt.date(2025, 11, 9))).first()
    assert kept.processed_at == dt.datetime(2025, 11, 9, 10, 3) and kept.batch_id == COMPACTED_BATCH
    assert table.where(F.col("date") == F.lit(dt.date(2025, 11, 10))).first().batch_id == 1
    assert writes.compact_metric_replays(spark, path) == []


def test_command_line_runs_one_day_and_a_range(spark, sf001):
    table, metrics = _staged(spark, sf001)
    day = latest_day(spark.read.parquet(metrics))
    assert daily_jobs.main(["--date", day.isoformat(), "--metrics", metrics, "--table", table]) == 0
    assert read_daily_table(spark, table).where(F.col("date") == F.lit(day)).count() > 0
    status = daily_jobs.main(["--from", "2025-11-01", "--to", "2025-11-30", "--metrics", metrics, "--table", table])
    gate = availability(spark.read.parquet(metrics), dt.date(2025, 11, 1), dt.date(2025, 11, 30))
    assert status == (0 if gate.where("NOT available").count() == 0 else 1)
    with pytest.raises(SystemExit):
        daily_jobs.main(["--from", "2025-11-30", "--to", "2025-11-01", "--metrics", metrics, "--table", table])


def test_day_read_prunes_partitions(spark, sf001):
    from netusage.sources.tables import read_metrics

    _, metrics = _staged(spark, sf001)
    df = read_metrics(spark, metrics, dt.date(2025, 11, 15))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-11-15" in plan


def test_failed_replacement_leaves_the_table_as_it_was(spark, sf001):
    from netusage.plans.daily_jobs import replace_days

    table, metrics = _staged(spark, sf001)
    snap = _snapshot(read_daily_table(spark, table))
    stats = daily_stats(spark.read.parquet(metrics))
    day = latest_day(spark.read.parquet(metrics))
    # Fail the tasks writing one date, after the others may have written theirs.
    broken = stats.withColumn(
        "total_events",
        F.when(F.col("date") == F.lit(day), F.raise_error(F.lit("injected failure"))).otherwise(F.col("total_events")),
    )
    with pytest.raises(Exception):
        replace_days(broken, table)
    assert _snapshot(read_daily_table(spark, table)) == snap


def test_compaction_of_chosen_days_merges_stream_batches(spark):
    from netusage.sources.sinks import write_batch_idempotently
    from tests.helpers import ts

    path = _folder() + "/metrics"
    schema = "window_start timestamp, window_end timestamp, event_type string, event_count bigint, total_duration bigint, total_data_mb double, total_amount double, region string, processed_at timestamp"
    for i in range(4):
        t = ts(f"2025-11-09 10:0{i}:00")
        df = spark.createDataFrame([(t, t, "call", 1, None, None, None, "Zhelken", t)], schema)
        write_batch_idempotently(df.withColumn("date", utc_date("window_start")), i, path, ["date"])
    assert writes.compact_metric_replays(spark, path, [dt.date(2025, 11, 9)]) == [dt.date(2025, 11, 9)]
    table = read_stream_table(spark, path)
    assert table.count() == 4 and {r.batch_id for r in table.select("batch_id").collect()} == {COMPACTED_BATCH}


def test_job_command_line_writes_a_result(spark, sf001, capsys):
    from netusage.plans import cli

    out = _folder() + "/report"
    assert cli.main(["daily_report", sf001, out, "--format", "csv"]) == 0
    written = spark.read.option("header", "true").csv(out)
    assert written.count() == spark.read.parquet(f"{sf001}/stored_daily_stats.parquet").where(
        "date = DATE'2025-11-15' AND region <> 'ALL'"
    ).count()
    assert cli.main(["--list"]) == 0
    assert "daily_report:" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", sf001, out])


def test_anomalies_table_holds_the_findings_of_all_three_checks(spark, sf0001):
    from netusage.plans import reports
    from netusage.schema import ANOMALY_COLUMNS

    found = reports.anomalies_table(spark, sf0001)
    alerts = reports.traffic_spike_alerts(spark, sf0001)
    parts = [reports.contract_violations(spark, sf0001), reports.message_contract_violations(spark, sf0001), alerts]
    assert found.columns == ANOMALY_COLUMNS
    assert found.count() == sum(p.count() for p in parts)
    spikes = found.where("anomaly_type = 'traffic_spike'")
    assert spikes.count() == alerts.count() and spikes.where("event_id IS NOT NULL").count() == 0


def test_topic_dumps_with_gaps_and_overlaps(spark, sf0001, tmp_path, monkeypatch):
    from netusage.operators import offsets
    from netusage.operators.decode import decode_messages, usable_events
    from netusage.operators.metrics import window_metrics
    from netusage.plans import topic_refresh

    monkeypatch.setattr(offsets, "STRETCH", 50)
    folder, table = f"{tmp_path}/loads", f"{tmp_path}/daily"
    topic = spark.read.parquet(f"{sf0001}/usage_messages.parquet")
    assert topic_refresh.load_dump(spark, topic.limit(0), folder, table) == []
    assert read_daily_table(spark, table).count() == 0
    dumps = ["offset < 90 AND offset % 7 <> 0", "offset BETWEEN 40 AND 200", "offset < 90 OR offset > 120"]
    for where in dumps:
        assert topic_refresh.load_dump(spark, topic.where(where), folder, table)
        assert topic_refresh.load_dump(spark, topic.where(where), folder, table) == []

    # A load that fails before its last step doesn't count, and can be repeated.
    later = spark.read.parquet(f"{sf0001}/usage_messages_next.parquet")
    with monkeypatch.context() as broken:
        broken.setattr(topic_refresh, "held_ranges", lambda rows: (_ for _ in ()).throw(OSError("made up")))
        with pytest.raises(OSError):
            topic_refresh.load_dump(spark, later, folder, table)
    assert topic_refresh.load_dump(spark, later, folder, table)
    both = topic.unionByName(later.join(topic, ["topic", "partition", "offset"], "left_anti").select(topic.columns))
    want = daily_stats(window_metrics(usable_events(decode_messages(both, keep=[]))))
    exact = ["date", "event_type", "region", "total_events"]
    assert _snapshot(read_daily_table(spark, table).select(*exact)) == _snapshot(want.select(*exact))


def test_a_rewrite_takes_effect_at_once_or_not_at_all(spark, monkeypatch):
    from netusage.sources import stream_tables
    from netusage.sources.sinks import write_batch_idempotently

    path, days = _folder() + "/table", [dt.date(2025, 11, 9), dt.date(2025, 11, 10)]
    batch = lambda n: write_batch_idempotently(spark.createDataFrame([(d, n) for d in days], "date date, n long"), n, path, ["date"])
    rows = lambda: sorted((r.date.day, r.n) for r in read_stream_table(spark, path).collect())
    batch(1)
    batch(2)
    table = read_stream_table(spark, path)
    first = table.where(F.col("date") == F.lit(days[0])).withColumn("n", F.col("n") * 10)
    with monkeypatch.context() as broken:
        # The made-up failure comes after the new rows are written, when their version would be stored.
        broken.setattr(type(table), "coalesce", lambda *_: (_ for _ in ()).throw(OSError("made up")))
        with pytest.raises(OSError):
            stream_tables.rewrite_days(table, path, "date", first)
    assert rows() == [(9, 1), (9, 2), (10, 1), (10, 2)]
    batch(3)  # written by the stream while the day is being rewritten
    stream_tables.rewrite_days(table, path, "date", first)
    assert rows() == [(9, 3), (9, 10), (9, 20), (10, 1), (10, 2), (10, 3)]
    again = read_stream_table(spark, path)
    stream_tables.rewrite_days(again, path, "date", again.where("day(date) = 9 AND n > 3"))
    assert rows() == [(9, 10), (9, 20), (10, 1), (10, 2), (10, 3)]


def test_archive_published_as_a_topic(spark, sf0001, tmp_path):
    from netusage.operators.decode import decode_messages
    from netusage.operators.offsets import lost_offsets
    from netusage.plans.batch import archive_topic_replay
    from netusage.schema import EVENT_FIELDS

    topic = archive_topic_replay(spark, sf0001)
    events = spark.read.parquet(f"{sf0001}/usage_events.parquet")
    assert lost_offsets(topic, topic.limit(0)).count() == 0 and topic.agg(F.min("offset")).first()[0] == 0
    decoded = decode_messages(topic.withColumnRenamed("timestamp", "arrival"), keep=["partition", "offset", "arrival"])
    back = decoded.select(*EVENT_FIELDS, F.col("arrival").alias("created_at"))
    assert back.exceptAll(events.select(back.columns)).count() == 0 and back.count() == events.count()
    ordered = [(r.arrival, r.event_id) for r in decoded.orderBy("offset", "partition").collect()]
    assert ordered == sorted(ordered)


def test_numbering_of_equal_rows(spark):
    from netusage.operators.numbering import numbered

    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 3).alias("k"), F.lit("same").alias("t"))
    got = numbered(rows, [F.col("k")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(5000)) and [r.k for r in got] == sorted(r.k for r in got)
    assert numbered(rows.limit(0), [F.col("k")]).count() == 0


def test_forecasts_use_only_what_was_loaded_before(spark, sf001):
    from netusage.operators.forecast import hourly_forecast
    from netusage.operators.quality import deduplicate_events

    weights = spark.read.parquet(f"{sf001}/traffic_weights.parquet").where("dimension = 'region'").select("value")
    events = deduplicate_events(spark.read.parquet(f"{sf001}/usage_events.parquet"))
    found = hourly_forecast(events, weights).toPandas()
    assert len(found) == 24 * 24 * 10 and found.forecast.min() >= 0
    past = found[found.events.notna()]
    before = past.set_index(["date", "hour", "region"]).events
    keys = [(d - dt.timedelta(days=1), h, r) for d, h, r in zip(past.date, past.hour, past.region)]
    repeat = before.reindex(keys).to_numpy()
    known = repeat == repeat  # the first date has no day before it here
    assert ((past.forecast - past.events)[known] ** 2).sum() < 0.7 * ((repeat - past.events.to_numpy())[known] ** 2).sum()
    day = dt.date(2025, 11, 20)
    earlier = hourly_forecast(events.where(F.col("created_at") < F.lit(day).cast("timestamp")), weights).toPandas()
    same = lambda df: df[df.date == day].sort_values(["hour", "region"]).forecast.round(9).tolist()
    assert same(earlier) == same(found) and len(same(found)) == 240


def test_held_ranges_sort_runs_of_offsets(spark, monkeypatch):
    from netusage.operators import offsets

    monkeypatch.setattr(offsets, "STRETCH", 150)
    kept = [o for o in range(1000) if o % 97 and not 400 < o < 470]
    records = spark.createDataFrame([("made up", p, o) for p in (0, 1) for o in [*kept, 5]], "topic string, partition int, offset long")
    want = []
    for o in kept:
        if want and want[-1][2] == o - 1 and o % 150:
            want[-1][2] = o
        else:
            want.append([o // 150, o, o])
    ranges = offsets.held_ranges(records)
    got = sorted((r.partition, r.stretch, r.first_offset, r.last_offset) for r in ranges.collect())
    assert got == [(p, *x) for p in (0, 1) for x in want]
    # Single offsets are gathered before the window, so no task has to sort them all.
    plan = ranges._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or" in plan[plan.index("Window") :]


def test_lost_offsets_are_found_across_stretches(spark, monkeypatch):
    from netusage.operators import offsets
    from tests.helpers import ts

    monkeypatch.setattr(offsets, "STRETCH", 4)
    rows = [("t", 0, o, ts("2025-11-09 10:00:00")) for o in (1, 2, 5, 6, 7, 8, 17, 17)]
    held = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = offsets.lost_offsets(held, held.limit(0)).collect()
    assert sorted((r.first_offset, r.last_offset, r.lost) for r in got) == [(3, 4, 2), (9, 16, 8)]
