"""Checks, sketches and alerts against exact or brute-force answers on small inputs.

Events here are made up for the test; several deliberately break the contract.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from netusage.functions.text import mask_msisdn
from netusage.operators.approx import approx_distinct_numbers, duration_percentiles
from netusage.operators.mix import activity_by_local_hour, traffic_mix
from netusage.operators.quality import contract_violations, deduplicate_events
from netusage.operators.spikes import spike_alerts
from netusage.schema import METRICS_SCHEMA
from tests.helpers import events_df, ts


def test_approx_distinct_within_five_percent(spark, sf001):
    events = spark.read.parquet(f"{sf001}/usage_events.parquet")
    got = {(r.date, r.region): (r.events, r.numbers) for r in approx_distinct_numbers(events).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = con.execute(
        f"""SELECT CAST(timezone('UTC', "timestamp") AS DATE), region, count(*), count(DISTINCT msisdn)
            FROM read_parquet('{sf001}/usage_events.parquet') WHERE "timestamp" IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(exact) == len(got)
    for day, region, n, distinct in exact:
        events_n, approx = got[(day, region)]
        assert events_n == n
        assert abs(approx - distinct) <= 0.05 * distinct


def test_duration_percentiles_within_rank_error(spark, sf001):
    events = spark.read.parquet(f"{sf001}/usage_events.parquet")
    got = {(r.date, r.event_type): r for r in duration_percentiles(events).collect()}
    pdf = events.where("timestamp IS NOT NULL AND duration_seconds IS NOT NULL").select(
        F.to_date("timestamp").alias("date"), "event_type", "duration_seconds"
    ).toPandas()
    groups = pdf.groupby(["date", "event_type"], dropna=False)
    assert len(groups) == len(got)
    for (day, typ), g in groups:
        row = got[(day, None if pd.isna(typ) else typ)]
        values = g["duration_seconds"].to_numpy()
        assert row.events == len(values)
        for q, v in ((0.5, row.p50_seconds), (0.95, row.p95_seconds)):
            below = (values < v).mean()
            at_or_below = (values <= v).mean()
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_mask_laws(spark):
    df = spark.createDataFrame([("77012345678",), ("7701234****",), ("770",), (None,), ("7701ébcdefgh",)], "msisdn string")
    once = [r[0] for r in df.select(mask_msisdn("msisdn")).collect()]
    assert once == ["7701234****", "7701234****", "770****", None, "7701ébc****"]
    twice = [r[0] for r in df.select(mask_msisdn(mask_msisdn("msisdn"))).collect()]
    assert twice[:2] == once[:2] and twice[4] == once[4]


def test_contract_findings_per_rule(spark):
    rows = [
        ("ok", "7701001****", "call", "outgoing", 100, None, None, "Zhelken", 1001, "2025-11-09 10:00:05"),
        ("t1", "7701001****", "voicemail", None, 5, None, None, "Zhelken", None, "2025-11-09 10:00:05"),
        ("t2", "77010011234", "call", "OUTGOING", 5, 1.0, None, "zhelken", 99, None),
        ("t3", None, "data_session", "incoming", None, 600.0, 500.0, None, 1001, "2025-11-09 10:00:05"),
        ("t4", "7701001****", "balance_recharge", None, None, None, 750.0, "Ornabad", 5, "2025-11-09 10:00:05"),
        ("t5", "7701001****", None, None, None, None, None, "Ornabad", None, "2025-11-09 10:00:05"),
    ]
    regions = spark.createDataFrame([("Zhelken",), ("Ornabad",)], "value string")
    found = {}
    for r in contract_violations(events_df(spark, rows), regions).collect():
        found.setdefault(r.event_id, set()).add(r.anomaly_type)
    assert "ok" not in found
    assert found["t1"] == {"unknown_type"}
    assert found["t2"] == {"bad_msisdn", "unknown_region", "missing_time", "bad_subtype", "bad_duration", "unexpected_data", "bad_tower"}
    assert found["t3"] == {"bad_msisdn", "unknown_region", "unexpected_subtype", "bad_duration", "bad_data", "unexpected_amount"}
    assert found["t4"] == {"bad_amount", "unexpected_tower"}
    assert found["t5"] == {"unknown_type"}


def test_deduplicate_keeps_first_load(spark):
    base = ("7701001****", "call", "outgoing", 100, None, None, "Zhelken", 1001)
    df = spark.createDataFrame(
        [
            ("a",) + base + (ts("2025-11-09 10:00:05"), ts("2025-11-09 10:05:00")),
            ("a",) + base + (ts("2025-11-09 10:00:05"), ts("2025-11-09 10:04:00")),
            ("a",) + base[:3] + (200,) + base[4:] + (ts("2025-11-09 10:00:05"), ts("2025-11-09 10:04:00")),
            ("b",) + base + (None, ts("2025-11-09 10:04:00")),
            ("b",) + base + (ts("2025-11-09 10:00:01"), ts("2025-11-09 10:04:00")),
        ],
        "event_id string, msisdn string, event_type string, event_subtype string, duration_seconds int, "
        "data_mb double, amount double, region string, cell_tower_id int, timestamp timestamp, created_at timestamp",
    )
    got = {r.event_id: r for r in deduplicate_events(df).collect()}
    assert got["a"].duration_seconds == 100 and got["a"].created_at == dt.datetime(2025, 11, 9, 10, 4)
    assert got["b"].timestamp == dt.datetime(2025, 11, 9, 10, 0, 1)


def test_traffic_mix_laws(spark, sf001):
    events = spark.read.parquet(f"{sf001}/usage_events.parquet")
    weights = spark.read.parquet(f"{sf001}/traffic_weights.parquet")
    mix = traffic_mix(events, weights).toPandas()
    for _, g in mix.groupby("dimension"):
        assert abs(g["share"].sum() - 1) < 1e-9
        assert abs(g["expected_share"].dropna().sum() - 1) < 1e-9
        assert g["events"].sum() == events.count()


def test_activity_by_local_hour_has_all_hours(spark):
    rows = [("a", None, "call", None, None, None, None, None, None, "2025-11-09 18:30:00")]
    out = activity_by_local_hour(events_df(spark, rows)).collect()
    assert [r.local_hour for r in out] == list(range(24))
    hit = [r for r in out if r.events]
    assert [(r.local_hour, r.band, r.share) for r in hit] == [(0, "night", 1.0)]
    assert abs(sum(r.expected_share for r in out) - 1) < 1e-12


def _brute_force_spikes(minutes: pd.DataFrame, lookback=60, threshold=3.0, min_events=5, min_history=10):
    out = set()
    covered = pd.Index(sorted(minutes["t"].unique()))
    for (typ, region), g in minutes.groupby(["event_type", "region"], dropna=False):
        counts = g.set_index("t")["event_count"].reindex(covered, fill_value=0)
        for _, row in g.iterrows():
            hist = counts[(covered >= row.t - lookback * 60) & (covered < row.t)]
            if len(hist) < min_history or row.event_count < min_events:
                continue
            if row.event_count > hist.mean() + threshold * hist.std(ddof=1):
                out.add((row.t, typ, region))
    return out


def test_spike_alerts_match_brute_force(spark):
    start = ts("2025-11-09 09:00:00")
    rows = []
    for i in range(180):
        t = start + dt.timedelta(minutes=i)
        count = 2 + (i % 3)
        if i in (70, 150):
            count = 40  # made-up bursts
        rows.append((t, t + dt.timedelta(minutes=1), "call", count, None, None, None, "Zhelken", t + dt.timedelta(minutes=3)))
        if i == 140:  # a made-up burst of a group that was silent until then
            rows.append((t, t + dt.timedelta(minutes=1), "sms", 9, None, None, None, "Zhelken", t + dt.timedelta(minutes=3)))
        if i % 2 == 0:
            rows.append((t, t + dt.timedelta(minutes=1), "sms", 1 + (i % 5), None, None, None, None, t + dt.timedelta(minutes=3)))
    # A replay of the burst minute must not change anything.
    burst = next(r for r in rows if r[3] == 40)
    rows.append(burst[:8] + (burst[8] + dt.timedelta(hours=1),))
    metrics = spark.createDataFrame(rows, METRICS_SCHEMA)
    got = {(int(r.window_start.timestamp()), r.event_type, r.region) for r in spike_alerts(metrics).collect()}
    pdf = pd.DataFrame(rows, columns=METRICS_SCHEMA.fieldNames()).drop_duplicates(
        subset=[c for c in METRICS_SCHEMA.fieldNames() if c != "processed_at"]
    )
    pdf["t"] = pdf["window_start"].map(lambda x: int(x.timestamp()))
    minutes = pdf.groupby(["t", "event_type", "region"], dropna=False, as_index=False)["event_count"].sum()
    want = _brute_force_spikes(minutes)
    assert got == want and len(want) == 3
