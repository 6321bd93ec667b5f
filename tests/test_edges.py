"""Edges of decoding, traffic plans, topic folders and the daily command.  All payloads are made up."""

from __future__ import annotations

import os

import pytest

from netusage.functions.text import is_masked_msisdn
from netusage.functions.time import parse_iso_timestamp
from netusage.operators.decode import decode_messages
from netusage.operators.mix import traffic_mix
from netusage.plans import daily_jobs
from netusage.sources.tables import read_table


def folder(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_a_record_is_one_object(spark):
    payloads = {
        '{"event_id":"a"}': True,
        '{"event_id":"a","extra":{"b":{"c":1}}} \n': True,
        '{"event_id":"a } b } c"}': True,
        '{"event_id":"a"}{"event_id":"b"}': False,
        '{"event_id":"a"} junk}': False,
        '{"event_id":"a"},{"event_id":"b"}': False,
    }
    rows = spark.createDataFrame([(bytearray(p, "utf-8"), p) for p in payloads], "value binary, text string")
    assert {r.text: r.decodable for r in decode_messages(rows, keep=["text"]).collect()} == payloads


def test_a_trailing_newline_is_no_time_or_number(spark):
    rows = spark.createDataFrame([("2025-11-09T10:00:00\n", "7701111****\n"), ("2025-11-09T10:00:00", "7701111****")], "t string, n string")
    got = [(r[0] is not None, r[1]) for r in rows.select(parse_iso_timestamp("t"), is_masked_msisdn("n")).collect()]
    assert got == [(False, False), (True, True)]


def test_traffic_mix_without_events_and_with_a_large_plan(spark):
    events, weights = (read_table(spark, folder(), t) for t in ("usage_events", "traffic_weights"))
    assert [r.events for r in traffic_mix(events.limit(0), weights).collect()] == [0] * 15
    more = spark.range(100_001).selectExpr("'region' as dimension", "concat('r', id) as value", "1 as weight")
    assert traffic_mix(events, weights.union(more)).where("events = 0").count() >= 100_001


def test_a_day_without_input_fails_the_command(spark, tmp_path, monkeypatch):
    metrics = os.path.join(folder(), "real_time_metrics.parquet")
    arguments = ["--metrics", metrics, "--table", f"{tmp_path}/daily", "--date"]
    assert daily_jobs.main([*arguments, "2001-01-01"]) == 1 and not os.path.exists(f"{tmp_path}/daily")
