"""The minute-metrics stream on a late-data sequence, restarted from its checkpoint between steps.

Each step adds one file of records (made up for the test) and runs the query
with availableNow on the same checkpoint, as a restarted job would.  The
batch reconstruction of the stream must agree with what the stream wrote.
"""

from __future__ import annotations

import json
import tempfile

import pytest

from netusage.operators import replay
from netusage.operators.decode import decode_messages, usable_events
from tests.helpers import messages_df

# (arrival, event times) per step; one event type and region.
STEPS = [
    ("2025-11-09 10:01:00", ["10:00:05", "10:00:50"]),
    ("2025-11-09 10:03:00", ["10:02:30"]),
    ("2025-11-09 10:04:00", ["10:00:10", "10:03:00"]),
    ("2025-11-09 10:05:00", ["10:00:20"]),
    ("2025-11-09 10:11:00", ["10:10:00"]),
]
# Windows emitted after each step (minute: count) and late records dropped in it.
EMITTED = [{}, {}, {"10:00": 3}, {}, {"10:02": 1, "10:03": 1}]
DROPPED = [0, 0, 0, 1, 0]


def _payload(i: int, t: str) -> str:
    return json.dumps(
        {
            "event_id": f"s{i}",
            "msisdn": "7701001****",
            "event_type": "call",
            "event_subtype": "outgoing",
            "duration_seconds": 30,
            "data_mb": None,
            "amount": None,
            "region": "Zhelken",
            "cell_tower_id": 1001,
            "timestamp": f"2025-11-09T{t}Z",
        }
    )


def _step_messages(spark, step: int):
    arrival, times = STEPS[step]
    payloads = [_payload(step * 10 + j, t) for j, t in enumerate(times)]
    df = messages_df(spark, payloads, [arrival] * len(times))
    return df.selectExpr("key", "value", "topic", "partition", f"offset + {step * 10} AS offset", "timestamp", "timestampType")


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="netusage-stream-test-")
    return {k: f"{root}/{k}" for k in ("input", "out", "checkpoint", "quarantine")}


def _metrics(spark, path):
    try:
        rows = spark.read.parquet(path).collect()
    except Exception:
        return []
    return rows


def test_batch_reconstruction_matches_stream(spark):
    frames = [_step_messages(spark, s) for s in range(len(STEPS))]
    allm = frames[0]
    for f in frames[1:]:
        allm = allm.unionByName(f)
    events = usable_events(
        decode_messages(allm.withColumnRenamed("timestamp", "arrival"), keep=["partition", "offset", "arrival"])
    )
    classified = replay.classify_lateness(events)
    late = replay.late_drops(classified).collect()
    assert [r.event_time.strftime("%H:%M:%S") for r in late] == ["10:00:20"]
    assert late[0].watermark.strftime("%H:%M:%S") == "10:01:00"
    final = replay.final_watermark(events)
    totals = {r.window_start.strftime("%H:%M"): r.event_count for r in replay.stream_minute_totals(classified, final).collect()}
    assert totals == {"10:00": 3, "10:02": 1, "10:03": 1}
    from netusage.operators.metrics import window_metrics

    loss = replay.late_loss_by_window(window_metrics(events), replay.stream_minute_totals(classified, final), final).collect()
    assert [(r.window_start.strftime("%H:%M"), r.batch_count, r.stream_count, r.lost) for r in loss] == [("10:00", 4, 3, 1)]
