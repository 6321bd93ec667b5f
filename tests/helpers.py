"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from netusage.schema import EVENT_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def events_df(spark, rows: list[tuple]):
    """Typed events from tuples in EVENT_SCHEMA order (timestamp as text or None)."""
    fixed = [r[:9] + (ts(r[9]) if r[9] else None,) for r in rows]
    return spark.createDataFrame(fixed, EVENT_SCHEMA)


def messages_df(spark, payloads: list, arrivals: list[str] | None = None, partition: int = 0):
    """Topic records from payloads (dict -> JSON, str -> text, bytes as is, None -> null)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps(p).encode()
        elif isinstance(p, str):
            value = p.encode()
        else:
            value = p
        arrival = ts(arrivals[i]) if arrivals else ts("2025-11-09 10:00:00")
        rows.append((None, value, "network_usage", partition, i, arrival, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
