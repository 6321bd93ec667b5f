"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "usage_messages",
    "usage_messages_next",
    "usage_events",
    "real_time_metrics",
    "live_minute_metrics",
    "stored_daily_stats",
    "traffic_weights",
    "events",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


REL_TOL = 1e-9


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


class Rows:
    """A multiset of result rows that compares doubles with a relative tolerance.

    Double sums depend on the order in which partial results are merged, so
    two engines (or two runs) may differ in the last bits.  Rows are sorted by
    a key with doubles rounded to 6 significant digits, then compared pairwise
    with a relative tolerance of 1e-9.
    """

    def __init__(self, rows):
        self.rows = sorted(rows, key=self._key)

    @staticmethod
    def _key(row):
        return tuple(
            (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, repr(v)) for v in row
        )

    @staticmethod
    def _same(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-300)
        return a == b

    def __eq__(self, other) -> bool:
        if len(self.rows) != len(other.rows):
            return False
        return all(
            len(x) == len(y) and all(self._same(a, b) for a, b in zip(x, y)) for x, y in zip(self.rows, other.rows)
        )

    def __len__(self) -> int:
        return len(self.rows)

    def counter(self) -> Counter:
        return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in self.rows)


def rows_of_spark(df, drop: tuple[str, ...] = ()) -> tuple[list[str], Rows]:
    cols = [c for c in df.columns if c not in drop]
    rows = df.select(*cols).collect()
    return cols, Rows(tuple(_cell(r[c]) for c in cols) for r in rows)


def rows_of_duckdb(con, sql: str, cols: list[str]) -> Rows:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q")
    return Rows(tuple(_cell(v) for v in row) for row in rel.fetchall())


def diff(spark_rows: Rows, sql_rows: Rows, limit: int = 5) -> str:
    a, b = spark_rows.counter(), sql_rows.counter()
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\nonly in spark: {only_spark}\nonly in sql: {only_sql}"
