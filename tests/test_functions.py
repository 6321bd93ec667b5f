"""Column functions: rounding, UTC dates, local hours and bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from netusage.functions.numeric import to_rounded_decimal
from netusage.functions.time import daily_load_total, local_hour, minute_start, time_band, utc_date
from tests.helpers import ts


def test_rounding_follows_decimal_text_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.00005,), (0.00005,), (-0.00005,), (2.5e-5,), (1e30,), (None,)], "x double")
    got = [None if r[0] is None else str(r[0]) for r in df.select(to_rounded_decimal("x", 4)).collect()]
    assert got == ["1.0001", "0.0001", "-0.0001", "0.0000", None, None]


def test_utc_date_and_minute_ignore_session_zone(spark):
    df = spark.createDataFrame([(ts("2025-11-09 23:59:59.999999"),), (ts("2025-11-10 00:00:00"),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = df.select(utc_date("t").alias("d"), F.unix_micros(minute_start("t")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.d for r in rows] == [dt.date(2025, 11, 9), dt.date(2025, 11, 10)]
    assert rows[0].m == int(ts("2025-11-09 23:59:00").timestamp() * 1_000_000)


def test_local_hour_bands(spark):
    df = spark.createDataFrame([(ts(f"2025-11-09 {h:02d}:30:00"),) for h in range(24)], "t timestamp")
    band, factor = time_band(local_hour("t"))
    rows = df.select(local_hour("t").alias("h"), band.alias("b"), factor.alias("f")).collect()
    assert [r.h for r in rows] == [(h + 6) % 24 for h in range(24)]
    by_hour = {r.h: (r.b, r.f) for r in rows}
    assert by_hour[0] == ("night", 0.3) and by_hour[8] == ("morning", 1.5) and by_hour[12] == ("lunch", 1.3)
    assert by_hour[18] == ("evening", 2.0) and by_hour[7] == ("normal", 1.0) and by_hour[22] == ("normal", 1.0)
    assert abs(daily_load_total() - 25.4) < 1e-9


def test_offsets_are_applied_up_to_23_59(spark):
    from netusage.functions.time import parse_iso_timestamp

    texts = ["2025-11-09T10:00:00+20:30", "2025-11-09T10:00:00-23:59", "2025-11-09T10:00+06:00", "2025-11-09T10:00:00+24:00", "2025-11-09T10:00:00+05:60"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_timestamp("s"))).collect()]
    base = int(ts("2025-11-09 10:00:00").timestamp()) * 1_000_000
    minute = 60_000_000
    assert got == [base - (20 * 60 + 30) * minute, base + (23 * 60 + 59) * minute, base - 360 * minute, None, None]
