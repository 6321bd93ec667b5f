"""Time functions that behave the same whatever the session time zone is.

Spark's ``to_date`` and ``hour`` follow ``spark.sql.session.timeZone``.  Usage
days are UTC days and the traffic plan uses a fixed offset, so these helpers
work on microseconds since the epoch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from netusage.schema import LOAD_BANDS, LOCAL_UTC_OFFSET_HOURS, NORMAL_BAND

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time accepted on the wire: date, 'T' or space, hours and minutes,
# optional seconds with up to six fraction digits, optional 'Z' or +-HH:MM offset.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text) -> Column:
    """Parse ISO-8601 text to a timestamp; text without a zone is UTC.

    Anything that is not of the accepted shape, or names an impossible date,
    time or offset (hours above 23, minutes above 59), gives NULL instead of
    an error.  Once the shape is validated by one regular expression, the
    parts are found by position: the local date-time is read as UTC and the
    offset subtracted, so any offset up to +-23:59 is honoured.
    """
    s = _col(text)
    n = F.length(s)
    has_offset = F.substring(s, -6, 1).isin("+", "-")
    zone_len = F.when(has_offset, F.lit(6)).when(s.endswith("Z"), F.lit(1)).otherwise(F.lit(0))
    local = F.substring(s, F.lit(1), n - zone_len)
    # "YYYY-MM-DDTHH:MM" is 16 characters; without seconds, ":00" is added for the cast.
    local = F.when(F.length(local) == 16, F.concat(local, F.lit(":00"))).otherwise(local)
    local_as_utc = F.concat(local, F.lit("Z")).try_cast("timestamp")
    hours = F.substring(s, -5, 2).try_cast("int")
    minutes = F.substring(s, -2, 2).try_cast("int")
    sign = F.when(F.substring(s, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_micros = F.when(has_offset, (sign * (hours * 60 + minutes)).cast("long") * F.lit(60_000_000)).otherwise(
        F.lit(0).cast("long")
    )
    valid_offset = ~has_offset | F.coalesce((hours <= 23) & (minutes <= 59), F.lit(False))
    parsed = F.timestamp_micros(F.unix_micros(local_as_utc) - offset_micros)
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN) & valid_offset, parsed)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    m = F.unix_micros(_col(ts))
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime usable in F.lit filters."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def minute_start(ts) -> Column:
    """Start of the one-minute window [minute, minute + 1 minute) holding ts."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_MINUTE)))


def local_hour(ts, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Hour 0-23 of ts shifted by a fixed offset (no daylight saving)."""
    m = F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def time_band(hour) -> tuple[Column, Column]:
    """(band name, planned load factor) of a local hour."""
    h = _col(hour)
    name = None
    factor = None
    for band, start, end, load in LOAD_BANDS:
        cond = (h >= start) & (h < end)
        name = F.when(cond, F.lit(band)) if name is None else name.when(cond, F.lit(band))
        factor = F.when(cond, F.lit(load)) if factor is None else factor.when(cond, F.lit(load))
    return name.otherwise(F.lit(NORMAL_BAND[0])), factor.otherwise(F.lit(NORMAL_BAND[1]))


def band_factor_of_hour(hour: int) -> float:
    """Planned load factor of a local hour, for plain Python callers."""
    for _, start, end, load in LOAD_BANDS:
        if start <= hour < end:
            return load
    return NORMAL_BAND[1]


def daily_load_total() -> float:
    """Sum of the planned load factors over the 24 local hours."""
    return sum(band_factor_of_hour(h) for h in range(24))
