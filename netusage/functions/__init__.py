"""Column-level building blocks: pure functions from Columns to Columns.

They are JVM-side expressions only, so they stay inside whole-stage codegen,
and none depends on the session time zone.
"""

from netusage.functions.json import event_json
from netusage.functions.numeric import to_rounded_decimal
from netusage.functions.text import is_masked_msisdn, mask_msisdn
from netusage.functions.time import (
    local_hour,
    minute_start,
    parse_iso_timestamp,
    time_band,
    utc_date,
    utc_day_start,
)

__all__ = [
    "event_json",
    "is_masked_msisdn",
    "local_hour",
    "mask_msisdn",
    "minute_start",
    "parse_iso_timestamp",
    "time_band",
    "to_rounded_decimal",
    "utc_date",
    "utc_day_start",
]
