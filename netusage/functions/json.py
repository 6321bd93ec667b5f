"""JSON encoding of usage events for the stream topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netusage.schema import EVENT_FIELDS

# Wire format of event times: UTC, six fraction digits, 'Z'.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def event_json(*, prefix: str | None = None) -> Column:
    """The ten event fields as one JSON object, in wire order.

    Nulls are written as JSON null rather than dropped, non-ASCII text is kept
    as is, and the event time is rendered in UTC whatever the session zone.
    """
    cols = [F.col(f if prefix is None else f"{prefix}.{f}").alias(f) for f in EVENT_FIELDS]
    return F.to_json(
        F.struct(*cols),
        {"ignoreNullFields": "false", "timestampFormat": WIRE_TIMESTAMP_FORMAT, "timeZone": "UTC"},
    )
