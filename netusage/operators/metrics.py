"""One-minute totals per event type and region.

The same aggregation serves batch tables and the watermarked stream: Spark
plans it as a partial aggregate in each scan task, one shuffle on the group
key and a final aggregate, so a region or type holding a third of all events
is already combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.schema import MINUTE_COLUMNS

DEFAULT_WINDOW = "1 minute"


def window_metrics(events: DataFrame, size: str = DEFAULT_WINDOW, time_column: str = "timestamp") -> DataFrame:
    """Totals per ([start, start + size) window, event_type, region).

    Rows without an event time are left out (Spark's window drops them).  Type
    and region are grouped as exact text and NULL is a group of its own.
    ``event_count`` counts rows, so repeated rows count each time; the three
    sums skip NULLs and are NULL when every value is NULL.
    """
    agg = events.groupBy(F.window(time_column, size).alias("window"), "event_type", "region").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("duration_seconds").cast("long").alias("total_duration"),
        F.sum("data_mb").alias("total_data_mb"),
        F.sum("amount").alias("total_amount"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *MINUTE_COLUMNS[2:],
    )
