"""Report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_rounded_decimal(value, places: int, precision: int = 20) -> Column:
    """Convert a double to decimal(precision, places), rounding half away from zero.

    Spark converts a double to decimal through its decimal text, so 1.00005
    becomes 1.0001 as its printed form suggests, not 1.0000 as its binary value
    would.  NULL stays NULL, and so does a value too large for the type
    (instead of failing the job under ANSI mode).
    """
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast(f"decimal({precision},{places})")
