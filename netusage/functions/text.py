"""Text functions for subscriber numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netusage.schema import MASKED_MSISDN_PATTERN


def mask_msisdn(msisdn, keep: int = 7) -> Column:
    """Keep the first ``keep`` characters of a number and append four asterisks.

    Characters are code points, a shorter text is kept whole, NULL stays NULL.
    A number already masked to the standard shape is left unchanged.
    """
    c = F.col(msisdn) if isinstance(msisdn, str) else msisdn
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, keep), F.lit("****")))


def is_masked_msisdn(msisdn) -> Column:
    """True when the number has the masked shape '770', four digits, '****'."""
    c = F.col(msisdn) if isinstance(msisdn, str) else msisdn
    return F.coalesce(c.rlike(MASKED_MSISDN_PATTERN), F.lit(False))
