"""Merging newly decoded events into the keyed event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.schema import ARCHIVE_COLUMNS, EVENT_FIELDS


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """One decoded event per event_id: the earliest arrival, then partition, then offset.

    ``decoded`` holds records with ``decodable``, ``arrival``, ``partition``
    and ``offset``; see :func:`netusage.operators.quality.keep_first`.
    """
    from netusage.operators.quality import keep_first

    rows = decoded.where(F.col("decodable") & F.col("event_id").isNotNull())
    first = keep_first(rows, ["event_id"], [F.col("arrival"), F.col("partition"), F.col("offset")])
    return first.select(*EVENT_FIELDS)


def unseen_events(source: DataFrame, archive: DataFrame, buckets: int) -> DataFrame:
    """Source events whose event_id is not in the archive, stamped with the merge time.

    ``archive`` is bucketed by event_id into ``buckets``.  Spark deals a stored
    ``source`` in the same way, so each bucket of the archive is compared where
    it is read: the archive is never shuffled.  It is only read for its key
    column and never changed, so running the merge again inserts nothing.
    """
    new = source.join(archive.select("event_id").hint("merge"), "event_id", "left_anti")
    return new.repartition(buckets, "event_id").withColumn("created_at", F.current_timestamp()).select(*ARCHIVE_COLUMNS)
