"""Topic records by their place: which offsets were lost, and which records a later dump adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.time import utc_date
from netusage.operators.decode import decode_messages
from netusage.operators.quality import keep_first

RECORD_PLACE = ["topic", "partition", "offset"]

# What the daily statistics need of a record, beside its place and event date.
RECORD_FIELDS = ["event_type", "region", "duration_seconds", "data_mb", "amount", "timestamp"]

# Offsets handled by one window group, so that a busy partition is split over many tasks.
STRETCH = 1_000_000


def lost_offsets(messages: DataFrame, later: DataFrame) -> DataFrame:
    """Unbroken runs of offsets that neither dump holds, between a partition's lowest and highest.

    A record in both dumps counts once and keeps the arrival time of
    ``messages``.  Gaps are found inside stretches of offsets; a second, small
    window over one row per stretch finds those that cross a stretch's end.
    """
    both = messages.select(*RECORD_PLACE, F.col("timestamp").alias("_first"), F.lit(None).cast("timestamp").alias("_later")).unionByName(
        later.select(*RECORD_PLACE, F.lit(None).cast("timestamp").alias("_first"), F.col("timestamp").alias("_later"))
    )
    held = both.groupBy(*RECORD_PLACE).agg(F.coalesce(F.min("_first"), F.min("_later")).alias("arrived_before"))
    held = held.withColumn("_stretch", F.floor(F.col("offset") / F.lit(STRETCH)))

    inside = Window.partitionBy("topic", "partition", "_stretch").orderBy("offset")
    within = held.select(
        *RECORD_PLACE,
        "arrived_before",
        F.lead("offset").over(inside).alias("_next"),
        F.lead("arrived_before").over(inside).alias("arrived_after"),
    )
    ends = held.groupBy("topic", "partition", "_stretch").agg(
        F.min("offset").alias("_low"),
        F.min_by("arrived_before", "offset").alias("_low_arrival"),
        F.max("offset").alias("offset"),
        F.max_by("arrived_before", "offset").alias("arrived_before"),
    )
    stretches = Window.partitionBy("topic", "partition").orderBy("_stretch")
    across = ends.select(
        *RECORD_PLACE,
        "arrived_before",
        F.lead("_low").over(stretches).alias("_next"),
        F.lead("_low_arrival").over(stretches).alias("arrived_after"),
    )
    gaps = within.unionByName(across).where(F.col("_next") > F.col("offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("first_offset"),
        (F.col("_next") - 1).alias("last_offset"),
        (F.col("_next") - F.col("offset") - 1).alias("lost"),
        "arrived_before",
        "arrived_after",
    )


def _stretch():
    return F.floor(F.col("offset") / F.lit(STRETCH))


def held_ranges(records: DataFrame) -> DataFrame:
    """The offsets that ``records`` hold, as unbroken ranges that end with each stretch at the latest.

    Every task first notes its offsets as bits, 64 to a number, so the window
    sorts runs of offsets instead of single ones.
    """
    placed = records.withColumn("place", F.col("offset") % STRETCH % 64)
    words = placed.groupBy("topic", "partition", _stretch().alias("stretch"), (F.col("offset") - F.col("place")).alias("base"))
    noted = words.agg(F.expr("bit_or(shiftleft(1L, int(place)))").alias("bits"))
    # A run begins at a bit without one below it and ends at a bit without one above it; most numbers are full.
    offsets = lambda ends: F.expr(
        f"transform(filter(if(bits = -1, array(0, 63), sequence(0, 63)), i -> getbit(bits & ~{ends}, i) = 1), i -> base + i)"
    )
    runs = noted.select(
        "topic",
        "partition",
        "stretch",
        offsets("shiftleft(bits, 1)").alias("first_offset"),
        offsets("shiftrightunsigned(bits, 1)").alias("last_offset"),
    ).select("topic", "partition", "stretch", F.inline(F.arrays_zip("first_offset", "last_offset")))
    stretch = Window.partitionBy("topic", "partition", "stretch").orderBy("first_offset")
    held = F.sum(F.col("last_offset") - F.col("first_offset") + 1).over(stretch)
    joined = runs.withColumn("run", F.col("last_offset") - held).groupBy("topic", "partition", "stretch", "run")
    return joined.agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


def unseen_records(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records of a dump whose offset lies in none of ``ranges`` (see :func:`held_ranges`)."""
    held = ranges.select(
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "stretch", "first_offset", "last_offset"
    )
    inside = (
        (F.col("topic") == F.col("_topic"))
        & (F.col("partition") == F.col("_partition"))
        & (_stretch() == F.col("stretch"))
        & F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
    )
    return messages.join(held, inside, "left_anti")


def placed_records(messages: DataFrame) -> DataFrame:
    """Each record of a dump once: its place, the fields of :data:`RECORD_FIELDS` and ``event_date``.

    Undecodable records and those without an event time stay, with a NULL
    ``event_date``, so that a later dump doesn't count them as new.
    """
    decoded = decode_messages(messages.withColumnRenamed("timestamp", "arrival"), keep=[*RECORD_PLACE, "arrival"])
    once = keep_first(decoded.select(*RECORD_PLACE, "arrival", *RECORD_FIELDS), RECORD_PLACE, [F.col("arrival")])
    return once.drop("arrival").withColumn("event_date", utc_date("timestamp"))
