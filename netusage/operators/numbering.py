"""Rows numbered without a gap over a whole sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.session import run_folder

TASK_BITS = 33
"""Spark's row ids hold the number of the task above this many bits, and the row's place in it below."""


def numbered(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``rows`` with their place (from 0) in the whole order, as a long column ``name``.

    The rows are dealt to tasks by ranges of the order, sorted there and stored
    with their place in the task; only the tasks' row counts are then summed up
    in order.  Equal rows are told apart by where they were read, so that many
    of them don't end up in one task.
    """
    path = run_folder(rows.sparkSession, "numbering")
    order = [*order, F.col("_read")]
    ranged = rows.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    ranged = ranged.drop("_read").select(
        "*", F.shiftright(place, TASK_BITS).alias("_task"), place.bitwiseAND((1 << TASK_BITS) - 1).alias("_nth")
    )
    ranged.write.parquet(path)
    stored = rows.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return stored.join(F.broadcast(starts), "_task").select(*rows.columns, (F.col("_start") + F.col("_nth")).alias(name))
