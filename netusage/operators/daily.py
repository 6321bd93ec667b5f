"""Daily statistics from one-minute metrics.

For each UTC date of ``window_start``:

* one row per (event_type, region) group,
* one row per event_type over all regions, labelled region ``ALL``,
* one ``most_active`` row copying the region row with the most events.

Definitions, for a group of minute rows:

* ``total_events`` is the sum of ``event_count``;
* ``total_duration_hours`` is the summed ``total_duration`` / 3600;
* ``total_data_tb`` is the summed ``total_data_mb`` / 1024 / 1024;
* ``total_amount`` is the summed ``total_amount``;
* ``avg_duration_seconds`` and ``avg_data_per_user_mb`` are means of the
  non-NULL per-minute sums of the group's rows.  They are means of minute
  totals, not per event or per user: for ``ALL`` a mean over (minute, region)
  rows.  This keeps the historical meaning of the stored table.

A sum or mean over only NULLs is NULL.  Replayed metric rows count again;
remove them first with :func:`netusage.operators.quality.drop_metric_replays`.

The region rows and ``ALL`` rows come from one aggregation with grouping sets,
so the metrics are scanned and shuffled once.  ``ALL`` rows are told apart from
a NULL region with ``grouping()``, never by the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.time import utc_date
from netusage.schema import ALL_REGIONS_LABEL, DAILY_COLUMNS, MOST_ACTIVE_LABEL

_FIGURES = DAILY_COLUMNS[3:]


def _aggregates() -> list[Column]:
    return [
        F.sum("event_count").cast("long").alias("total_events"),
        (F.sum("total_duration") / F.lit(3600)).alias("total_duration_hours"),
        (F.sum("total_data_mb") / F.lit(1024) / F.lit(1024)).alias("total_data_tb"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("total_duration").alias("avg_duration_seconds"),
        F.avg("total_data_mb").alias("avg_data_per_user_mb"),
    ]


def _with_date(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        utc_date("window_start").alias("date"),
        "event_type",
        "region",
        "event_count",
        "total_duration",
        "total_data_mb",
        "total_amount",
    )


def daily_by_region(metrics: DataFrame) -> DataFrame:
    """One row per (date, event_type, region) of the minute metrics."""
    return _with_date(metrics).groupBy("date", "event_type", "region").agg(*_aggregates()).select(*DAILY_COLUMNS)


def daily_all_regions(metrics: DataFrame) -> DataFrame:
    """One row per (date, event_type) over all regions, region labelled ``ALL``."""
    agg = _with_date(metrics).groupBy("date", "event_type").agg(*_aggregates())
    return agg.withColumn("region", F.lit(ALL_REGIONS_LABEL)).select(*DAILY_COLUMNS)


def _busiest_first() -> list[Column]:
    # Ties go to the smallest region, then the smallest type, NULL first;
    # Spark compares strings by UTF-8 bytes, which is code-point order.
    return [F.col("total_events").desc(), F.col("region").asc_nulls_first(), F.col("event_type").asc_nulls_first()]


def most_active(by_region: DataFrame) -> DataFrame:
    """Per date, the region row with the most events, its type relabelled ``most_active``.

    It names the busiest (type, region) pair, not the region with most events
    across types.  Ranking runs on the already aggregated daily rows, and the
    ``row_number() == 1`` filter lets Spark keep only one row per date and task
    before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(*_busiest_first())
    top = by_region.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.withColumn("event_type", F.lit(MOST_ACTIVE_LABEL)).select(*DAILY_COLUMNS)


def daily_stats(metrics: DataFrame) -> DataFrame:
    """Region rows, ``ALL`` rows and the ``most_active`` row of every date, in one table.

    One scan and one aggregation shuffle serve both row kinds (grouping sets).
    The daily rows are few (dates x types x regions), so ranking them and
    adding the ``most_active`` copy is a second, small exchange, done with a
    window and an explode rather than a union that would scan the metrics again.
    """
    agg = _with_date(metrics).groupingSets(
        [["date", "event_type", "region"], ["date", "event_type"]], "date", "event_type", "region"
    ).agg(*_aggregates(), F.grouping("region").alias("_all"))
    is_region_row = F.col("_all") == 0
    w = Window.partitionBy("date").orderBy(F.col("_all").asc(), *_busiest_first())
    ranked = agg.withColumn("_top", is_region_row & (F.row_number().over(w) == 1))
    kinds = F.when(F.col("_top"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = ranked.withColumn("_copy", F.explode(kinds))
    event_type = F.when(F.col("_copy") == 1, F.lit(MOST_ACTIVE_LABEL)).otherwise(F.col("event_type"))
    region = F.when(is_region_row, F.col("region")).otherwise(F.lit(ALL_REGIONS_LABEL))
    return rows.select(
        "date", event_type.alias("event_type"), region.alias("region"), *[F.col(c) for c in _FIGURES]
    )
