"""Batch readers for the usage tables.

Tables are Parquet folders or files.  Readers project and filter through the
DataFrame API so Spark pushes both into the scan; a date-partitioned layout
also prunes whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.functions.time import utc_day_start
from netusage.sources.stream_tables import read_stream_table


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def between_days(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose timestamp falls on UTC days first..last, as a half-open range.

    The bare column is compared with two literals, so Parquet row groups and
    JDBC queries filter it at the source.
    """
    start = utc_day_start(first)
    end = utc_day_start(last + dt.timedelta(days=1))
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def read_metrics(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Minute metrics from a Parquet table, optionally only windows starting on first..last.

    A table written by this library is partitioned by ``date`` (the UTC date of
    ``window_start``); the partition filter is then added so that only the
    wanted folders are listed.
    """
    df = read_stream_table(spark, path)
    if first is None:
        return df
    last = last or first
    if "date" in df.columns:
        df = df.where(F.col("date").between(F.lit(first), F.lit(last)))
    return between_days(df, "window_start", first, last)


def read_metrics_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    first: dt.date,
    last: dt.date | None = None,
    properties: dict | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Minute metrics of UTC days first..last from a database table over JDBC.

    The range is a half-open filter on the bare ``window_start`` column, which
    the JDBC source turns into a WHERE clause an index can serve.  With
    ``num_partitions`` > 1 the read is split into that many parallel range
    queries on ``window_start``.
    """
    last = last or first
    start = utc_day_start(first)
    end = utc_day_start(last + dt.timedelta(days=1))
    options = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if num_partitions > 1:
        reader = (
            reader.option("partitionColumn", "window_start")
            .option("lowerBound", start.strftime("%Y-%m-%d %H:%M:%S"))
            .option("upperBound", end.strftime("%Y-%m-%d %H:%M:%S"))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))
