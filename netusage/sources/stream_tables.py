"""Tables that a stream appends to while finished days of them are rewritten.

The stream's batches lie in folders ``<column>=/batch_id=``.  Rewritten days are
written beside them, and a small table of versions says which days to read from
there, and up to which batch they replace the stream's own rows.  A rewrite takes
effect when its version is stored, in one step: until then, and if it fails
before, readers see the rows as they were.  Batches that the stream writes in the
meantime stay visible.

Replaced folders are not deleted, since readers may still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACTED_BATCH = -1
"""Batch id of rewritten rows."""


def _newest(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """The latest rewrite of each day: its folder and the last batch it covers; None before the first."""
    try:
        versions = spark.read.parquet(f"{path}/_versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = F.max_by(F.struct("run", "through", "version"), "version").alias("latest")
    return versions.groupBy(column).agg(latest).select(column, "latest.*")


def read_stream_table(spark: SparkSession, path: str, column: str = "date") -> DataFrame:
    """The current rows: rewritten days, and whatever the stream has added to them since."""
    path = path.rstrip("/")
    written = spark.read.parquet(path)
    newest = _newest(spark, path, column)
    if newest is None:
        return written
    # One row a rewritten day, so Spark broadcasts it and reads only the folders that count.
    added = written.join(newest, column, "left").where("through IS NULL OR batch_id > through").select(*written.columns)
    rewritten = spark.read.parquet(f"{path}/_rewritten").join(newest, ["run", column], "left_semi")
    return added.unionByName(rewritten.withColumn("batch_id", F.lit(COMPACTED_BATCH).cast(written.schema["batch_id"].dataType)).drop("run"))


def rewrite_days(table: DataFrame, path: str, column: str, rows: DataFrame) -> None:
    """Replace days of a stream table by ``rows``; all days in ``rows`` are replaced as a whole.

    ``table`` is the table as ``rows`` was computed from it, so that batches
    written since then are kept.
    """
    spark, path, run = table.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    covered = table.groupBy(column).agg(F.max("batch_id").alias("through"))
    version, newest = F.lit(0), _newest(spark, path, column)
    if newest is not None:
        before = newest.select(column, F.col("through").alias("before"))
        covered = covered.join(before, column, "left").select(column, F.greatest("through", "before").alias("through"))
        version = F.lit(newest.agg(F.max("version")).first()[0] + 1)
    written = rows.drop("batch_id").withColumn("run", F.lit(run))
    written.write.mode("append").partitionBy("run", column).parquet(f"{path}/_rewritten")
    days = spark.read.parquet(f"{path}/_rewritten").where(F.col("run") == run).select(column).distinct()
    versions = covered.join(days, column, "left_semi").withColumns({"run": F.lit(run), "version": version})
    versions.coalesce(1).write.mode("append").parquet(f"{path}/_versions")
