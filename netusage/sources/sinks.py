"""Writers for the usage tables, each safe to run again.

* Daily statistics and compacted metrics replace whole date partitions with
  Spark's dynamic partition overwrite: only the dates present in the new rows
  are swapped, other dates are untouched, and an empty input writes nothing.
* Stream batches are written into partitions named by their batch id, so a
  batch replayed after a failure overwrites its own earlier output instead of
  appending a second copy.
* Findings and quarantined records are appended with a write stamp.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.schema import ANOMALY_COLUMNS
from netusage.sources.stream_tables import rewrite_days

log = logging.getLogger(__name__)


def clustered(df: DataFrame, columns: list[str], files_per_partition: int = 1) -> DataFrame:
    """Rows regrouped so that each value of ``columns`` is written as ``files_per_partition`` files.

    Without it a partitioned write makes one file per task and partition, e.g.
    one per shuffle partition for every micro-batch of a stream.  More than
    one file per partition splits a partition's rows by a hash of their
    content, which is deterministic, so a retried task writes the same rows.
    """
    if not columns:
        return df.coalesce(files_per_partition)
    if files_per_partition <= 1:
        return df.repartition(*columns)
    split = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
    return df.repartition(*[F.col(c) for c in columns], split)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", files_per_partition: int | None = None
) -> None:
    """Replace exactly the partitions present in ``df``; leave all others as they are.

    Partition folders are swapped when the job commits, so a failed run leaves
    the previous contents in place.  ``files_per_partition`` regroups the rows
    first (see :func:`clustered`).
    """
    if files_per_partition:
        df = clustered(df, partition_by, files_per_partition)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a new Parquet table (fails if it exists unless ``mode`` says otherwise)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_anomalies(findings: DataFrame, path: str) -> None:
    """Append findings to the anomalies table, stamped with ``detected_at``.

    The columns that all kinds of finding share come first, then the finding's own.
    """
    details = [c for c in findings.columns if c not in ANOMALY_COLUMNS]
    stamped = findings.withColumn("detected_at", F.current_timestamp()).select(*ANOMALY_COLUMNS, *details)
    stamped.write.mode("append").parquet(path)


def write_quarantine(records: DataFrame, path: str) -> None:
    """Append quarantined records (partition, offset, arrival, reason, payload) to their own table."""
    records.write.mode("append").partitionBy("reason").parquet(path)


def publish_messages_to_folder(encoded: DataFrame, path: str, keep: list[str] | None = None) -> None:
    """Write encoded events as unkeyed topic records (key NULL, value UTF-8 JSON) to a folder.

    ``keep`` names extra columns stored beside each record (for tracing).
    """
    records = encoded.select(
        *(keep or []), F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    records.write.mode("append").parquet(path)


def publish_topic(records: DataFrame, path: str) -> None:
    """Write complete topic records (topic, partition, offset, arrival, value) to a folder.

    The folder can be read as a stream of the topic.  Each topic partition is
    replaced as a whole, so publishing again after a failure leaves no record twice.
    """
    complete = records.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        "partition",
        "offset",
        F.col("arrival").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    replace_partitions(complete, path, ["topic", "partition"])


def _dated(events: DataFrame) -> DataFrame:
    from netusage.functions.time import utc_date

    return events.withColumn("event_date", utc_date("timestamp"))


def write_archive(events: DataFrame, path: str) -> None:
    """Write the keyed event archive (one row per event_id) as a new table partitioned by event date.

    Rows are regrouped by date into tasks of the session's advisory size, so a
    small date is one file and a large one is written by many tasks.  Events without a time go to the
    NULL date partition.
    """
    dated = _dated(events).hint("rebalance", "event_date")
    dated.write.mode("errorifexists").partitionBy("event_date").parquet(path)


def create_keyed_archive(events: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Write the event archive as a catalog table bucketed by event_id.

    Merges then find known ids bucket by bucket, without a shuffle of the
    archive.  Choose ``buckets`` so that the ids of one fit a task's memory; the
    number can't be changed later.
    """
    dealt = events.repartition(buckets, "event_id").write.bucketBy(buckets, "event_id").sortBy("event_id")
    dealt.option("path", path).format("parquet").saveAsTable(table)


def archive_buckets(archive: DataFrame, table: str) -> int:
    """The number of buckets of a keyed archive."""
    described = archive.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return int(described.where("col_name = 'Num Buckets'").first()["data_type"])


def publish_messages_to_kafka(encoded: DataFrame, servers: str, topic: str) -> None:
    """Send encoded events to a Kafka topic as unkeyed records.

    Needs the spark-sql-kafka connector on the classpath.
    """
    records = encoded.select(F.col("value").cast("string").alias("value"))
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def write_batch_idempotently(
    batch: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None, gathered: bool = True
) -> None:
    """Write one stream micro-batch so that a replay of the same batch replaces it.

    The batch id becomes the innermost partition; dynamic overwrite then swaps
    only this batch's folders.  ``gathered`` makes one file per partition, which
    suits totals; rows as numerous as the input are written where they are.
    """
    out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    replace_partitions(out, path, list(partition_by or []) + ["batch_id"], files_per_partition=1 if gathered else None)


def rewrite_partitions(
    table: DataFrame, table_path: str, partition_col: str, rows: DataFrame, staging_path: str, files_per_value: int = 1
) -> None:
    """Replace the days (``partition_col``) in ``rows``, which were computed from ``table``, the table at ``table_path``.

    A table written by a stream (``col=/batch_id=``) keeps the stream's folders;
    see :mod:`netusage.sources.stream_tables`.  For a plain ``col=`` table the rows
    are first written to ``staging_path``, since a table can't be overwritten
    while it is read, and then swapped in with dynamic overwrite.
    """
    rows = clustered(rows, [partition_col], files_per_value)
    if "batch_id" in table.columns:
        rewrite_days(table, table_path, partition_col, rows)
        return
    rows.write.mode("errorifexists").partitionBy(partition_col).parquet(staging_path)
    staged = table.sparkSession.read.parquet(staging_path)
    replace_partitions(staged, table_path, [partition_col], files_per_partition=files_per_value)
