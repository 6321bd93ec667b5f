"""A stored topic read at the pace at which it arrived, to rehearse a live stream.

Read in one go, a topic dump shows neither which records a stream drops as late
nor how its micro-batches keep up.  Here the dump is first sorted into
slots of arrival time.  A stream then reads one slot per micro-batch: as fast as it can, or
one per trigger interval as in production.  Its place is kept in the query's
checkpoint like any other source's.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netusage.operators.replay import DEFAULT_TRIGGER_SECONDS, arrival_batch
from netusage.schema import MESSAGE_SCHEMA

STORED = "key binary, value binary, topic string, partition int, offset long, arrival long, timestampType int"


def sort_into_slots(messages: DataFrame, folder: str, slot_seconds: int = DEFAULT_TRIGGER_SECONDS) -> int:
    """Write topic records to a new ``folder`` by slot of arrival time; returns the number of slots.

    Slots without records are left out.  Records without an arrival time come first.
    """
    records = messages.withColumn("batch", arrival_batch("timestamp", slot_seconds))
    # One row per slot: the window holds 2,880 of them for a day at 30 seconds.
    slots = records.select(F.col("batch").alias("known")).distinct()
    slots = slots.withColumn("slot", F.row_number().over(Window.orderBy("known")) - 1)
    records = records.join(slots, F.col("batch").eqNullSafe(F.col("known"))).withColumn("arrival", F.unix_micros("timestamp"))
    columns = [c.split()[0] for c in STORED.split(", ")]
    # Rebalancing keeps a slot together, but splits one that holds a burst.
    records.select("slot", *columns).hint("rebalance", "slot").write.partitionBy("slot").parquet(f"{folder}/records")
    spark = messages.sparkSession
    files = spark.read.parquet(f"{folder}/records").select(F.col("slot").cast("long"), F.col("_metadata.file_path").alias("file"))
    files.distinct().coalesce(1).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files").agg(F.countDistinct("slot")).first()[0]


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["file"].to_pylist():
            system, name = FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                yield from pq.ParquetFile(file).iter_batches(batch_size=10_000)


def message_stream_from_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records that :func:`sort_into_slots` wrote, one slot per micro-batch.

    The stream doesn't end: after the last slot its micro-batches are empty
    (see :func:`run_through`).  The folder must be on storage that Arrow can read.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    files = spark.read.schema("slot long, file string").parquet(f"{folder}/files")
    due = ticks.join(F.broadcast(files), ticks["value"] == files["slot"]).select("file").repartition("file")
    records = due.mapInArrow(_read_files, STORED).withColumn("timestamp", F.timestamp_micros("arrival"))
    return records.select(*MESSAGE_SCHEMA.names)


def slots_read(query: StreamingQuery) -> int:
    """Slots that the query's finished micro-batches have read."""
    progress = query.lastProgress
    return json.loads(progress.json)["sources"][0]["endOffset"]["offset"] if progress else 0


def run_through(query: StreamingQuery, slots: int) -> None:
    """Wait until the query has read ``slots`` slots, then stop it; raises its error if it fails."""
    while slots_read(query) < slots:
        if query.awaitTermination(0.2):
            break
    query.stop()
