"""From raw documents to training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  ``run`` stores every stage's rows before the next one reads
them, so a failed stage can be repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm import decontamination, near_duplicates, packing, pseudonyms, quality
from netusage.llm.common import stored
from netusage.llm.jobs import pseudonym_key
from netusage.llm.tokens import vocabulary
from netusage.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; a column n_chars follows the new text."""
    hidden = pseudonyms.pseudonymise(docs, pseudonym_key(spark), count=None)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut each document into training sequences of power-of-two length."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
