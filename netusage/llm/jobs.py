"""The corpus operators applied to a folder of stored tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm import (
    decontamination,
    grammar,
    language_model,
    main_text,
    near_duplicates,
    packing,
    periodic_runs,
    pseudonyms,
    quality,
    secret_ownership,
    vector_search,
    warc,
    whitening,
)
from netusage.llm.tokens import vocabulary
from netusage.session import run_folder
from netusage.sources.tables import read_table

KEY_SETTING = "spark.netusage.pseudonyms.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the session; without one, a new key that links values within this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with keyed pseudonyms for personal data, equal values staying linked."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def compressed_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, size and checksum, read back from grammar-compressed token shards."""
    path = run_folder(spark, "token-shards")
    grammar.write_shards(read_table(spark, data_dir, "documents"), path, vocabulary())
    return grammar.read_documents(spark.read.parquet(path))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and the one to keep of each."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of power-of-two length: where each comes from, and its checksum."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), vocabulary())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archive records and read back."""
    path = run_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark.read.parquet(path))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a network trained on the whole corpus predicts each document's tokens."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"), vocabulary())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every embedding along the 16 main components of all of them, each scaled to variance 1.

    Components x are first quantised to floor(``scale`` * x) + ``offset``; vectors
    with a null or non-finite component are left out.
    """
    whole = "transform(embedding, x -> if(abs(double(x)) < double('infinity'), floor(%d * double(x)) + %d, null))" % (scale, offset)
    return whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", F.expr(whole).alias("vector")))


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; a document's source is taken for their owner.

    n_assign, n_access and n_hex count the places that look like one, wherever
    they are.  base_sha256 is a checksum of these places and spans lists them,
    with the further ones that look live.  n_live counts those that few sources hold.
    """
    docs = read_table(spark, data_dir, "documents")
    found = secret_ownership.secrets(docs, repository=F.col("doc_id"), owner=F.col("source"))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda x: x["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in secret_ownership.BASE),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(*secret_ownership.BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """How far each document repeats itself without a break: its longest run, and checksums.

    exponent_milli says how often the run holds its period, in thousandths.
    runs_sha256 covers all runs, collapsed_sha256 the text without the repeats.
    """
    found = periodic_runs.periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    longest = found.withColumn("longest", F.array_max(order))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored document repeats itself without a break."""
    return repetition_report(read_table(spark, data_dir, "documents"))
