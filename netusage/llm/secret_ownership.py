"""Credentials in a corpus, told from widely copied examples by who owns them.

A key that many owners hold is an example out of some manual; one that stays
with its owner looks live.  Candidates are hashed, and the owners and
repositories of each hash are counted over the whole corpus.  All of it runs as
Spark SQL expressions, and only hashes and places leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.llm.common import stored

KINDS = {
    # Kind: pattern, group that holds the secret, least characters of that group.
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "mixed": (r"(?<!\w)(?=[a-z0-9_]*[A-Z])(?=[A-Z0-9_]*[a-z])(?=[A-Za-z_]*[0-9])\w{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
"""Kinds reported wherever they stand; the others only where they look live."""

COMMON = 1000
"""A hash behind more than one in this many candidates is common, so there are fewer common ones than this."""


def places(text: Column, kind: str) -> Column:
    """Every match of a kind's pattern: characters since the last one, its own, and the secret."""
    pattern, group, _ = KINDS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    hashed = F.transform(secrets, lambda x: F.struct(F.length(x).alias("length"), F.sha2(x, 256).alias("hash")))
    found = F.filter(F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), hashed.alias("secret")), lambda x: x["size"].isNotNull())
    named = lambda x, i: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), i.alias("nth"), x["gap"].alias("gap"), x["size"].alias("size"),
        x["secret"]["length"].alias("length"), x["secret"]["hash"].alias("hash"),
    )
    return F.when(text.rlike(pattern), F.transform(found, named)).otherwise(F.array())


def candidates(rows: DataFrame) -> DataFrame:
    """One row per candidate: where it starts and ends in its text, and its secret's hash."""
    each = rows.where(F.size("found") > 0).select("row", "repository", "owner", F.inline("found"))
    before = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    least = F.get(F.array(*(F.lit(least) for _, _, least in KINDS.values())), F.col("kind"))
    placed = each.withColumn("end", end).where(F.col("length") >= least)
    return placed.select("row", "repository", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "hash")


def with_owners(found: DataFrame) -> DataFrame:
    """Candidates with the number of owners and repositories that hold their hash.

    The few common hashes are joined by broadcast, so that no task gets all
    copies of one; the others meet their counts in a shuffle.
    """
    held = found.groupBy("hash").agg(
        F.count("*").alias("copies"), F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    held = stored(held, "secret-owners")
    total = held.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(held.where(F.col("copies") * COMMON > total))
    rare = held.where(F.col("copies") * COMMON <= total)
    return found.join(common, "hash").unionByName(found.join(common, "hash", "left_anti").join(rare, "hash"))


def secrets(docs: DataFrame, repository: Column, owner: Column, most_owners: int = 2) -> DataFrame:
    """Find credentials in every text, and say which look live.

    Reports assigned passwords and tokens, access key ids and long hexadecimal
    numbers wherever they stand, and other long words of mixed letters and
    digits where they look live: where at most ``most_owners`` owners hold
    that very secret.

    One row per row of ``docs`` (doc_id, text): doc_id and spans, an array by
    start, then kind, of kind, start, end (characters, end exclusive), owners,
    repositories and live.  Texts without a secret, null and empty ones have no
    spans.  Repeated rows are reported each; a null owner or repository counts
    as none, so what only such rows hold looks live.
    """
    text = F.col("text").cast("string")
    found = F.concat(*(places(text, kind) for kind in KINDS))
    rows = docs.select(
        F.col("doc_id").cast("long"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
        F.monotonically_increasing_id().alias("row"), F.when(text.isNotNull(), found).alias("found"),
    )
    rows = stored(rows, "secret-candidates")
    judged = with_owners(stored(candidates(rows), "secret-places")).withColumn("live", F.col("owners") <= most_owners)
    judged = judged.where(F.col("live") | (F.col("kind") < len(BASE)))
    span = F.struct("start", F.col("kind").alias("order"), "end", "owners", "repositories", "live")
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        "spans",
        lambda x: F.struct(
            F.get(names, x["order"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            x["owners"].alias("owners"), x["repositories"].alias("repositories"), x["live"].alias("live"),
        ),
    )
    return rows.select("doc_id", "row").join(spans, "row", "left").select("doc_id", F.coalesce(named, F.array()).alias("spans"))
