"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Component (smallest reachable node) of every node in ``links`` (a long, b long).

    Each round gives every node the smallest of itself and its neighbours, then
    contracts the graph to those nodes.  Stars and chains shrink fast, so a few
    rounds do.  Every round is written to shared storage, which keeps the plans
    short and lets a lost executor's work be redone from files.

    Returns (node, component), one row per node.  An empty table gives no rows.
    """
    links = stored(links.where("a <> b"), "component-links")
    both = lambda df: df.select(F.col("a").alias("node"), F.col("b").alias("near")).union(df.select("b", "a"))
    found = None
    while True:
        step = stored(
            both(links).groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "component-step"
        )
        if found is None:
            found = step
        elif step.isEmpty():
            return found
        else:
            later = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
            found = stored(
                found.join(later, "component", "left").select("node", F.coalesce("next", "component").alias("component")),
                "components",
            )
        a = step.select(F.col("node").alias("a"), F.col("component").alias("x"))
        b = step.select(F.col("node").alias("b"), F.col("component").alias("y"))
        links = links.join(a, "a").join(b, "b").where("x <> y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-links")
