"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.session import ensure_checkpoint_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger neighbours (or the others and itself) to the least of them all."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    if larger:
        least = least.select("a", F.least("a", "least").alias("least"))
        return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    ties = both.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return ties.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links in the first two columns; the component is its least node.

    Alternates between two star contractions until every link points to the least node; the number
    of turns grows with the logarithm of the number of nodes.  Links with a null end and links from a
    node to itself are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.filter((F.col("a") > F.col("b")) & links["a"].isNotNull()).distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
