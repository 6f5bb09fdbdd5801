"""Connected components of a graph that is held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is named by its smallest node.

    Each step joins every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of them. Both keep the
    components and flatten them, until each is a star around its smallest node;
    that takes about the logarithm of the longest path in steps. No task needs
    more than a few numbers per node, whatever the size of a component.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stored(stars, "components")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        stars = stored(small.where("a <> b").distinct(), "components")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()


def _state(stars: DataFrame) -> tuple:
    """The number of links and a checksum of them."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
