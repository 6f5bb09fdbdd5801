"""Mixing documents of several sources into one training set in which each source has its share of words.

The mix is a fair queue. A source's documents wait in shuffled order; each is due
at the number of words that its source has served by then, divided by the words
the source is to give. Served by due time, every source advances evenly, so any
stretch of the mix has the wanted shares, and at time 1 all have given their part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source whose running sum one task computes.
GROUP = 10_000


def source_targets(sources: DataFrame, share: float = 1.0, repeats: int = 3) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, the words that each is to give.

    All give `share` of the total size, by weight. No target exceeds `repeats`
    times the source's size: what a small source can't give falls to the others by
    their weights, and so on until none is above. A null or negative weight is 0.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    most = F.col("source_size") * float(repeats)
    # In the order of what they can give per weight, the sources that reach their limit come first. The level, the
    # words per unit of weight that are left for a source and all after it, is highest at the first that doesn't.
    order = Window.orderBy(F.try_divide(most, weight).asc_nulls_last(), "source")
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = F.try_divide(left, F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing)))
    ranked = sources.withColumn("level", level)
    target = F.coalesce(F.least(most, F.max("level").over(every) * weight), F.lit(0.0))
    return ranked.withColumn("target", target).drop("level")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 3, seed: int = 0) -> DataFrame:
    """One row for every document and repetition, in the order of the queue, with `taken` for those in the mix.

    `docs` needs `doc_id`, `text` and `source`; `weights` has one (source, weight)
    for each source. A null source is a source; one without a weight gives nothing.
    Returns `row`, which numbers the rows of `docs`, `doc_id`, `source`, `size` in
    words (0 for a null text), `source_size`, `target`, `repetition` (from 0),
    `due` and `taken`. The mix ends where the next document would exceed `share` of
    all words. Each source is at most about a document away from its target. The
    order depends on ids and texts alone; rows that agree in both are alike.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text")
    queue = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"), shuffled.alias("shuffled")), "queue")
    parts = F.pmod("shuffled", F.lit(queue.count() // GROUP + 1))

    # A large source is summed in parts: first each part alone, then the parts' totals.
    part = Window.partitionBy("source", "part").orderBy("shuffled", "doc_id", "row")
    queue = queue.withColumn("part", parts).withColumn("served", F.sum("size").over(part))
    totals = stored(queue.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "queue-parts")
    goals = totals.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    goals = source_targets(goals.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), share, repeats)
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    totals = totals.select(F.col("source").alias("of"), F.col("part").alias("at"), before.alias("before"))
    goals = totals.join(goals, F.col("of").eqNullSafe(F.col("source"))).drop("source", "weight")
    queue = queue.join(goals, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))

    turns = queue.withColumn("repetition", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    served = F.col("repetition") * F.col("source_size") + F.col("before") + F.col("served")
    turns = turns.withColumn("due", F.try_divide(served, "target")).withColumn("start", F.try_divide(served - F.col("size"), "target"))
    return _until_full(turns, share).select("row", "doc_id", "source", "size", "source_size", "target", "repetition", "due", "taken")


def _until_full(turns: DataFrame, share: float) -> DataFrame:
    """Sorts the queue over the cluster and marks what is served before the mix is full."""
    order = [F.col("due").asc_nulls_last(), F.col("shuffled"), F.col("doc_id"), F.col("row"), F.col("repetition")]
    ranges = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "mix")
    # A turn that would only start after time 1 is not served, or its source would stand in for others.
    size = F.when(F.col("start") < 1, F.col("size")).otherwise(0)
    sums = ranges.groupBy("range").agg(F.sum(size).alias("sum"))
    sums = sums.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("earlier"))
    total = ranges.where("repetition = 0").agg(F.sum("size")).first()[0] or 0
    running = F.col("earlier") + F.sum(size).over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(sums, "range").withColumn("taken", F.coalesce((F.col("start") < 1) & (running <= total * share), F.lit(False)))


def documents_mixed(spark, folder: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 1, 2, 3, 1, ... in the order of their names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))
    taken = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    return mix_sources(docs, weights).groupBy("row", "doc_id", "size", "source_size", "target").agg(taken).drop("row")
