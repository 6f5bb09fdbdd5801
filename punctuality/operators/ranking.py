"""Running totals and ranking quality over data of any size.

A window without partitions would sort all rows in one task. Here the rows are
sorted over the cluster into ranges; each range is summed on its own and starts from
the total of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.storage import new_run_dir


def with_totals_before(rows: DataFrame, groups: list[str], order: str, columns: list[str]) -> DataFrame:
    """`rows` with `<column>_before`: the column's sum over the group's rows with a smaller `order`.

    The rows of a group differ in `order`. Group columns and `order` have no nulls.
    """
    path = f"{new_run_dir(rows.sparkSession, 'ranges')}/rows"
    # Stored, because another sort could cut the ranges elsewhere.
    rows.repartitionByRange(*groups, order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranges = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*groups).orderBy("range")
    sums = ranges.groupBy(*groups, "range").agg(*[F.sum(c).alias(c) for c in columns])
    sums = sums.select(*groups, "range", *[(F.sum(c).over(earlier) - F.col(c)).alias(f"{c}_earlier") for c in columns])
    within = Window.partitionBy(*groups, "range").orderBy(order)
    before = [(F.col(f"{c}_earlier") + F.sum(c).over(within) - F.col(c)).alias(f"{c}_before") for c in columns]
    return ranges.join(sums, [*groups, "range"]).select(*rows.columns, *before)


def area_under_curve(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """(groups, auc): the chance that a random row of label 1 scores higher than one of label 0; ties count half.

    It is exact. Null where one of the labels has no row.
    """
    late = F.count_if(F.col(label) == 1)
    counts = scored.groupBy(*groups, score).agg(late.alias("late"), F.count_if(F.col(label) == 0).alias("on_time"))
    ranked = with_totals_before(counts, groups, score, ["on_time"])
    wins = F.sum(F.col("late") * (F.col("on_time_before") + F.col("on_time") / 2))
    return ranked.groupBy(*groups).agg(F.try_divide(wins, F.sum("late").cast("double") * F.sum("on_time")).alias("auc"))
