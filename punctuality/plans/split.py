"""The stable train/test split and the label's class balance.

A flight's side depends only on a hash of its key, so reruns, any
partitioning and every copy of a repeated flight agree, and no shuffle is
needed to split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.columns import split_bucket
from punctuality.schema import FLIGHT_KEY, LABEL

SPLIT_SEED = 1234
TRAIN_PERCENT = 70


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add `split`: 'train' for about `train_percent`% of flights, else 'test'."""
    side = F.when(split_bucket(seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    return rows.withColumn("split", side)


def assignment(rows: DataFrame) -> DataFrame:
    """One row per flight: its key, side and number of modelling rows."""
    return with_split(rows).groupBy(*FLIGHT_KEY, "split").agg(F.count(F.lit(1)).alias("rows"))


def split_sizes(rows: DataFrame) -> DataFrame:
    """Modelling rows per side, repeated rows each time."""
    return with_split(rows).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def label_balance(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and their share of all rows (the majority-class baseline)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The aggregate has one row per label value, so this window is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))
