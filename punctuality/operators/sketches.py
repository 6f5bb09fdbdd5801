"""Bounded-memory aggregates: quantile sketches, distinct-count sketches, sampling.

Each keeps a small fixed-size state per group, merged map-side, so memory
does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.columns import is_delayed


def delay_percentiles(
    df: DataFrame, keys: list[str], col: str = "DEP_DELAY", quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of `col` per group, from one pass.

    `percentile_approx` keeps a Greenwald-Khanna summary per group; with
    `accuracy` a the returned value's rank is within n/a of the exact rank.
    Rows where `col` is NULL are left out; `n` counts the rows used.
    """
    used = df.where(F.col(col).isNotNull())
    agg = used.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(col), list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def distinct_routes(df: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct directed airport pairs per group (HyperLogLog++), plus exact row counts.

    Rows with a NULL airport id do not form a route but still count as flights.
    """
    o, d = F.col("ORIGIN_AIRPORT_ID"), F.col("DEST_AIRPORT_ID")
    route = F.when(o.isNotNull() & d.isNotNull(), F.struct(o, d))
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(route, rsd).cast("bigint").alias("routes_estimate"),
        F.count(F.lit(1)).alias("flights"),
    )


def sampled_delay_rate(df: DataFrame, keys: list[str], fraction: float = 0.1, seed: int = 1234) -> DataFrame:
    """Delay rate per group estimated from a uniform Bernoulli sample of rows.

    Each row is kept independently with probability `fraction`; the sample is
    taken inside the scan's tasks, so only the kept rows reach the shuffle.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.avg(is_delayed().cast("double")) * F.lit(100.0)).alias("est_delayed_pct"),
    )
