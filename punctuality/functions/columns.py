"""Column expressions shared by the reports, features and jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports call a departure delayed when it is strictly more than this many minutes late.
DELAY_THRESHOLD = 15


def clamp_negative(col: str) -> Column:
    """A delay below zero becomes 0.0; NULL and other values stay as they are."""
    c = F.col(col)
    return F.when(c < 0, F.lit(0.0)).otherwise(c).alias(col)


def is_delayed(col: str = "DEP_DELAY", threshold: float = DELAY_THRESHOLD) -> Column:
    """True when the delay is strictly above `threshold`; NULL counts as not delayed.

    Comparisons follow Spark SQL, where NaN is greater than every number.
    """
    return F.coalesce(F.col(col) > F.lit(threshold), F.lit(False))


def delayed_filter(col: str = "DEP_DELAY", threshold: float = DELAY_THRESHOLD) -> Column:
    """The "delayed" rule as a plain comparison, for row filters.

    NULL rows drop out of a filter anyway, and because cleaning only raises
    negative delays to 0, the rule gives the same answer before and after
    cleaning. Used on the raw column, it reaches the Parquet scan as a pushed
    filter, so row groups with no late departure are skipped.
    """
    return F.col(col) > F.lit(threshold)


def percentage(part: Column, whole: Column) -> Column:
    """part * 100 / whole as an unrounded double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def any_null(cols: list[str]) -> Column:
    """True when any of `cols` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_filled(cols: list[str], types: dict[str, str] | None = None) -> Column:
    """True when none of `cols` is NULL, and no floating column is NaN."""
    types = types or {}
    checks = []
    for c in cols:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        checks.append(ok)
    return reduce(lambda a, b: a & b, checks)


def split_bucket(seed: int = 1234) -> Column:
    """Stable 0..99 bucket of a flight for the train/test split.

    The bucket is the first 8 hex digits of md5('<seed>:' || FL_DATE || '|' ||
    UNIQUE_CARRIER || '|' || FL_NUM || '|' || ORIGIN_AIRPORT_ID), read as an
    unsigned integer, modulo 100. It depends only on the flight key, so reruns,
    partitionings and repeated copies of a flight always agree.
    """
    text = F.concat(
        F.lit(f"{seed}:"),
        F.date_format("FL_DATE", "yyyy-MM-dd"), F.lit("|"),
        F.col("UNIQUE_CARRIER"), F.lit("|"),
        F.col("FL_NUM").cast("string"), F.lit("|"),
        F.col("ORIGIN_AIRPORT_ID").cast("string"),
    )
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def utc_day_number(ts: str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, whatever the session time zone."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int")


def day_number(date_col: str) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(F.col(date_col))
