"""Keeping the flight table right: deduplication, corrections, validation.

"Latest wins" is computed as a grouped `max` over a struct whose first fields
are the ordering columns. That is an aggregate, so Spark combines it
map-side before the shuffle: a key delivered many times (or a hot key
holding a large share of the rows) leaves each task as one row, instead of
every copy travelling to one reducer as a window sort would require.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.columns import any_null
from punctuality.schema import CAUSES, FLIGHT_COLUMNS, FLIGHT_KEY


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per `keys`: the row with the largest `order_by` values.

    Remaining ties are broken by the other columns' values, so the result is
    deterministic. Column order of `df` is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_w")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_w.{k}").alias(k) for k in df.columns])


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """One row per flight key; if copies differ, the latest `LOADED_AT` wins."""
    return latest_per_key(flights, FLIGHT_KEY, ["LOADED_AT"])


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Per flight key, the revision with the latest REVISED_AT, ties to the larger REVISION_ID.

    Identical repeated revision rows cannot change the winner, so they need no
    separate pass.
    """
    return latest_per_key(revisions, FLIGHT_KEY, ["REVISED_AT", "REVISION_ID"])


def revision_rows(winners: DataFrame) -> DataFrame:
    """Winning revisions as flight rows, delivered at their revision time; `_stays` tells those that are 'U'."""
    return winners.select(
        *[F.col("REVISED_AT").alias(c) if c == "LOADED_AT" else F.col(c) for c in FLIGHT_COLUMNS],
        F.col("CHANGE_TYPE").eqNullSafe("U").alias("_stays"), F.lit(True).alias("_revision"),
    )


def apply_revisions(
    flights: DataFrame, revisions: DataFrame, deduplicated: bool = False, won: bool = False,
    lay_out: Callable[[DataFrame], DataFrame] | None = None, within: tuple[str, ...] = (),
) -> DataFrame:
    """Merge corrections: 'U' replaces or adds a flight, 'D' removes it.

    Keys without a revision keep their row; a 'D' for an unknown key does
    nothing. Applying the same revisions again changes nothing, and the order
    in which revisions arrive does not matter. `deduplicated` flights and `won`
    revisions have one row per key already.

    `lay_out` can deal the rows out as they will be written, by the columns
    `within` that it adds. They follow from the key, so flights meet their
    revisions there, and the rows are shuffled once for both.
    """
    base = flights if deduplicated else dedupe_flights(flights)
    winners = revisions if won else winning_revisions(revisions)
    rows = base.select(*FLIGHT_COLUMNS, F.lit(True).alias("_stays"), F.lit(False).alias("_revision")).unionByName(revision_rows(winners))
    rows = lay_out(rows) if lay_out else rows
    revised = F.max("_revision").over(Window.partitionBy(*within, *FLIGHT_KEY)) & ~any_null(FLIGHT_KEY)  # nulls match nothing
    return rows.withColumn("_revised", revised).where("_stays AND (_revision OR NOT _revised)").select(*FLIGHT_COLUMNS, *within)


# --------------------------------------------------------------- validation

RULES = ["calendar", "flag", "causes", "airports"]


def _passes(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def rule_checks(flights: DataFrame, airport_ids: DataFrame) -> DataFrame:
    """Add one boolean column per rule (`ok_<rule>`) and `failed_rules`, an array of names.

    `airport_ids` holds the known `AIRPORT_ID`s: a small dimension that
    the planner broadcasts while its size allows.
    """
    d = F.col("FL_DATE")
    calendar = (
        (F.col("YEAR") == F.year(d))
        & (F.col("MONTH") == F.month(d))
        & (F.col("DAY_OF_MONTH") == F.dayofmonth(d))
        & (F.col("DAY_OF_WEEK") == F.weekday(d) + 1)
    )
    dd, flag = F.col("DEP_DELAY"), F.col("DEP_DEL15")
    flag_ok = (dd.isNull() & flag.isNull()) | (
        dd.isNotNull() & (flag == F.when(dd >= 15, F.lit(1.0)).otherwise(F.lit(0.0)))
    )
    causes = [F.col(src) for _, src in CAUSES]
    none_set = reduce(lambda a, b: a & b, [c.isNull() for c in causes])
    all_set = reduce(lambda a, b: a & b, [c.isNotNull() for c in causes])
    total = reduce(lambda a, b: a + b, causes)
    causes_ok = none_set | (all_set & (F.abs(total - F.col("ARR_DELAY")) < 1e-6))

    ids = airport_ids.select(F.col("AIRPORT_ID").alias("_id")).distinct()
    o = ids.select(F.col("_id").alias("_o"), F.lit(True).alias("_o_known"))
    t = ids.select(F.col("_id").alias("_t"), F.lit(True).alias("_t_known"))
    joined = (
        flights.join(o, flights["ORIGIN_AIRPORT_ID"] == o["_o"], "left")
        .join(t, F.col("DEST_AIRPORT_ID") == t["_t"], "left")
    )
    oks = {
        "ok_calendar": _passes(calendar),
        "ok_flag": _passes(flag_ok),
        "ok_causes": _passes(causes_ok),
        "ok_airports": F.coalesce(F.col("_o_known"), F.lit(False)) & F.coalesce(F.col("_t_known"), F.lit(False)),
    }
    out = joined.select(*flights.columns, *[v.alias(k) for k, v in oks.items()])
    failed = F.filter(
        F.array(*[F.when(~F.col(f"ok_{r}"), F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    return out.withColumn("failed_rules", failed)


def latest_schedule(schedule: DataFrame) -> DataFrame:
    """The current version of each scheduled flight: latest PUBLISHED_AT, ties to the larger SCHEDULE_ID."""
    return latest_per_key(schedule, FLIGHT_KEY, ["PUBLISHED_AT", "SCHEDULE_ID"])
