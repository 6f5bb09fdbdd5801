"""Delay-rate reports, cause totals and count reports.

A rate report is one aggregate over one scan: per group, the delayed rows
(`count_if`) and all rows (`count`) are computed together, so there is no
second scan and no join between a "delayed" and a "total" aggregate. Spark's
partial (map-side) aggregation collapses each task's rows to one row per key
before the shuffle, so a hot key (a hub airport, a dominant carrier) costs
one row per task, not a third of the table in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.columns import DELAY_THRESHOLD, any_null, is_delayed, percentage
from punctuality.schema import CAUSES


def delay_rate(
    df: DataFrame,
    keys: list[str],
    *,
    delay_col: str = "DEP_DELAY",
    threshold: float = DELAY_THRESHOLD,
    include_zero: bool = False,
    null_keys_unmatched: bool = True,
    names: tuple[str, str, str] = ("delayed_flights", "total_flights", "delayed_pct"),
    order: str | None = None,
) -> DataFrame:
    """Per group of `keys`: delayed rows, all rows and their percentage.

    - A row is delayed when `delay_col` is strictly above `threshold`; NULL is not.
    - `include_zero=False` leaves out groups with no delayed row.
    - `null_keys_unmatched=True` gives a group with a NULL key a total of 0 and
      a NULL percentage: the totals side of the classic two-aggregate left join
      never matches a NULL key. With False the group gets its true numbers.
    - `order` is "delayed" (most delayed first, ties by key), "key" (ascending)
      or None (no sort).
    """
    d_name, t_name, p_name = names
    agg = df.groupBy(*keys).agg(
        F.count_if(is_delayed(delay_col, threshold)).alias(d_name),
        F.count(F.lit(1)).alias("_rows"),
    )
    if not include_zero:
        agg = agg.where(F.col(d_name) > 0)
    delayed, rows = F.col(d_name), F.col("_rows")
    if null_keys_unmatched:
        unmatched = any_null(keys)
        total = F.when(unmatched, F.lit(0).cast("bigint")).otherwise(rows)
        pct = F.when(unmatched, F.lit(None).cast("double")).otherwise(percentage(delayed, rows))
    else:
        total, pct = rows, percentage(delayed, rows)
    out = agg.select(*keys, delayed.cast("bigint").alias(d_name), total.cast("bigint").alias(t_name), pct.alias(p_name))
    return order_report(out, keys, order, d_name)


def order_report(report: DataFrame, keys: list[str], order: str | None, count_col: str = "delayed_flights") -> DataFrame:
    """Sort a report for presentation: by count descending or by key."""
    if order is None:
        return report
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    if order == "delayed":
        return report.orderBy(F.col(count_col).desc(), *key_order)
    if order == "key":
        return report.orderBy(*key_order)
    raise ValueError(f"unknown order {order!r}")


def most_delayed(report: DataFrame, keys: list[str], k: int = 20, count_col: str = "delayed_flights") -> DataFrame:
    """The `k` rows with the largest count; ties at the cut go to the smaller key, NULL first.

    Spark plans this as a top-k (TakeOrderedAndProject): each task keeps only
    its best `k` rows, so nothing large reaches a single task.
    """
    return report.orderBy(F.col(count_col).desc(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k)


def cause_sums(causes: list[tuple[str, str]] = CAUSES) -> list[Column]:
    """Sums of the cause columns (NULLs skipped; NULL when a group has none)."""
    return [F.sum(F.col(src)).cast("double").alias(name) for name, src in causes]


def cause_totals(
    df: DataFrame, keys: list[str] | None = None, with_flights: bool = False,
    causes: list[tuple[str, str]] = CAUSES,
) -> DataFrame:
    """Minutes of delay per cause (output name, source column), over all rows or per group of `keys`."""
    aggs = ([F.count(F.lit(1)).alias("flights")] if with_flights else []) + cause_sums(causes)
    if not keys:
        return df.agg(*aggs)
    return df.groupBy(*keys).agg(*aggs)


def count_by(df: DataFrame, keys: list[str], name: str = "total_flights", where: Column | None = None) -> DataFrame:
    """Rows per group of `keys`, optionally only rows matching `where`."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# The five reports of the exploration job: name, keys and presentation order.
EXPLORATION_REPORTS: list[tuple[str, list[str], str]] = [
    ("origin", ["ORIGIN_CITY_NAME"], "delayed"),
    ("carrier", ["UNIQUE_CARRIER"], "delayed"),
    ("route", ["ORIGIN_CITY_NAME", "DEST_CITY_NAME"], "delayed"),
    ("weekday", ["DAY_OF_WEEK"], "key"),
    ("month", ["MONTH"], "key"),
]


def report_groups(reports: list[tuple[str, list[str], str]] = EXPLORATION_REPORTS) -> Column:
    """The report keys that a row counts for, as an array of (report, key1, key2), keys as text."""
    text = lambda keys, i: (F.col(keys[i]) if keys[i:] else F.lit(None)).cast("string").alias(f"key{i + 1}")
    return F.array(*[F.struct(F.lit(name).alias("report"), text(keys, 0), text(keys, 1)) for name, keys, _ in reports])


def keys_known(reports: list[tuple[str, list[str], str]] = EXPLORATION_REPORTS) -> Column:
    """Whether a row of (report, key1, key2) has all its keys: one with a NULL key shows no total and no percentage."""
    pairs = [name for name, keys, _ in reports if len(keys) > 1]
    return F.col("key1").isNotNull() & (F.col("key2").isNotNull() | ~F.col("report").isin(pairs))


def _all_keys(reports: list[tuple[str, list[str], str]]) -> list[str]:
    out: list[str] = []
    for _, keys, _ in reports:
        out += [k for k in keys if k not in out]
    return out


def suite_aggregate(
    cleaned: DataFrame, reports: list[tuple[str, list[str], str]] = EXPLORATION_REPORTS, with_causes: bool = False
) -> DataFrame:
    """One grouping-sets aggregate holding every report's groups (and optionally the cause totals).

    Each grouping set is one report; with `with_causes` the empty grouping set
    () adds one row with the cause sums over all rows. Columns: the report
    keys, `_gid` (grouping id), `delayed_flights`, `_rows` and, with causes,
    the cause sums. One scan and one shuffle produce everything.
    """
    all_keys = _all_keys(reports)
    sets = [[F.col(k) for k in keys] for _, keys, _ in reports] + ([[]] if with_causes else [])
    cause_cols = [src for _, src in CAUSES] if with_causes else []
    return (
        cleaned.select(*all_keys, *cause_cols, is_delayed().alias("_late"))
        .groupingSets(sets, *[F.col(k) for k in all_keys])
        .agg(
            F.grouping_id(*all_keys).alias("_gid"),
            F.count_if("_late").alias("delayed_flights"),
            F.count(F.lit(1)).alias("_rows"),
            *(cause_sums() if with_causes else []),
        )
    )


def causes_from_suite(suite: DataFrame, reports: list[tuple[str, list[str], str]] = EXPLORATION_REPORTS) -> DataFrame:
    """The cause totals row of a `suite_aggregate` built with causes."""
    everything = (1 << len(_all_keys(reports))) - 1
    return suite.where(F.col("_gid") == everything).select(*[name for name, _ in CAUSES])


def reports_from_suite(suite: DataFrame, reports: list[tuple[str, list[str], str]] = EXPLORATION_REPORTS) -> DataFrame:
    """The reports of a `suite_aggregate` in long form.

    Columns: report, key1 (text), key2 (text, second key or NULL), then the
    report numbers, with the same semantics as `delay_rate`. `grouping_id()`
    tells a report's own NULL key apart from the NULL filler of other sets.
    """
    all_keys = _all_keys(reports)
    report = key1 = key2 = unmatched = None
    gids = []
    for name, keys, _ in reports:
        # grouping_id has bit (n-1-i) set when all_keys[i] is not part of the set.
        gid = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        gids.append(gid)
        this = F.col("_gid") == gid
        first = F.col(keys[0]).cast("string")
        second = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
        report = F.when(this, name) if report is None else report.when(this, name)
        key1 = F.when(this, first) if key1 is None else key1.when(this, first)
        key2 = F.when(this, second) if key2 is None else key2.when(this, second)
        unmatched = F.when(this, any_null(keys)) if unmatched is None else unmatched.when(this, any_null(keys))
    kept = suite.where(F.col("_gid").isin(gids) & (F.col("delayed_flights") > 0))
    return kept.select(
        report.alias("report"),
        key1.alias("key1"),
        key2.alias("key2"),
        F.col("delayed_flights").cast("bigint").alias("delayed_flights"),
        F.when(unmatched, F.lit(0).cast("bigint")).otherwise(F.col("_rows")).cast("bigint").alias("total_flights"),
        F.when(unmatched, F.lit(None).cast("double"))
        .otherwise(percentage(F.col("delayed_flights"), F.col("_rows")))
        .alias("delayed_pct"),
    )
