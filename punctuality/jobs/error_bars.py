"""Error bars for the delay-rate reports.

Flights of one day are late together, so a rate rests on fewer independent
observations than it has flights. The bars therefore come from drawing whole days
again, with replacement (a block bootstrap), and not single flights.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import is_delayed, percentage
from punctuality.operators.reports import keys_known, report_groups
from punctuality.sources.tables import load

DRAWS = 1000
KEYS = ["report", "key1", "key2"]


def rate_error_bars(flights: DataFrame, draws: int = DRAWS, share: float = 0.95, seed: int = 1) -> DataFrame:
    """The five delay-rate reports with `low_pct` and `high_pct`, which enclose the middle `share` of redrawn rates.

    Rows are first counted per report key and day, so what travels and what is
    redrawn grows with the calendar and not with flights. All keys see the same
    `draws` samples of days; those without a flight of the key don't count for it.
    """
    days = sorted(r[0] for r in flights.select("FL_DATE").where("FL_DATE is not null").distinct().collect())  # one per calendar day
    rows = flights.where("FL_DATE is not null").select(F.inline(report_groups()), "FL_DATE", is_delayed().alias("late"))
    counts = rows.groupBy(*KEYS, "FL_DATE").agg(F.count_if("late").cast("double").alias("late"), F.count("*").cast("double").alias("all"))
    per_day = F.collect_list(F.struct("FL_DATE", "late", "all")).alias("days")
    keys = counts.groupBy(*KEYS).agg(per_day, F.sum("late").cast("long").alias("delayed_flights"), F.sum("all").cast("long").alias("flights"))
    total = F.when(keys_known(), F.col("flights")).otherwise(0)
    found = keys.where("delayed_flights > 0").select(*KEYS, "delayed_flights", total.alias("total_flights"), percentage(F.col("delayed_flights"), total).alias("delayed_pct"), "days")
    schema = "report string, key1 string, key2 string, delayed_flights long, total_flights long, delayed_pct double, low_pct double, high_pct double"
    return found.mapInArrow(_redrawn(days, draws, share, seed), schema)


def _redrawn(days: list[dt.date], draws: int, share: float, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calendar = np.array(days, "datetime64[D]")
        # How often each day is drawn in each sample; the same in every task.
        times = np.random.default_rng(seed).multinomial(len(days), np.full(len(days), 1 / len(days)), draws).T.astype(float) if days else None
        for batch in batches:
            bounds = []
            for i, known in enumerate(batch["delayed_pct"].is_valid().to_pylist()):
                if not known:
                    bounds.append((None, None))
                    continue
                # One key at a time, as arrays: a batch holds thousands of keys with a calendar each.
                of_key = batch["days"][i].values
                day, late, flights = (of_key.field(x).to_numpy(zero_copy_only=False) for x in ("FL_DATE", "late", "all"))
                late, flights = np.stack([late, flights]) @ times[np.searchsorted(calendar, day)]
                rates = late[flights > 0] * 100 / flights[flights > 0]
                bounds.append(tuple(np.quantile(rates, [(1 - share) / 2, (1 + share) / 2])) if len(rates) else (None, None))
            low, high = (pa.array([x[i] for x in bounds], pa.float64()) for i in (0, 1))
            yield batch.drop_columns(["days"]).append_column("low_pct", low).append_column("high_pct", high)

    return run


def delay_rate_error_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rate of the five delay reports with its error bars, so that a few bad days aren't taken for a real difference."""
    return rate_error_bars(load(spark, base_dir, "flight_records"))
