"""How flights like a planned one did in the past, as far as that was known when the plan was published.

A join of plans with past flights would pair every plan with a year of its route.
Instead, running counts tell each plan what was known, in two parts:

- Flights delivered before the first plan was published are known to all plans.
  They are counted per route and day, and a plan takes the difference of the
  running count at both ends of its year.
- Later ones are put on one time line per route and period with the plans: flights at the
  time they were delivered, plans at the time they were published. Periods are 1, 2, 4, ...
  days long, and a plan's year consists of some ten of them, whatever the number of flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.columns import is_delayed, percentage
from punctuality.schema import FLIGHT_KEY
from punctuality.storage import new_run_dir

COUNTS = ["flights", "delayed", "cancelled"]


def first_deliveries(flights: DataFrame) -> DataFrame:
    """One row per flight, as it was first delivered. Rows without a delivery time were never known and are left out."""
    row = F.struct("LOADED_AT", "DEST_AIRPORT_ID", "DEP_DELAY")
    first = flights.where("LOADED_AT is not null").groupBy(*FLIGHT_KEY).agg(F.min(row).alias("first"))
    return first.select(*FLIGHT_KEY, "first.*")


def periods_of(day: Column, days: int) -> Column:
    """The periods of 1, 2, 4, ... up to `days` days that hold `day`, a day number, as an array of (level, number)."""
    return F.array(*[_period(level, F.shiftright(day, level)) for level in range(days.bit_length())])


def periods_before(day: Column, days: int) -> Column:
    """The `days` days before `day`, a day number, as the fewest periods that make them up: two of a length at most."""
    parts = []
    for level in range(days.bit_length()):
        first, end = -F.shiftright(days - day, level), F.shiftright(day, level)  # whole periods within these days
        odd = lambda x: (first < end) & (F.pmod(x, F.lit(2)) == 1)
        parts += [F.when(odd(first), _period(level, first)), F.when(odd(end), _period(level, end - 1))]
    return F.array_compact(F.array(*parts))


def _period(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.alias("number"))


def known_record(delivered: DataFrame, asked: DataFrame, keys: list[str], days: int) -> DataFrame:
    """(SCHEDULE_ID, flights, delayed, cancelled): past flights that agree with a plan in `keys`, for plans that have any.

    They left up to `days` days before the planned `day`, and were delivered up to the plan's `at`. `delivered` has
    counts per `day` and time `at`, which is null for what all plans know.
    """
    sums = [F.sum(c).alias(c) for c in COUNTS]
    delivered = delivered.groupBy(*keys, "day", "at").agg(*sums)
    asked = asked.select(*keys, "day", "at", "SCHEDULE_ID")

    ends = F.array(F.struct((F.col("day") - 1).alias("day"), F.lit(1).alias("sign")), F.struct((F.col("day") - days - 1).alias("day"), F.lit(-1).alias("sign")))
    early = delivered.where("at is null").drop("at").unionByName(asked.select(*keys, "SCHEDULE_ID", F.inline(ends)), allowMissingColumns=True)
    until = Window.partitionBy(*keys).orderBy("day")  # rows of the same day or time see each other
    known = early.select("SCHEDULE_ID", *[(F.col("sign") * F.sum(c).over(until)).alias(c) for c in COUNTS])

    within = lambda rows, periods: rows.withColumn("period", F.explode(periods)).drop("day")
    late = within(delivered.where("at is not null"), periods_of(F.col("day"), days))
    late = late.unionByName(within(asked, periods_before(F.col("day"), days)), allowMissingColumns=True)
    line = Window.partitionBy(*keys, "period").orderBy("at")
    known = known.unionByName(late.select("SCHEDULE_ID", *[F.sum(c).over(line).alias(c) for c in COUNTS]))
    return known.where("SCHEDULE_ID is not null and flights is not null").groupBy("SCHEDULE_ID").agg(*sums)


def track_records(past: DataFrame, plans: DataFrame, records: dict[str, list[str]], days: int = 365) -> DataFrame:
    """Each plan with its counts and delayed percentage per record, all columns prefixed by the record's name."""
    spark, path = plans.sparkSession, new_run_dir(plans.sparkSession, "track-records")
    keys, day = list(dict.fromkeys(c for some in records.values() for c in some)), F.unix_date("FL_DATE").alias("day")
    # Both are stored, as each record reads them several times.
    plans.select("SCHEDULE_ID", *keys, day, F.col("PUBLISHED_AT").alias("at")).write.parquet(f"{path}/plans")
    plans = spark.read.parquet(f"{path}/plans")
    asked = plans.where("day is not null and at is not null")
    first = asked.agg(F.min("at").alias("first"))  # one row
    later = F.when(F.col("LOADED_AT") > F.col("first"), F.col("LOADED_AT")).alias("at")
    past.join(F.broadcast(first), how="cross").groupBy(*keys, day, later).agg(
        F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed"), F.count_if(F.col("DEP_DELAY").isNull()).alias("cancelled")
    ).write.parquet(f"{path}/delivered")
    delivered = spark.read.parquet(f"{path}/delivered")

    out = plans.select("SCHEDULE_ID")
    for name, some in records.items():
        known = known_record(delivered, asked, some, days).select("SCHEDULE_ID", *[F.col(c).alias(f"{name}_{c}") for c in COUNTS])
        out = out.join(known, "SCHEDULE_ID", "left").fillna(0, [f"{name}_{c}" for c in COUNTS])
        out = out.withColumn(f"{name}_delayed_pct", percentage(F.col(f"{name}_delayed"), F.col(f"{name}_flights")))
    return out
