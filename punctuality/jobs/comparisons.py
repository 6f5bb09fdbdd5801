"""Reports that put delays in relation: to past flights, to the leg before, to other carriers, airports and hours.

Each function takes a session and the folder of tables. A `*_SQL` constant
states the same result in plain SQL, usually by a join of all pairs that the
function avoids.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import is_delayed, percentage
from punctuality.jobs.records import LATEST_SCHEDULE_VERSION_SQL
from punctuality.operators.records import dedupe_flights, latest_schedule
from punctuality.operators.track_record import first_deliveries, track_records
from punctuality.schema import FLIGHT_KEY
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir

ROUTE = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]

SCHEDULED_FLIGHT_TRACK_RECORD_SQL = f"""
WITH plans AS ({LATEST_SCHEDULE_VERSION_SQL}),
past AS (SELECT DISTINCT * FROM flight_records),
pairs AS (
    SELECT s.SCHEDULE_ID, p.FL_NUM IS NOT NULL AS found, p.DEP_DELAY AS delay,
        coalesce(p.UNIQUE_CARRIER = s.UNIQUE_CARRIER AND p.FL_NUM = s.FL_NUM, false) AS same_number
    FROM plans s LEFT JOIN past p ON p.ORIGIN_AIRPORT_ID = s.ORIGIN_AIRPORT_ID AND p.DEST_AIRPORT_ID = s.DEST_AIRPORT_ID
        AND p.FL_DATE BETWEEN s.FL_DATE - 365 AND s.FL_DATE - 1 AND p.LOADED_AT <= s.PUBLISHED_AT)
SELECT SCHEDULE_ID, count(*) FILTER (same_number) AS number_flights, count(*) FILTER (same_number AND delay > 15) AS number_delayed,
    count(*) FILTER (same_number AND delay IS NULL) AS number_cancelled, number_delayed * 100.0::DOUBLE / nullif(number_flights, 0) AS number_delayed_pct,
    count(*) FILTER (found) AS route_flights, count(*) FILTER (delay > 15) AS route_delayed,
    count(*) FILTER (found AND delay IS NULL) AS route_cancelled, route_delayed * 100.0::DOUBLE / nullif(route_flights, 0) AS route_delayed_pct
FROM pairs GROUP BY SCHEDULE_ID
"""


def scheduled_flight_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each planned flight's number and route left late or were cancelled in the year before, as known at publication.

    It puts a prediction into perspective: a flight number with a bad record needs no model to be doubted.
    """
    past = first_deliveries(load(spark, base_dir, "flight_records"))
    plans = latest_schedule(load(spark, base_dir, "scheduled_flights"))
    return track_records(past, plans, {"number": [*ROUTE, "UNIQUE_CARRIER", "FL_NUM"], "route": ROUTE})


KNOCK_ON_DELAY_BY_AIRPORT_SQL = """
WITH legs AS (SELECT DISTINCT * FROM flight_records),
pairs AS (
    SELECT a.DEST_AIRPORT_ID AS AIRPORT_ID, a.ARR_DELAY > 15 AS late, b.DEP_DELAY > 15 AS late_next
    FROM legs a JOIN legs b ON a.FL_DATE = b.FL_DATE AND a.UNIQUE_CARRIER = b.UNIQUE_CARRIER AND a.FL_NUM = b.FL_NUM
        AND a.DEST_AIRPORT_ID = b.ORIGIN_AIRPORT_ID AND b.CRS_DEP_TIME > a.CRS_DEP_TIME
    WHERE a.ARR_DELAY IS NOT NULL AND b.DEP_DELAY IS NOT NULL)
SELECT AIRPORT_ID, count(*) AS connections, count_if(late) AS late_arrivals,
    count_if(late AND late_next) AS late_after_late, count_if(NOT late AND late_next) AS late_after_on_time,
    count_if(late AND late_next) * 100.0::DOUBLE / nullif(count_if(late), 0) AS late_after_late_pct,
    count_if(NOT late AND late_next) * 100.0::DOUBLE / nullif(count_if(NOT late), 0) AS late_after_on_time_pct
FROM pairs GROUP BY AIRPORT_ID
"""


def knock_on_delay_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a flight number goes on with another leg, how much more often that one leaves late after a late arrival.

    A leg is joined to the later ones of its number and day that leave from where it
    ends. These keys identify a flight, so a leg finds one successor at most.
    """
    legs = dedupe_flights(load(spark, base_dir, "flight_records"))
    day = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM"]
    first = legs.where("ARR_DELAY is not null").select(
        *day, F.col("DEST_AIRPORT_ID").alias("ORIGIN_AIRPORT_ID"), F.col("CRS_DEP_TIME").alias("earlier"), is_delayed("ARR_DELAY").alias("late")
    )
    following = legs.where("DEP_DELAY is not null").select(*FLIGHT_KEY, "CRS_DEP_TIME", is_delayed().alias("late_next"))
    pairs = first.join(following, FLIGHT_KEY).where("CRS_DEP_TIME > earlier")
    counts = pairs.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("AIRPORT_ID")).agg(
        F.count("*").alias("connections"), F.count_if("late").alias("late_arrivals"),
        F.count_if(F.col("late") & F.col("late_next")).alias("late_after_late"),
        F.count_if(~F.col("late") & F.col("late_next")).alias("late_after_on_time"),
    )
    return counts.select(
        "*", percentage(F.col("late_after_late"), F.col("late_arrivals")).alias("late_after_late_pct"),
        percentage(F.col("late_after_on_time"), F.col("connections") - F.col("late_arrivals")).alias("late_after_on_time_pct"),
    )


PARTS = ["UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID", "dep_hour", "DAY_OF_WEEK"]

WORST_DELAY_COMBINATIONS_SQL = f"""
WITH flights AS (SELECT *, CRS_DEP_TIME // 100 AS dep_hour FROM (SELECT DISTINCT * FROM flight_records)),
groups AS (
    SELECT {', '.join(PARTS)}, grouping({', '.join(PARTS)}) AS free, count(*) AS flights, count_if(DEP_DELAY > 15) AS delayed_flights,
        count_if(DEP_DELAY > 15) * 100.0::DOUBLE / count(*) AS delayed_pct
    FROM flights GROUP BY CUBE ({', '.join(PARTS)}))
SELECT * FROM (
    SELECT {', '.join(f'g.{c}' for c in PARTS)}, g.flights, g.delayed_flights, g.delayed_pct, max(b.delayed_pct) AS broader_pct
    FROM groups g JOIN groups b ON bit_count(b.free) = bit_count(g.free) + 1 AND (b.free & g.free) = g.free
        AND {' AND '.join(f'(b.{c} = g.{c} OR (b.free & {8 >> i}) > 0)' for i, c in enumerate(PARTS))}
    WHERE g.flights >= 30 AND g.flights >= 0.001 * (SELECT count(*) FROM flights) GROUP BY ALL)
WHERE delayed_pct > broader_pct + 5
"""


def delay_combinations(flights: DataFrame, parts: list[str], least: int = 30, share: float = 0.001, above: float = 5.0) -> DataFrame:
    """Combinations of values of `parts` that are late clearly more often than what remains when one value is left out.

    `flights` has one row per flight. It is first counted per full combination; all
    broader ones are summed from these counts, whose number depends on carriers and
    airports and not on flights. A combination is compared if it has `least` flights and this
    `share` of all, and kept if its `delayed_pct` is more than `above` points over the
    highest of its broader ones. Columns are null where no value is fixed; flights must have all values.
    """
    cells = flights.groupBy(*parts).agg(F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed_flights"))
    sums = cells.cube(*parts).agg(F.grouping_id().alias("free"), F.sum("flights").alias("flights"), F.sum("delayed_flights").alias("delayed_flights"))
    path = f"{new_run_dir(flights.sparkSession, 'combinations')}/counts"
    sums.withColumn("delayed_pct", percentage(F.col("delayed_flights"), F.col("flights"))).write.parquet(path)
    groups = flights.sparkSession.read.parquet(path)
    everything = (1 << len(parts)) - 1
    total = groups.where(F.col("free") == everything).agg(F.sum("flights")).first()[0] or 0
    frequent = groups.where((F.col("flights") >= max(least, share * total)) & (F.col("free") != everything))

    # One row per fixed value, with the combination that remains without it.
    bit = {c: everything + 1 >> i + 1 for i, c in enumerate(parts)}
    without = lambda left: F.struct(
        (F.col("free") + bit[left]).alias("free"), *[(F.lit(None).cast(flights.schema[c].dataType) if c == left else F.col(c)).alias(c) for c in parts]
    )
    fixed = F.filter(F.array(*[F.when(F.col("free").bitwiseAND(bit[c]) == 0, without(c)) for c in parts]), lambda x: x.isNotNull())
    rows = frequent.withColumn("broader", F.explode(fixed))
    others = groups.select(*[F.col(c).alias(f"_{c}") for c in ["free", *parts]], F.col("delayed_pct").alias("pct"))
    same = reduce(lambda a, b: a & b, [F.col("broader")[c].eqNullSafe(F.col(f"_{c}")) for c in ["free", *parts]])
    found = rows.join(others, same).groupBy(*parts, "flights", "delayed_flights", "delayed_pct").agg(F.max("pct").alias("broader_pct"))
    return found.where(F.col("delayed_pct") > F.col("broader_pct") + above)


def worst_delay_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of carrier, airport, departure hour and weekday that are late clearly more often than their parts explain."""
    flights = dedupe_flights(load(spark, base_dir, "flight_records")).withColumn("dep_hour", F.floor(F.col("CRS_DEP_TIME") / 100).cast("int"))
    return delay_combinations(flights, PARTS)


def carrier_effects(pairs: DataFrame) -> DataFrame:
    """(UNIQUE_CARRIER, base, effect) from counts (flights, delayed) per carrier and airport.

    A flight's expected delay is base + carrier effect + airport effect, such that
    expected and actual delays agree for each carrier and each airport. The airports'
    equations give their effects in terms of the carriers', which leaves one equation
    per carrier: the only thing that reaches the driver is a table of pairs of carriers, of which there are some dozens.
    Carriers that no chain of shared airports connects are solved apart.
    """
    airports = pairs.groupBy("ORIGIN_AIRPORT_ID").agg(F.sum("flights").alias("all"), F.sum("delayed").alias("late"))
    rows = pairs.join(airports, "ORIGIN_AIRPORT_ID")
    other = pairs.select("ORIGIN_AIRPORT_ID", F.col("UNIQUE_CARRIER").alias("other"), F.col("flights").alias("others"))
    shared = rows.join(other, "ORIGIN_AIRPORT_ID").groupBy("UNIQUE_CARRIER", "other").agg(F.sum(F.col("flights") * F.col("others") / F.col("all")).alias("shared")).collect()
    own = rows.groupBy("UNIQUE_CARRIER").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        F.sum(F.col("delayed") - F.col("flights") * F.col("late") / F.col("all")).alias("excess"),  # over what its airports have on average
    ).orderBy("UNIQUE_CARRIER").collect()
    place = {r["UNIQUE_CARRIER"]: i for i, r in enumerate(own)}
    flights, delayed, excess = (np.array([float(r[c]) for r in own]) for c in ("flights", "delayed", "excess"))
    meet = np.zeros((len(own), len(own)))
    for r in shared:
        meet[place[r["UNIQUE_CARRIER"]], place[r["other"]]] = r["shared"]
    effects = []
    left = set(range(len(own)))
    while left:
        group, border = set(), {min(left)}
        while border:
            group |= border
            border = {int(j) for i in border for j in np.flatnonzero(meet[i])} - group
        left -= group
        some = sorted(group)
        found = np.linalg.lstsq(np.diag(flights[some]) - meet[np.ix_(some, some)], excess[some], rcond=None)[0]
        found -= found @ flights[some] / flights[some].sum()
        base = float(delayed[some].sum() / flights[some].sum())
        effects += [(own[i]["UNIQUE_CARRIER"], base, float(x)) for i, x in zip(some, found, strict=True)]
    return pairs.sparkSession.createDataFrame(effects, "UNIQUE_CARRIER string, base double, effect double")


def carrier_and_airport_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each carrier would be at average airports, and each airport with average carriers."""
    flights = dedupe_flights(load(spark, base_dir, "flight_records"))
    counts = flights.groupBy("UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID").agg(F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed"))
    path = f"{new_run_dir(spark, 'carriers-and-airports')}/counts"
    counts.write.parquet(path)
    rows = spark.read.parquet(path)
    rows = rows.join(carrier_effects(rows), "UNIQUE_CARRIER")
    sums = [F.sum("flights").alias("flights"), percentage(F.sum("delayed"), F.sum("flights")).alias("delayed_pct")]
    carriers = rows.groupBy(F.lit("carrier").alias("kind"), F.col("UNIQUE_CARRIER").alias("id")).agg(*sums, (F.first(F.col("base") + F.col("effect")) * 100).alias("adjusted_pct"))
    less = F.sum(F.col("delayed") - F.col("flights") * F.col("effect"))
    airports = rows.groupBy(F.lit("airport").alias("kind"), F.col("ORIGIN_AIRPORT_ID").cast("string").alias("id")).agg(*sums, percentage(less, F.sum("flights")).alias("adjusted_pct"))
    return carriers.unionByName(airports)
