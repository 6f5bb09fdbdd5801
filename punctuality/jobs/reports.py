"""Exploration queries over the flight table: delay rates, counts and cause totals.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame. The `*_SQL` constants state the same results in plain
SQL over the raw tables, as views named after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import day_number, delayed_filter, is_delayed, percentage, utc_day_number
from punctuality.operators.cleaning import CLEANED_VIEW, clean_delays, publish
from punctuality.operators.reports import (
    EXPLORATION_REPORTS,
    cause_totals,
    count_by,
    delay_rate,
    keys_known,
    most_delayed,
    report_groups,
)
from punctuality.schema import CAUSES, FLIGHT_COLUMNS, FLIGHT_KEY
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir

#: Days within which rows are delivered, to compare.
DELIVERY_ALLOWANCES = (30, 60, 90, 180, 365)


def cleaned_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flight table with negative departure and arrival delays set to 0."""
    return clean_delays(load(spark, base_dir, "flight_records"))


# ---------------------------------------------------------------- SQL oracles

_CLEAN_CTE = (
    "WITH f AS (SELECT * REPLACE ("
    "CASE WHEN DEP_DELAY < 0 THEN 0.0 ELSE DEP_DELAY END AS DEP_DELAY, "
    "CASE WHEN ARR_DELAY < 0 THEN 0.0 ELSE ARR_DELAY END AS ARR_DELAY) FROM flight_records)"
)


def group_rates_sql(keys: list[str], group: str | None = None) -> str:
    """What a rate report should hold: one pass that counts late and all departures per group.

    A group with an unknown key shows no total and no percentage, and a group without a late departure no row.
    """
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT {', '.join(keys)}, late AS delayed_flights, CASE WHEN {known} THEN flights ELSE 0 END AS total_flights, "
        f"CASE WHEN {known} THEN 100.0::DOUBLE * late / flights END AS delayed_pct "
        f"FROM (SELECT {group or ', '.join(keys)}, count_if(DEP_DELAY > 15) AS late, count(*) AS flights "
        f"FROM flight_records GROUP BY ALL) WHERE late > 0"
    )


def _top_sql(keys: list[str]) -> str:
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    return f"SELECT * FROM ({group_rates_sql(keys)}) r ORDER BY delayed_flights DESC, {order} LIMIT 20"


_CAUSE_SUMS_SQL = ", ".join(f"CAST(sum({src}) AS DOUBLE) AS {name}" for name, src in CAUSES)

DELAY_CAUSE_TOTALS_SQL = f"{_CLEAN_CTE} SELECT {_CAUSE_SUMS_SQL} FROM f"
DELAY_CAUSE_TOTALS_BY_CARRIER_SQL = (
    f"SELECT UNIQUE_CARRIER, count(*) AS flights, {_CAUSE_SUMS_SQL} FROM flight_records GROUP BY UNIQUE_CARRIER"
)
DELAY_CAUSE_TOTALS_BY_MONTH_SQL = (
    f"SELECT YEAR, MONTH, count(*) AS flights, {_CAUSE_SUMS_SQL} FROM flight_records GROUP BY YEAR, MONTH"
)
DELAY_RATE_BY_ORIGIN_CITY_SQL = group_rates_sql(["ORIGIN_CITY_NAME"])
DELAY_RATE_BY_CARRIER_SQL = group_rates_sql(["UNIQUE_CARRIER"])
DELAY_RATE_BY_ROUTE_SQL = group_rates_sql(["ORIGIN_CITY_NAME", "DEST_CITY_NAME"])
DELAY_RATE_BY_WEEKDAY_SQL = group_rates_sql(["DAY_OF_WEEK"])
DELAY_RATE_BY_MONTH_SQL = group_rates_sql(["MONTH"])
DELAY_RATE_BY_ORIGIN_AIRPORT_SQL = group_rates_sql(["ORIGIN_AIRPORT_ID"])
DELAY_RATE_BY_CARRIER_MONTH_SQL = group_rates_sql(["UNIQUE_CARRIER", "MONTH"])
DELAY_RATE_BY_YEAR_MONTH_SQL = group_rates_sql(["YEAR", "MONTH"])
DELAY_RATE_BY_DEP_HOUR_SQL = group_rates_sql(["dep_hour"], "CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS dep_hour")
TOP_DELAYED_ORIGIN_CITIES_SQL = _top_sql(["ORIGIN_CITY_NAME"])
TOP_DELAYED_CARRIERS_SQL = _top_sql(["UNIQUE_CARRIER"])
TOP_DELAYED_ROUTES_SQL = _top_sql(["ORIGIN_CITY_NAME", "DEST_CITY_NAME"])
DELAY_RATE_BY_ORIGIN_MARKET_SQL = (
    f"SELECT r.ORIGIN_CITY_MARKET_ID, a.CITY_NAME, r.delayed_flights, r.total_flights, r.delayed_pct "
    f"FROM ({group_rates_sql(['ORIGIN_CITY_MARKET_ID'])}) r "
    f"LEFT JOIN (SELECT CITY_MARKET_ID, min(CITY_NAME) AS CITY_NAME FROM airports GROUP BY CITY_MARKET_ID) a "
    f"ON r.ORIGIN_CITY_MARKET_ID = a.CITY_MARKET_ID"
)
DELAY_RATE_BY_CARRIER_WITH_ZERO_SQL = (
    f"{_CLEAN_CTE} SELECT UNIQUE_CARRIER, count(*) FILTER (WHERE DEP_DELAY > 15) AS delayed_flights, "
    f"count(*) AS total_flights, "
    f"CAST(count(*) FILTER (WHERE DEP_DELAY > 15) AS DOUBLE) * 100 / count(*) AS delayed_pct "
    f"FROM f GROUP BY UNIQUE_CARRIER"
)
ARRIVAL_DELAY_RATE_BY_CARRIER_SQL = (
    "SELECT UNIQUE_CARRIER, count_if(ARR_DELAY > 15) AS late_arrivals, count(*) AS total_flights, "
    "100.0::DOUBLE * late_arrivals / total_flights AS late_pct FROM flight_records GROUP BY ALL HAVING late_arrivals > 0"
)
DELAY_COUNTS_INNER_ORIGIN_SQL = (
    "SELECT ORIGIN_CITY_NAME, count_if(DEP_DELAY > 15) AS delayed_flights, count(*) AS total_flights "
    "FROM flight_records WHERE ORIGIN_CITY_NAME IS NOT NULL GROUP BY ALL HAVING delayed_flights > 0"
)
FLIGHT_COUNTS_BY_ORIGIN_CITY_SQL = (
    "SELECT ORIGIN_CITY_NAME, count(*) AS total_flights FROM flight_records GROUP BY ORIGIN_CITY_NAME"
)
DELAYED_COUNTS_BY_ORIGIN_CITY_SQL = (
    f"{_CLEAN_CTE} SELECT ORIGIN_CITY_NAME, count(*) AS delayed_flights FROM f "
    f"WHERE DEP_DELAY > 15 GROUP BY ORIGIN_CITY_NAME"
)
DELAYED_FLIGHT_LIST_SQL = (
    f"{_CLEAN_CTE} SELECT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, ORIGIN_CITY_NAME, "
    f"DEST_CITY_NAME, DEP_DELAY FROM f WHERE DEP_DELAY > 15"
)
DELAY_FLAG_MISMATCH_SQL = (
    "SELECT count(*) FILTER (WHERE DEP_DEL15 = 1.0) AS flagged_rows, "
    "count(*) FILTER (WHERE DEP_DELAY > 15) AS report_delayed_rows, "
    "count(*) FILTER (WHERE DEP_DEL15 = 1.0 AND NOT coalesce(DEP_DELAY > 15, false)) AS flag_only, "
    "count(*) FILTER (WHERE DEP_DELAY > 15 AND NOT coalesce(DEP_DEL15 = 1.0, false)) AS delay_only "
    "FROM flight_records"
)
LATE_LOADED_RECORDS_SQL = (
    "WITH l AS (SELECT YEAR, MONTH, CAST(CAST(LOADED_AT AT TIME ZONE 'UTC' AS DATE) - FL_DATE AS INTEGER) AS late "
    "FROM flight_records) "
    "SELECT YEAR, MONTH, count(*) AS rows, CAST(max(late) AS INTEGER) AS max_lateness_days, "
    "count(*) FILTER (WHERE late > 60) AS late_rows FROM l GROUP BY YEAR, MONTH"
)
_RATE = "CASE WHEN known AND count(*) FILTER (late{0}) > 0 THEN count(*) FILTER (late{0}) * 100.0::DOUBLE / count(*) FILTER (true{0}) END"
LATE_DELIVERY_IMPACT_SQL = (
    "WITH f AS (SELECT *, CAST(LOADED_AT AT TIME ZONE 'UTC' AS DATE) - FL_DATE AS days FROM flight_records), r AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS report, CAST({keys[0]} AS VARCHAR) AS key1, CAST({keys[1] if keys[1:] else 'NULL'} AS VARCHAR) AS key2, "
        f"{' AND '.join(f'{k} IS NOT NULL' for k in keys)} AS known, coalesce(DEP_DELAY > 15, false) AS late, days FROM f"
        for name, keys, _ in EXPLORATION_REPORTS
    )
    + "), m AS (" + " UNION ALL ".join(f"SELECT '{name}' AS key1, {column} AS minutes, DEP_DELAY > 15 AS late, days FROM f" for name, column in CAUSES)
    + f"), n AS (SELECT unnest({list(DELIVERY_ALLOWANCES)}) AS allowance_days) "
    "SELECT allowance_days, report, key1, key2, count(*) FILTER (days > allowance_days) AS late_rows, count(*) FILTER (late AND days > allowance_days), "
    f"{_RATE.format('')}, {_RATE.format(' AND days <= allowance_days')} FROM r, n GROUP BY allowance_days, report, key1, key2, known "
    "HAVING late_rows > 0 AND count(*) FILTER (late) > 0 "
    "UNION ALL SELECT allowance_days, 'cause', key1, NULL, count(*) FILTER (days > allowance_days) AS late_rows, "
    "count(*) FILTER (late AND days > allowance_days), sum(minutes), sum(minutes) FILTER (days <= allowance_days) "
    "FROM m, n GROUP BY allowance_days, key1 HAVING late_rows > 0"
)
CLEAN_FLIGHT_DELAYS_SQL = f"{_CLEAN_CTE} SELECT * FROM f"
DELAY_RATE_BY_MARKET_ROUTE_SQL = (
    f"{_CLEAN_CTE}, a AS (SELECT AIRPORT_ID, CITY_MARKET_ID FROM airports), "
    "n AS (SELECT CITY_MARKET_ID, min(CITY_NAME) AS CITY_NAME FROM airports GROUP BY CITY_MARKET_ID), "
    "g AS (SELECT f.ORIGIN_CITY_MARKET_ID, a.CITY_MARKET_ID AS DEST_CITY_MARKET_ID, f.DEP_DELAY AS dly "
    "FROM f LEFT JOIN a ON f.DEST_AIRPORT_ID = a.AIRPORT_ID), "
    "t1 AS (SELECT ORIGIN_CITY_MARKET_ID, DEST_CITY_MARKET_ID, count(*) AS d FROM g WHERE dly > 15 GROUP BY 1, 2), "
    "t2 AS (SELECT ORIGIN_CITY_MARKET_ID, DEST_CITY_MARKET_ID, count(*) AS t FROM g GROUP BY 1, 2) "
    "SELECT t1.ORIGIN_CITY_MARKET_ID, o.CITY_NAME AS ORIGIN_MARKET_NAME, t1.DEST_CITY_MARKET_ID, "
    "d.CITY_NAME AS DEST_MARKET_NAME, t1.d AS delayed_flights, coalesce(t2.t, 0) AS total_flights, "
    "CAST(t1.d AS DOUBLE) * 100 / t2.t AS delayed_pct "
    "FROM t1 LEFT JOIN t2 ON t1.ORIGIN_CITY_MARKET_ID = t2.ORIGIN_CITY_MARKET_ID "
    "AND t1.DEST_CITY_MARKET_ID = t2.DEST_CITY_MARKET_ID "
    "LEFT JOIN n o ON t1.ORIGIN_CITY_MARKET_ID = o.CITY_MARKET_ID "
    "LEFT JOIN n d ON t1.DEST_CITY_MARKET_ID = d.CITY_MARKET_ID"
)
CANCELLATION_RATE_BY_CARRIER_SQL = (
    "SELECT UNIQUE_CARRIER, YEAR, MONTH, count(*) AS flights, count(*) FILTER (WHERE DEP_DELAY IS NULL) AS cancelled, "
    "CAST(count(*) FILTER (WHERE DEP_DELAY IS NULL) AS DOUBLE) * 100 / count(*) AS cancelled_pct "
    "FROM flight_records GROUP BY UNIQUE_CARRIER, YEAR, MONTH"
)
CLEANED_FLIGHT_PREVIEW_SQL = (
    f"{_CLEAN_CTE} SELECT * FROM f ORDER BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, LOADED_AT LIMIT 20"
)


# ------------------------------------------------------------------- queries


def delay_cause_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total minutes of delay per cause over all flights (one row)."""
    return cause_totals(cleaned_flights(spark, base_dir))


def delay_cause_totals_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes of delay per cause and the flight count, per carrier."""
    return cause_totals(load(spark, base_dir, "flight_records"), ["UNIQUE_CARRIER"], with_flights=True)


def delay_cause_totals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes of delay per cause and the flight count, per year and month."""
    return cause_totals(load(spark, base_dir, "flight_records"), ["YEAR", "MONTH"], with_flights=True)


def delay_rate_by_origin_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per origin city, most delayed flights first."""
    return delay_rate(cleaned_flights(spark, base_dir), ["ORIGIN_CITY_NAME"], order="delayed")


def delay_rate_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per carrier, most delayed flights first."""
    return delay_rate(cleaned_flights(spark, base_dir), ["UNIQUE_CARRIER"], order="delayed")


def delay_rate_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per directed pair of origin and destination city."""
    return delay_rate(cleaned_flights(spark, base_dir), ["ORIGIN_CITY_NAME", "DEST_CITY_NAME"], order="delayed")


def delay_rate_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per day of the week, in day order."""
    return delay_rate(cleaned_flights(spark, base_dir), ["DAY_OF_WEEK"], order="key")


def delay_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per calendar month, years pooled, in month order."""
    return delay_rate(cleaned_flights(spark, base_dir), ["MONTH"], order="key")


def delay_rate_by_origin_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per origin airport id."""
    return delay_rate(cleaned_flights(spark, base_dir), ["ORIGIN_AIRPORT_ID"], order="delayed")


def delay_rate_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per carrier and calendar month, years pooled."""
    return delay_rate(cleaned_flights(spark, base_dir), ["UNIQUE_CARRIER", "MONTH"], order="key")


def delay_rate_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per year and month, years kept apart."""
    return delay_rate(cleaned_flights(spark, base_dir), ["YEAR", "MONTH"], order="key")


def delay_rate_by_dep_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per scheduled departure hour (hhmm divided by 100)."""
    flights = cleaned_flights(spark, base_dir).withColumn(
        "dep_hour", F.floor(F.col("CRS_DEP_TIME") / 100).cast("int")
    )
    return delay_rate(flights, ["dep_hour"], order="key")


def delay_rate_by_carrier_with_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per carrier, listing carriers without a late departure at 0%."""
    return delay_rate(
        cleaned_flights(spark, base_dir), ["UNIQUE_CARRIER"], include_zero=True, null_keys_unmatched=False, order="delayed"
    )


def delay_rate_by_origin_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per origin city market, named from the airport list.

    Misspelt city names in flight rows do not split a market. The market name
    is joined after the aggregation: the report has one row per market and the
    airport list is a fixed-size dimension, so the join is tiny at any scale.
    """
    report = delay_rate(cleaned_flights(spark, base_dir), ["ORIGIN_CITY_MARKET_ID"])
    markets = (
        load(spark, base_dir, "airports")
        .groupBy(F.col("CITY_MARKET_ID").alias("ORIGIN_CITY_MARKET_ID"))
        .agg(F.min("CITY_NAME").alias("CITY_NAME"))
    )
    out = report.join(markets, "ORIGIN_CITY_MARKET_ID", "left")
    return out.select(
        "ORIGIN_CITY_MARKET_ID", "CITY_NAME", "delayed_flights", "total_flights", "delayed_pct"
    ).orderBy(F.col("delayed_flights").desc(), F.col("ORIGIN_CITY_MARKET_ID").asc_nulls_first())


def arrival_delay_rate_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of arrivals more than 15 minutes late per carrier, from the cleaned arrival delay."""
    return delay_rate(
        cleaned_flights(spark, base_dir),
        ["UNIQUE_CARRIER"],
        delay_col="ARR_DELAY",
        null_keys_unmatched=False,
        names=("late_arrivals", "total_flights", "late_pct"),
        order="delayed",
    )


def delay_counts_inner_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delayed and total counts per origin city, only cities present on both sides.

    The inner join of the two count tables drops the NULL city (it never
    matches) and cities without a delayed row; one aggregate gives the same.
    """
    report = delay_rate(cleaned_flights(spark, base_dir), ["ORIGIN_CITY_NAME"], null_keys_unmatched=False)
    return report.where(F.col("ORIGIN_CITY_NAME").isNotNull()).select(
        "ORIGIN_CITY_NAME", "delayed_flights", "total_flights"
    )


def flight_counts_by_origin_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per origin city (the totals side of the origin report), busiest first."""
    counts = count_by(load(spark, base_dir, "flight_records"), ["ORIGIN_CITY_NAME"])
    return counts.orderBy(F.col("total_flights").desc(), F.col("ORIGIN_CITY_NAME").asc_nulls_first())


def delayed_counts_by_origin_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delayed departures per origin city (the delayed side of the origin report)."""
    late = load(spark, base_dir, "flight_records").where(delayed_filter())
    counts = count_by(late, ["ORIGIN_CITY_NAME"], "delayed_flights")
    return counts.orderBy(F.col("delayed_flights").desc(), F.col("ORIGIN_CITY_NAME").asc_nulls_first())


def top_delayed_origin_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty origin cities with the most delayed departures."""
    keys = ["ORIGIN_CITY_NAME"]
    return most_delayed(delay_rate(cleaned_flights(spark, base_dir), keys), keys)


def top_delayed_carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty carriers with the most delayed departures."""
    keys = ["UNIQUE_CARRIER"]
    return most_delayed(delay_rate(cleaned_flights(spark, base_dir), keys), keys)


def top_delayed_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty directed city pairs with the most delayed departures."""
    keys = ["ORIGIN_CITY_NAME", "DEST_CITY_NAME"]
    return most_delayed(delay_rate(cleaned_flights(spark, base_dir), keys), keys)


def delayed_flight_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every departure more than 15 minutes late, with its key, cities and delay.

    The filter is applied to the raw delay (same answer as on the cleaned one),
    so it is pushed into the Parquet scan.
    """
    late = load(spark, base_dir, "flight_records").where(delayed_filter())
    return clean_delays(late).select(*FLIGHT_KEY, "ORIGIN_CITY_NAME", "DEST_CITY_NAME", "DEP_DELAY")


def delay_flag_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where the feed's 15-minute flag and the 'above 15' rule disagree, in one scan."""
    flights = load(spark, base_dir, "flight_records")
    flagged = F.coalesce(F.col("DEP_DEL15") == 1.0, F.lit(False))
    above = is_delayed()
    return flights.agg(
        F.count_if(flagged).alias("flagged_rows"),
        F.count_if(above).alias("report_delayed_rows"),
        F.count_if(flagged & ~above).alias("flag_only"),
        F.count_if(above & ~flagged).alias("delay_only"),
    )


def late_loaded_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight month: rows, the largest delivery lateness in days, rows later than 60 days."""
    flights = load(spark, base_dir, "flight_records")
    lateness = (utc_day_number("LOADED_AT") - day_number("FL_DATE")).alias("lateness")
    return (
        flights.select("YEAR", "MONTH", lateness)
        .groupBy("YEAR", "MONTH")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lateness").cast("int").alias("max_lateness_days"),
            F.count_if(F.col("lateness") > 60).alias("late_rows"),
        )
        .orderBy("YEAR", "MONTH")
    )


def clean_flight_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the flight table and publish it under the view name the SQL reports read."""
    publish(cleaned_flights(spark, base_dir), CLEANED_VIEW)
    return spark.table(CLEANED_VIEW).select(*FLIGHT_COLUMNS)


def cleaned_flight_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty cleaned rows by flight key and delivery time."""
    flights = cleaned_flights(spark, base_dir)
    return flights.orderBy(*FLIGHT_KEY, "LOADED_AT").limit(20)


def cancellation_rate_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights, cancellations (no departure delay recorded) and their share per carrier and month."""
    flights = load(spark, base_dir, "flight_records")
    agg = flights.groupBy("UNIQUE_CARRIER", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("DEP_DELAY").isNull()).alias("cancelled")
    )
    return agg.withColumn("cancelled_pct", percentage(F.col("cancelled"), F.col("flights"))).orderBy(
        "UNIQUE_CARRIER", "YEAR", "MONTH"
    )


def delay_rate_by_market_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rate per directed pair of city markets, named from the airport list.

    Routes keyed by market do not split when a city name is misspelt. The
    destination market comes from the destination airport through the airport
    list (a small dimension, joined before the aggregation); market names are attached to the small report after it.
    A destination airport missing from the list gives a NULL market, reported
    like any NULL key (total 0, no percentage).
    """
    airports = load(spark, base_dir, "airports")
    dest_market = airports.select(F.col("AIRPORT_ID").alias("DEST_AIRPORT_ID"), F.col("CITY_MARKET_ID").alias("DEST_CITY_MARKET_ID"))
    flights = cleaned_flights(spark, base_dir).join(dest_market, "DEST_AIRPORT_ID", "left")
    keys = ["ORIGIN_CITY_MARKET_ID", "DEST_CITY_MARKET_ID"]
    report = delay_rate(flights, keys)
    names = airports.groupBy("CITY_MARKET_ID").agg(F.min("CITY_NAME").alias("CITY_NAME"))
    origin = names.select(F.col("CITY_MARKET_ID").alias("ORIGIN_CITY_MARKET_ID"), F.col("CITY_NAME").alias("ORIGIN_MARKET_NAME"))
    dest = names.select(F.col("CITY_MARKET_ID").alias("DEST_CITY_MARKET_ID"), F.col("CITY_NAME").alias("DEST_MARKET_NAME"))
    named = report.join(origin, "ORIGIN_CITY_MARKET_ID", "left").join(dest, "DEST_CITY_MARKET_ID", "left")
    return named.select(
        "ORIGIN_CITY_MARKET_ID", "ORIGIN_MARKET_NAME", "DEST_CITY_MARKET_ID", "DEST_MARKET_NAME",
        "delayed_flights", "total_flights", "delayed_pct",
    ).orderBy(F.col("delayed_flights").desc(), *[F.col(k).asc_nulls_first() for k in keys])


CARRIER_DELAY_CAUSE_SHARE_SQL = """
WITH causes AS (
    SELECT UNIQUE_CARRIER, YEAR, MONTH, coalesce(sum(WEATHER_DELAY), 0) AS w, coalesce(sum(NAS_DELAY), 0) AS n,
        coalesce(sum(SECURITY_DELAY), 0) AS s, coalesce(sum(LATE_AIRCRAFT_DELAY), 0) AS l, coalesce(sum(CARRIER_DELAY), 0) AS c
    FROM flight_records GROUP BY ALL)
SELECT UNIQUE_CARRIER, YEAR, MONTH, w + n + s + l + c AS delay_minutes,
    w * 100 / nullif(w + n + s + l + c, 0) AS weather_pct, n * 100 / nullif(w + n + s + l + c, 0) AS nas_pct,
    s * 100 / nullif(w + n + s + l + c, 0) AS security_pct, l * 100 / nullif(w + n + s + l + c, 0) AS late_aircraft_pct,
    c * 100 / nullif(w + n + s + l + c, 0) AS carrier_pct
FROM causes
"""


def carrier_delay_cause_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cause's share of a carrier's delay minutes per month, to compare carriers of different size."""
    causes = ["weather", "nas", "security", "late_aircraft", "carrier"]
    sums = load(spark, base_dir, "flight_records").groupBy("UNIQUE_CARRIER", "YEAR", "MONTH").agg(
        *[F.coalesce(F.sum(f"{c.upper()}_DELAY"), F.lit(0.0)).alias(c) for c in causes]
    )
    total = sum((F.col(c) for c in causes[1:]), F.col(causes[0]))
    shares = [F.try_divide(F.col(c) * 100, "delay_minutes").alias(f"{c}_pct") for c in causes]
    return sums.withColumn("delay_minutes", total).select("UNIQUE_CARRIER", "YEAR", "MONTH", "delay_minutes", *shares)


STORM_AIRPORT_DAYS_SQL = """
WITH flights AS (
    SELECT ORIGIN_AIRPORT_ID, FL_DATE, UNIQUE_CARRIER, FL_NUM, max(DEP_DELAY) AS delay FROM flight_records GROUP BY ALL),
days AS (
    SELECT ORIGIN_AIRPORT_ID, FL_DATE, count(*) AS flights, count(*) FILTER (WHERE delay IS NULL) AS cancelled_flights,
        count(*) FILTER (WHERE delay > 15) AS delayed_flights
    FROM flights GROUP BY ALL),
usual AS (
    SELECT ORIGIN_AIRPORT_ID, CAST(sum(cancelled_flights + delayed_flights) AS DOUBLE) / sum(flights) AS u
    FROM days GROUP BY ALL)
SELECT ORIGIN_AIRPORT_ID, FL_DATE, flights, cancelled_flights, delayed_flights,
    (cancelled_flights + delayed_flights) * 100.0 / flights AS disrupted_pct, u * 100 AS usual_pct
FROM days JOIN usual USING (ORIGIN_AIRPORT_ID)
WHERE cancelled_flights + delayed_flights >= 3
    AND cancelled_flights + delayed_flights - flights * u > 3 * sqrt(flights * u * (1 - u))
"""


def storm_airport_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which far more of an airport's flights were cancelled or late than usual, as in a storm.

    A day is listed from three disrupted flights on, when their number exceeds
    the expected one by over three standard deviations of a binomial count.
    """
    flights = load(spark, base_dir, "flight_records").groupBy(*FLIGHT_KEY).agg(F.max("DEP_DELAY").alias("delay"))
    days = flights.groupBy("ORIGIN_AIRPORT_ID", "FL_DATE").agg(
        F.count("*").alias("flights"), F.count_if(F.col("delay").isNull()).alias("cancelled_flights"),
        F.count_if(F.col("delay") > 15).alias("delayed_flights"),
    ).withColumn("disrupted", F.col("cancelled_flights") + F.col("delayed_flights"))
    usual = days.groupBy("ORIGIN_AIRPORT_ID").agg((F.sum("disrupted") / F.sum("flights")).alias("u"))
    n, u, d = F.col("flights"), F.col("u"), F.col("disrupted")
    storms = days.join(usual, "ORIGIN_AIRPORT_ID").where((d >= 3) & (d - n * u > 3 * F.sqrt(n * u * (1 - u))))
    return storms.select(
        "ORIGIN_AIRPORT_ID", "FL_DATE", "flights", "cancelled_flights", "delayed_flights",
        (d * 100 / n).alias("disrupted_pct"), (u * 100).alias("usual_pct"),
    )


def delivery_impact(flights: DataFrame, allowances: tuple[int, ...] = DELIVERY_ALLOWANCES) -> DataFrame:
    """How far each delay report moves when rows delivered later than an allowance of days are left out.

    One row per allowance and report key with late rows: how many there are, how many
    of them departed late, and the key's value over all rows and over those in time.
    The value is the delayed percentage, or in the report 'cause' the cause's minutes;
    it is null where the report has none, also because the key drops out of it.
    """
    # Rows are counted once by the number of allowances they exceed; the counts then serve every allowance.
    days = utc_day_number("LOADED_AT") - day_number("FL_DATE")
    exceeded = F.size(F.filter(F.array(*map(F.lit, sorted(allowances))), lambda n: days > n)).alias("exceeded")
    groups = report_groups([*EXPLORATION_REPORTS, ("cause", [], "")])
    causes = [column for _, column in CAUSES]
    rows = flights.select(exceeded, is_delayed().alias("late"), *causes, F.explode(groups).alias("group"))
    counts = rows.groupBy("group", "exceeded").agg(F.count("*").alias("rows"), F.count_if("late").alias("delayed"), *[F.sum(c).alias(c) for c in causes])

    levels = F.array(*[F.struct(F.lit(n).alias("allowance_days"), F.lit(i).alias("level")) for i, n in enumerate(sorted(allowances))])
    counts = counts.withColumn("of", F.explode(levels)).withColumn("in_time", F.col("exceeded") <= F.col("of.level"))
    both = lambda c: F.struct(F.sum(c).alias("full"), F.sum(F.when(F.col("in_time"), F.col(c))).alias("kept")).alias(c)
    sums = counts.groupBy("of.allowance_days", "group").agg(*map(both, ["rows", "delayed", *causes]))
    late = lambda c: F.col(f"{c}.full") - F.coalesce(f"{c}.kept", F.lit(0))
    out = sums.where(late("rows") > 0).select("*", "group.*", late("rows").alias("late_rows"), late("delayed").alias("late_delayed_rows"))
    columns = ["allowance_days", "report", "key1", "key2", "late_rows", "late_delayed_rows"]
    rate = lambda side: F.when(keys_known() & (F.col(f"delayed.{side}") > 0), percentage(F.col(f"delayed.{side}"), F.col(f"rows.{side}"))).alias(f"{side}_value")
    rates = out.where("report <> 'cause' and delayed.full > 0").select(*columns, rate("full"), rate("kept"))
    minutes = F.array(*[F.struct(F.lit(name).alias("key1"), F.col(f"{c}.full").alias("full_value"), F.col(f"{c}.kept").alias("kept_value")) for name, c in CAUSES])
    return rates.unionByName(out.where("report = 'cause'").drop("key1").select("*", F.inline(minutes)).select(rates.columns))


def late_delivery_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write how each report moves when late rows are left out, and a summary per report, to choose how long a stream waits."""
    out = new_run_dir(spark, "late-deliveries")
    delivery_impact(load(spark, base_dir, "flight_records")).write.parquet(f"{out}/keys")
    impact = spark.read.parquet(f"{out}/keys")
    moved = F.abs(F.col("kept_value") - F.col("full_value"))
    impact.groupBy("report", "allowance_days").agg(
        F.count("*").alias("keys"), F.count_if(F.coalesce(moved > 0, F.lit(False))).alias("keys_moved"),
        F.count_if(F.col("kept_value").isNull() & F.col("full_value").isNotNull()).alias("keys_lost"),
        F.avg(moved).alias("average_move"), F.max(moved).alias("largest_move"),
    ).write.parquet(f"{out}/summary")
    return impact
