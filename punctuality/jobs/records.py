"""Jobs that maintain the flight and schedule tables, and sketch-based summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.jobs.reports import cleaned_flights
from punctuality.operators.flight_table import month_bytes, merge_revisions, read_flight_table, write_flight_table
from punctuality.operators.records import RULES, dedupe_flights, latest_schedule, rule_checks
from punctuality.operators.sketches import delay_percentiles, distinct_routes, sampled_delay_rate
from punctuality.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from punctuality.sources.tables import load, table_path
from punctuality.storage import new_run_dir, stored_bytes

_FLIGHT_COLS_SQL = ", ".join(FLIGHT_COLUMNS)
_KEY_SQL = ", ".join(FLIGHT_KEY)

DEDUPE_FLIGHT_RECORDS_SQL = (
    f"SELECT {_FLIGHT_COLS_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} "
    f"ORDER BY LOADED_AT DESC) AS rn FROM (SELECT DISTINCT * FROM flight_records)) WHERE rn = 1"
)
APPLY_FLIGHT_REVISIONS_SQL = (
    f"WITH base AS (SELECT DISTINCT * FROM flight_records), "
    f"w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} "
    f"ORDER BY REVISED_AT DESC, REVISION_ID DESC) AS rn FROM flight_revisions) WHERE rn = 1) "
    f"SELECT {_FLIGHT_COLS_SQL} FROM base WHERE NOT EXISTS (SELECT 1 FROM w WHERE "
    + " AND ".join(f"w.{k} = base.{k}" for k in FLIGHT_KEY)
    + ") UNION ALL SELECT "
    + ", ".join("REVISED_AT AS LOADED_AT" if c == "LOADED_AT" else c for c in FLIGHT_COLUMNS)
    + " FROM w WHERE CHANGE_TYPE = 'U'"
)
LATEST_SCHEDULE_VERSION_SQL = (
    f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} "
    f"ORDER BY PUBLISHED_AT DESC, SCHEDULE_ID DESC) AS rn FROM scheduled_flights) WHERE rn = 1"
)
FLIGHT_RECORD_VALIDATION_SQL = """
WITH c AS (
  SELECT
    coalesce(YEAR = year(FL_DATE) AND MONTH = month(FL_DATE) AND DAY_OF_MONTH = day(FL_DATE)
             AND DAY_OF_WEEK = isodow(FL_DATE), false) AS ok_calendar,
    coalesce((DEP_DELAY IS NULL AND DEP_DEL15 IS NULL)
             OR (DEP_DELAY IS NOT NULL AND DEP_DEL15 = CASE WHEN DEP_DELAY >= 15 THEN 1.0 ELSE 0.0 END), false) AS ok_flag,
    coalesce((CARRIER_DELAY IS NULL AND WEATHER_DELAY IS NULL AND NAS_DELAY IS NULL AND SECURITY_DELAY IS NULL
              AND LATE_AIRCRAFT_DELAY IS NULL)
             OR abs(CARRIER_DELAY + WEATHER_DELAY + NAS_DELAY + SECURITY_DELAY + LATE_AIRCRAFT_DELAY - ARR_DELAY) < 1e-6,
             false) AS ok_causes,
    (ORIGIN_AIRPORT_ID IN (SELECT AIRPORT_ID FROM airports))
      AND (DEST_AIRPORT_ID IN (SELECT AIRPORT_ID FROM airports)) AS ok_airports
  FROM flight_records)
SELECT 'calendar' AS rule, count(*) FILTER (WHERE NOT ok_calendar) AS failing_rows FROM c
UNION ALL SELECT 'flag', count(*) FILTER (WHERE NOT ok_flag) FROM c
UNION ALL SELECT 'causes', count(*) FILTER (WHERE NOT ok_causes) FROM c
UNION ALL SELECT 'airports', count(*) FILTER (WHERE NOT coalesce(ok_airports, false)) FROM c
"""


def dedupe_flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flight table with one row per flight, and return it as stored."""
    path = f"{new_run_dir(spark, 'dedupe')}/flights"
    source = load(spark, base_dir, "flight_records")
    sizes = month_bytes(source, stored_bytes(spark, table_path(base_dir, "flight_records")))
    write_flight_table(dedupe_flights(source), path, sizes)
    return read_flight_table(spark, path)


def apply_flight_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the deduplicated flight table, merge the corrections into it in place, return it."""
    path = f"{new_run_dir(spark, 'revisions')}/flights"
    source = load(spark, base_dir, "flight_records")
    sizes = month_bytes(source, stored_bytes(spark, table_path(base_dir, "flight_records")))
    write_flight_table(dedupe_flights(source), path, sizes)
    merge_revisions(spark, path, load(spark, base_dir, "flight_revisions"))
    return read_flight_table(spark, path)


def validate_flights(spark: SparkSession, flights: DataFrame, airports: DataFrame, out_dir: str) -> DataFrame:
    """Check every row against the feed's rules and write it to `valid` or `quarantine`.

    Both tables are written by one job (one scan of the input); quarantined
    rows carry `failed_rules`, the names of the rules they break. Returns the
    failing-row count per rule, zeros included, read from the written table.
    """
    checked = rule_checks(flights, airports)
    status = F.when(F.size("failed_rules") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    (
        checked.select(*flights.columns, "failed_rules", status.alias("status"))
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(f"{out_dir}/checked")
    )
    written = spark.read.schema("failed_rules array<string>, status string").parquet(f"{out_dir}/checked")
    wide = written.agg(*[F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in RULES])
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return wide.selectExpr(f"stack({len(RULES)}, {stack}) as (rule, failing_rows)").select(
        "rule", F.col("failing_rows").cast("bigint")
    )


def flight_record_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing rows per feed rule; valid rows and the quarantine are written as tables."""
    return validate_flights(
        spark,
        load(spark, base_dir, "flight_records"),
        load(spark, base_dir, "airports"),
        new_run_dir(spark, "validation"),
    )


def latest_schedule_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each published future flight."""
    return latest_schedule(load(spark, base_dir, "scheduled_flights"))


def approx_delay_percentiles_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per carrier."""
    return delay_percentiles(cleaned_flights(spark, base_dir), ["UNIQUE_CARRIER"])


def approx_distinct_routes_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct airport pairs per carrier, with exact flight counts."""
    return distinct_routes(load(spark, base_dir, "flight_records"), ["UNIQUE_CARRIER"])


def sampled_delay_rate_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-carrier delay rate estimated from a uniform 10% row sample."""
    return sampled_delay_rate(cleaned_flights(spark, base_dir), ["UNIQUE_CARRIER"])
