"""Stored delay-rate reports that follow the stored flight table without a recount.

The reports are kept as counts per report key, together with the version of
the flight table they stand for. To bring them up to date, the flights that
changed since that version are taken off with their old values and added with their new
ones. A new version of the reports is written each time; until it is complete, and
if writing it fails, readers find the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import is_delayed, percentage
from punctuality.jobs.exploration import EXPLORATION_REPORT_SUITE_SQL
from punctuality.jobs.records import APPLY_FLIGHT_REVISIONS_SQL
from punctuality.operators.flight_table import changed_flights, merge_revisions, month_bytes, read_flight_table, write_flight_table
from punctuality.operators.keyed_table import read_current, versions, write_version
from punctuality.operators.records import dedupe_flights
from punctuality.operators.reports import EXPLORATION_REPORTS, keys_known, report_groups
from punctuality.schema import FLIGHT_KEY
from punctuality.sources.tables import load, table_path
from punctuality.storage import new_run_dir, stored_bytes

KEYS = ["report", "key1", "key2"]
#: The reports, and the whole table's counts, which say what version the reports stand for even if no flight is left.
KEPT = [*EXPLORATION_REPORTS, ("all", [], "key")]
REPORT_COLUMNS = list(dict.fromkeys(column for _, keys, _ in EXPLORATION_REPORTS for column in keys))


def report_counts(flights: DataFrame, change: str = "1") -> DataFrame:
    """(report, key1, key2, delayed, flights) of rows that count `change` times each."""
    rows = flights.select(F.inline(report_groups(KEPT)), is_delayed().alias("late"), F.expr(change).cast("long").alias("change"))
    return rows.groupBy(*KEYS).agg(F.sum(F.when(F.col("late"), F.col("change")).otherwise(0)).alias("delayed"), F.sum("change").alias("flights"))


def refresh_reports(spark: SparkSession, flights_path: str, reports_path: str) -> str:
    """Brings the stored reports to the flight table's newest version; returns the reports' version that has it.

    The first time all flights are counted, later only changed ones. With nothing new, nothing is written.
    """
    newest, done = versions(spark, flights_path)[0], versions(spark, reports_path)
    if done:
        kept = spark.read.parquet(done[0])
        since = kept.where("report = 'all'").first()["table_version"]
        if f"{flights_path}/{since}" == newest:
            return done[0]
        changes = changed_flights(spark, flights_path, f"{flights_path}/{since}", [*FLIGHT_KEY, *[c for c in REPORT_COLUMNS if c not in FLIGHT_KEY], "DEP_DELAY"])
        counts = kept.drop("table_version").unionByName(report_counts(changes, "change"))
        counts = counts.groupBy(*KEYS).agg(F.sum("delayed").alias("delayed"), F.sum("flights").alias("flights"))
    else:
        empty = spark.createDataFrame([("all", None, None, 0, 0)], "report string, key1 string, key2 string, delayed long, flights long")
        counts = report_counts(read_flight_table(spark, flights_path)).unionByName(empty)
        counts = counts.groupBy(*KEYS).agg(F.sum("delayed").alias("delayed"), F.sum("flights").alias("flights"))
    counts = counts.where("flights > 0 or report = 'all'").withColumn("table_version", F.lit(newest.rpartition("/")[2]))
    write_version(counts, reports_path)
    return versions(spark, reports_path)[0]


def read_reports(spark: SparkSession, path: str, until: str | None = None) -> DataFrame:
    """The stored reports as of a version of them, with the rules of the rate reports: keys without a delayed flight are left out."""
    total = F.when(keys_known(), F.col("flights")).otherwise(0)
    rows = read_current(spark, path, until=until).where("report <> 'all' and delayed > 0")
    return rows.select(*KEYS, F.col("delayed").alias("delayed_flights"), total.alias("total_flights"), percentage(F.col("delayed"), total).alias("delayed_pct"))


def what_moved(spark: SparkSession, path: str, before: str, after: str) -> DataFrame:
    """Every report key of two versions of the reports, with its numbers in both; null where it is missing."""
    numbers = ["delayed_flights", "total_flights", "delayed_pct"]
    old = read_reports(spark, path, before).select(*KEYS, *[F.col(c).alias(f"old_{c}") for c in numbers])
    both = read_reports(spark, path, after).unionByName(old, allowMissingColumns=True)
    return both.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in [*numbers, *[f"old_{c}" for c in numbers]]])


DELAY_REPORTS_FROM_CHANGES_SQL = f"""
SELECT coalesce(new.report, old.report) AS report, coalesce(new.key1, old.key1) AS key1, coalesce(new.key2, old.key2) AS key2,
    new.delayed_flights, new.total_flights, new.delayed_pct, old.delayed_flights, old.total_flights, old.delayed_pct
FROM (WITH flight_records AS ({APPLY_FLIGHT_REVISIONS_SQL}) {EXPLORATION_REPORT_SUITE_SQL}) new
FULL JOIN (WITH flight_records AS (SELECT DISTINCT * FROM flight_records) {EXPLORATION_REPORT_SUITE_SQL}) old
    ON new.report = old.report AND new.key1 IS NOT DISTINCT FROM old.key1 AND new.key2 IS NOT DISTINCT FROM old.key2
"""


def delay_reports_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the flights and their reports, correct the flights, bring the reports up to date from what changed, and show both."""
    run = new_run_dir(spark, "report-upkeep")
    source = load(spark, base_dir, "flight_records")
    write_flight_table(dedupe_flights(source), f"{run}/flights", month_bytes(source, stored_bytes(spark, table_path(base_dir, "flight_records"))))
    before = refresh_reports(spark, f"{run}/flights", f"{run}/reports")
    merge_revisions(spark, f"{run}/flights", load(spark, base_dir, "flight_revisions"))
    after = refresh_reports(spark, f"{run}/flights", f"{run}/reports")
    return what_moved(spark, f"{run}/reports", before, after)
