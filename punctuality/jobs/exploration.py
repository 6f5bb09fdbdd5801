"""The exploration job: clean the flights, then store the cause totals and five delay-rate reports.

Run it as a batch job with an input and an output location:

    python -m punctuality.jobs.exploration --flights PATH --out DIR

where PATH is a Parquet table, or with `--csv` a folder of CSV delivery files.

The cause totals and the five reports (origin city, carrier, route, weekday,
month) are computed together from ONE scan and one shuffle with grouping sets
(the empty set gives the cause totals). That small aggregate is stored once;
the cause totals, the long-form reports and one table per report are then
written from it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.jobs.ingest import FLIGHT_CSV_INGEST_SQL, ingest_folder
from punctuality.jobs.reports import group_rates_sql
from punctuality.operators.cleaning import CLEANED_VIEW, clean_delays, publish
from punctuality.operators.reports import (
    EXPLORATION_REPORTS,
    causes_from_suite,
    order_report,
    reports_from_suite,
    suite_aggregate,
)
from punctuality.schema import CAUSES
from punctuality.sources.tables import read_table, table_path
from punctuality.storage import new_run_dir


def _long_sql(name: str, keys: list[str]) -> str:
    key2 = f"CAST({keys[1]} AS VARCHAR)" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{name}' AS report, CAST({keys[0]} AS VARCHAR) AS key1, {key2} AS key2, "
        f"delayed_flights, total_flights, delayed_pct FROM ({group_rates_sql(keys)})"
    )


EXPLORATION_REPORT_SUITE_SQL = " UNION ALL ".join(_long_sql(n, k) for n, k, _ in EXPLORATION_REPORTS)
#: The reports and cause totals of the flights in the delivery files.
FOLDER_REPORTS_SQL = (
    f"WITH flight_records AS ({FLIGHT_CSV_INGEST_SQL}) "
    f"SELECT *, CAST(NULL AS DOUBLE) AS minutes FROM ({EXPLORATION_REPORT_SUITE_SQL}) "
    + " ".join(f"UNION ALL SELECT 'cause', '{name}', NULL, NULL, NULL, NULL, sum({column}) FROM flight_records" for name, column in CAUSES)
)


def run_exploration(spark: SparkSession, flights_path: str, out_dir: str, csv: bool = False, named_by: str = "path") -> DataFrame:
    """Clean, publish, and write `cause_totals`, `rate_reports` (long form) and one table per report.

    Also keeps `aggregate`, the single grouping-sets result everything else is
    cut from (one row per report group plus the cause totals row). With `csv`,
    `flights_path` is a folder of CSV delivery files with headers, whose flights and
    quarantined lines are stored under `deliveries`.
    """
    if csv:
        flights = ingest_folder(spark, flights_path, f"{out_dir}/deliveries", named_by)
    else:
        flights = read_table(spark, flights_path, "flight_records")
    cleaned = publish(clean_delays(flights), CLEANED_VIEW)
    suite_aggregate(spark.table(CLEANED_VIEW), with_causes=True).write.mode("overwrite").parquet(f"{out_dir}/aggregate")
    suite = spark.read.parquet(f"{out_dir}/aggregate")
    causes_from_suite(suite).write.mode("overwrite").parquet(f"{out_dir}/cause_totals")
    reports_from_suite(suite).write.mode("overwrite").parquet(f"{out_dir}/rate_reports")
    long = spark.read.parquet(f"{out_dir}/rate_reports")
    types = dict(cleaned.dtypes)
    for name, keys, order in EXPLORATION_REPORTS:
        part = long.where(F.col("report") == name)
        cols = [F.col("key1").cast(types[keys[0]]).alias(keys[0])]
        if len(keys) > 1:
            cols.append(F.col("key2").cast(types[keys[1]]).alias(keys[1]))
        table = part.select(*cols, "delayed_flights", "total_flights", "delayed_pct")
        order_report(table, keys, order).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report_{name}")
    return long


def folder_reports(spark: SparkSession, folder: str, out_dir: str, named_by: str = "path") -> DataFrame:
    """Run the exploration job over a folder of delivery files; return all six reports in long form.

    The cause totals are the report `cause`, one row per cause with its `minutes`.
    """
    rates = run_exploration(spark, folder, out_dir, csv=True, named_by=named_by)
    totals = spark.read.parquet(f"{out_dir}/cause_totals").unpivot([], [name for name, _ in CAUSES], "key1", "minutes")
    return rates.unionByName(totals.select(F.lit("cause").alias("report"), "key1", "minutes"), allowMissingColumns=True)


def exploration_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the exploration job over the flight table; return the five reports in long form."""
    return run_exploration(spark, table_path(base_dir, "flight_records"), new_run_dir(spark, "exploration"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--flights", required=True, help="flight table (Parquet), or CSV folder with --csv")
    parser.add_argument("--csv", action="store_true", help="read a folder of CSV delivery files")
    parser.add_argument("--out", required=True, help="output folder for the report tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("flight-exploration").getOrCreate()
    run_exploration(spark, args.flights, args.out, args.csv)


if __name__ == "__main__":
    main()
