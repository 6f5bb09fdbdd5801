"""The regular load: new delivery files and corrections go into the stored flight table.

Run it as a batch job:

    python -m punctuality.jobs.refresh --table DIR --lines PATH --revisions PATH --out DIR

where `--table` is a stored flight table (see `operators.flight_table`), `--lines` and
`--revisions` are Parquet tables of delivery lines and corrections, and `--out` takes
the quarantine and the reconciliation.

Only months with a delivered or corrected flight are read and written again, as a new
version. If the load fails, readers keep the one before; running it again is safe.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import any_null, is_delayed
from punctuality.jobs.ingest import FLIGHT_CSV_INGEST_SQL, ingest_lines, read_ingested
from punctuality.operators.flight_table import (
    FLIGHT_MONTH,
    STORED_SCHEMA,
    merge_revisions,
    month_bytes,
    months_written,
    write_flight_table,
)
from punctuality.operators.keyed_table import read_current, versions
from punctuality.operators.records import dedupe_flights, latest_per_key
from punctuality.schema import FEED_COLUMNS, FLIGHT_KEY, REVISION_SCHEMA
from punctuality.sources.tables import load, read_table, table_path
from punctuality.storage import new_run_dir, stored_bytes

_KEY = ", ".join(FLIGHT_KEY)
_COUNTS = ["history_flights", "delivered_flights", "corrected_in", "removed_flights", "current_flights", "delayed_flights"]

#: The reconciliation per month, from the tables of history, delivery lines and corrections.
FLIGHT_TABLE_REFRESH_SQL = f"""
WITH history AS (SELECT DISTINCT {_KEY}, DEP_DELAY FROM flight_records),
delivered AS (
    SELECT {_KEY}, arg_max(struct_pack(d := DEP_DELAY), (FILE_NAME, LINE_NO)).d AS DEP_DELAY FROM ({FLIGHT_CSV_INGEST_SQL})
    WHERE FL_DATE IS NOT NULL AND UNIQUE_CARRIER IS NOT NULL AND FL_NUM IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL GROUP BY {_KEY}),
corrected AS (
    SELECT {_KEY}, arg_max(struct_pack(d := DEP_DELAY, t := CHANGE_TYPE), (REVISED_AT, REVISION_ID)) AS last FROM flight_revisions GROUP BY {_KEY}),
flights AS (
    SELECT {_KEY}, h.FL_DATE IS NOT NULL AS old, d.FL_DATE IS NOT NULL AS new, coalesce(c.last.t = 'U', old OR new) AS here,
        CASE WHEN c.last IS NOT NULL THEN c.last.d WHEN new THEN d.DEP_DELAY ELSE h.DEP_DELAY END AS delay
    FROM history h FULL JOIN delivered d USING ({_KEY}) FULL JOIN corrected c USING ({_KEY}))
SELECT CAST(date_trunc('month', FL_DATE) AS DATE) AS month, count(*) FILTER (WHERE old) AS history_flights, count(*) FILTER (WHERE new AND NOT old) AS delivered_flights,
    count(*) FILTER (WHERE here AND NOT old AND NOT new) AS corrected_in, count(*) FILTER (WHERE NOT here) AS removed_flights,
    count(*) FILTER (WHERE here) AS current_flights, count(*) FILTER (WHERE here AND delay > 15) AS delayed_flights
FROM flights WHERE old OR new OR here GROUP BY month
"""


def refresh_flight_table(spark: SparkSession, path: str, lines: DataFrame, revisions: DataFrame, out_dir: str) -> DataFrame:
    """Load delivery `lines` and `revisions` into the flight table stored at `path`; returns the flights per month.

    A delivered flight replaces the stored one with its key; of several lines with
    one key the last line of the last file counts, and corrections go before
    deliveries. Delivered flights have no LOADED_AT, as lines don't tell it. Lines that don't parse go to
    `quarantine`, those without a full key to `incomplete`, both under `out_dir`.

    The result, also stored as `reconciliation`, tells for each month how many flights
    were there, came by delivery or by correction, went, are there now, and are delayed.
    """
    before = versions(spark, path)[0]
    ingest_lines(lines, out_dir)
    parsed = read_ingested(spark, out_dir)
    parsed.where(any_null(FLIGHT_KEY)).write.parquet(f"{out_dir}/incomplete")
    delivered = latest_per_key(parsed.where(~any_null(FLIGHT_KEY)), FLIGHT_KEY, ["FILE_NAME", "LINE_NO"])
    # A delivery acts as a correction older than all others, so one merge takes both.
    delivered = delivered.select(F.lit("U").alias("CHANGE_TYPE"), *FEED_COLUMNS)
    changes = revisions.select(*REVISION_SCHEMA.names).unionByName(delivered, allowMissingColumns=True)
    merge_revisions(spark, path, changes)
    reconciled(spark, path, before, parsed).write.parquet(f"{out_dir}/reconciliation")
    return spark.read.parquet(f"{out_dir}/reconciliation")


def reconciled(spark: SparkSession, path: str, before: str, delivered: DataFrame) -> DataFrame:
    """Flights per month of the table at `path`, compared with its version `before` and the `delivered` rows.

    Keys are compared in months written since then only; all others are just counted.
    """
    month = F.trunc("FL_DATE", "month").alias("month")
    written = months_written(spark, path, before)
    now, then = (read_current(spark, path, STORED_SCHEMA, [FLIGHT_MONTH], until) for until in (None, before))
    late, one, none = F.coalesce(is_delayed(), F.lit(False)), F.lit(True), F.lit(False)
    mark = lambda rows, old, new, here, late=none: rows.select(*FLIGHT_KEY, old.alias("old"), new.alias("new"), here.alias("here"), late.alias("late"))
    sides = [
        mark(then.where(written), one, none, none),
        mark(delivered.where(~any_null(FLIGHT_KEY)), none, one, none),
        mark(now.where(written), none, none, one, late),
    ]
    flights = reduce(DataFrame.unionByName, sides).groupBy(*FLIGHT_KEY).agg(*[F.max(x).alias(x) for x in ("old", "new", "here", "late")])
    old, new, here = F.col("old"), F.col("new"), F.col("here")
    cases = [old, new & ~old, here & ~old & ~new, ~here, here, F.col("late")]
    compared = flights.groupBy(month).agg(*[F.count_if(case).alias(name) for name, case in zip(_COUNTS, cases, strict=True)])
    flights = F.count("*")
    same = now.where(~written).groupBy(month).agg(
        flights.alias("history_flights"), *[F.lit(0).cast("long").alias(x) for x in _COUNTS[1:4]], flights.alias("current_flights"), F.count_if(late).alias("delayed_flights")
    )
    return compared.unionByName(same)


def flight_table_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the flight history, load the delivered files and the corrections into it, and reconcile the counts per month."""
    out = new_run_dir(spark, "refresh")
    history = load(spark, base_dir, "flight_records")
    sizes = month_bytes(history, stored_bytes(spark, table_path(base_dir, "flight_records")))
    write_flight_table(dedupe_flights(history), f"{out}/flights-stored", sizes)
    lines, revisions = load(spark, base_dir, "flight_files"), load(spark, base_dir, "flight_revisions")
    return refresh_flight_table(spark, f"{out}/flights-stored", lines, revisions, f"{out}/load")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--table", required=True, help="stored flight table")
    parser.add_argument("--lines", required=True, help="Parquet table of delivery lines")
    parser.add_argument("--revisions", required=True, help="Parquet table of corrections")
    parser.add_argument("--out", required=True, help="output folder (flights/, quarantine/, incomplete/, reconciliation/)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("flight-table-refresh").getOrCreate()
    lines, revisions = read_table(spark, args.lines, "flight_files"), read_table(spark, args.revisions, "flight_revisions")
    refresh_flight_table(spark, args.table, lines, revisions, args.out)


if __name__ == "__main__":
    main()
