"""Stored reports that follow the flight table, against full recounts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from punctuality.jobs import report_upkeep as U
from punctuality.operators.flight_table import changed_flights, merge_revisions, read_flight_table, write_flight_table
from punctuality.operators.keyed_table import versions
from punctuality.operators.records import dedupe_flights
from punctuality.schema import FLIGHT_KEY
from punctuality.storage import new_run_dir


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_equal_a_full_recount(spark, request, folder):
    base = request.getfixturevalue(folder)
    ok, message = same_rows(rows_of_spark(U.delay_reports_from_changes(spark, base)), rows_of_duck(duck(base), U.DELAY_REPORTS_FROM_CHANGES_SQL))
    assert ok, message


@pytest.fixture
def tables(spark, tiny_dir):
    """Stored flights with their reports, and corrections of a single month."""
    run = new_run_dir(spark, "upkeep-test")
    flights = dedupe_flights(spark.read.parquet(f"{tiny_dir}/flight_records.parquet"))
    write_flight_table(flights, f"{run}/flights")
    revisions = spark.read.parquet(f"{tiny_dir}/flight_revisions.parquet")
    month = revisions.groupBy("YEAR", "MONTH").count().orderBy(F.desc("count"), "YEAR", "MONTH").first()
    return f"{run}/flights", f"{run}/reports", revisions.where((F.col("YEAR") == month.YEAR) & (F.col("MONTH") == month.MONTH))


def recount(spark, flights):
    return sorted(map(tuple, U.report_counts(read_flight_table(spark, flights)).collect()), key=str)


def stored(spark, reports):
    return sorted(map(tuple, spark.read.parquet(versions(spark, reports)[0]).drop("table_version").collect()), key=str)


def test_only_changed_months_are_read_and_reruns_change_nothing(spark, tables):
    flights, reports, revisions = tables
    before = U.refresh_reports(spark, flights, reports)
    assert U.refresh_reports(spark, flights, reports) == before
    old = versions(spark, flights)[0]
    merge_revisions(spark, flights, revisions)
    changes = changed_flights(spark, flights, old, [*FLIGHT_KEY, "DEP_DELAY"])
    assert 0 < changes.count() <= 2 * revisions.count()
    month = revisions.select(F.date_format("FL_DATE", "yyyyMM")).first()[0]
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", changes._jdf.queryExecution().executedPlan().toString())
    assert filters and all(re.findall(r"(?<![#\d])\d{6}\b", x) == [month] for x in filters)
    assert U.refresh_reports(spark, flights, reports) > before
    assert stored(spark, reports) == recount(spark, flights)

    after = stored(spark, reports)
    merge_revisions(spark, flights, revisions)
    U.refresh_reports(spark, flights, reports)
    assert stored(spark, reports) == after


def test_failed_update_leaves_the_reports_and_is_made_up_for(spark, tables, monkeypatch):
    flights, reports, revisions = tables
    U.refresh_reports(spark, flights, reports)
    before = stored(spark, reports)
    merge_revisions(spark, flights, revisions)

    def half_written(rows, path):
        rows.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version-00000002")
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(U, "write_version", half_written)
        with pytest.raises(OSError):
            U.refresh_reports(spark, flights, reports)
    assert stored(spark, reports) == before
    U.refresh_reports(spark, flights, reports)
    assert stored(spark, reports) == recount(spark, flights) != before


def test_reports_of_a_table_that_loses_all_flights(spark, tables, tiny_dir):
    flights, reports, _ = tables
    first = U.refresh_reports(spark, flights, reports)
    rows = read_flight_table(spark, flights)
    template = spark.read.parquet(f"{tiny_dir}/flight_revisions.parquet").limit(0)
    gone = rows.select("*", F.lit("D").alias("CHANGE_TYPE"), F.lit(1).cast("long").alias("REVISION_ID"), F.current_timestamp().alias("REVISED_AT"))
    merge_revisions(spark, flights, gone.select(template.columns))
    last = U.refresh_reports(spark, flights, reports)
    assert stored(spark, reports) == [("all", None, None, 0, 0)]
    moved = U.what_moved(spark, reports, first, last)
    assert moved.where("delayed_flights is not null").isEmpty() and moved.count() == U.read_reports(spark, reports, first).count() > 0
