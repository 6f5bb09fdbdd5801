"""Stored tables after writes that fail, corrections of calendar columns, and jobs on awkward input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctuality.jobs import modelling
from punctuality.jobs.records import validate_flights
from punctuality.operators import flight_table
from punctuality.operators.flight_table import merge_revisions, read_flight_table, write_flight_table
from punctuality.operators.keyed_table import read_keyed, upsert
from punctuality.operators.records import dedupe_flights
from punctuality.schema import FEED_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA, REVISION_SCHEMA, TABLE_SCHEMAS
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_failed_upsert_leaves_the_table_and_can_be_repeated(spark, partition_by):
    path = f"{new_run_dir(spark, 'failed-upsert')}/table"
    schema = "id int, total int, part int"
    upsert(spark, path, spark.createDataFrame([(i, i, i % 2) for i in range(6)], schema), ["id"], partition_by)
    changes = spark.createDataFrame([(0, 100, 0), (6, 6, 0)], schema)
    # One row of the change cannot be computed, so the write stops midway.
    broken = changes.withColumn("total", F.when(F.col("id") == 6, F.raise_error("broken on purpose").cast("int")).otherwise(F.col("total")))
    with pytest.raises(Exception, match="broken on purpose"):
        upsert(spark, path, broken, ["id"], partition_by)
    read = lambda: {(r.id, r.total) for r in read_keyed(spark, path, ["id", "total"], partition_by).collect()}
    assert read() == {(i, i) for i in range(6)}
    upsert(spark, path, changes, ["id"], partition_by)
    upsert(spark, path, changes, ["id"], partition_by)
    assert read() == {(0, 100), (6, 6), *((i, i) for i in range(1, 6))}


def test_upsert_writes_few_files_per_partition(spark):
    path = f"{new_run_dir(spark, 'few-files')}/table"
    rows = spark.range(0, 400, 1, 8).select("id", (F.col("id") % 5).cast("int").alias("part"))
    for changes in (rows, rows.where("id < 100")):
        upsert(spark, path, changes, ["id"], ["part"])
        table = read_keyed(spark, path, ["id", "part"], ["part"])
        assert table.count() == 400 and len(table.inputFiles()) == 5


def flight(day: dt.date, number: int, **changed) -> dict:
    row = dict.fromkeys(FLIGHT_COLUMNS)
    row.update(YEAR=day.year, MONTH=day.month, FL_DATE=day, UNIQUE_CARRIER="A", FL_NUM=number, ORIGIN_AIRPORT_ID=1)
    return row | changed


def test_correction_of_the_month_column_leaves_one_row(spark):
    day = dt.date(2024, 4, 5)
    table = f"{new_run_dir(spark, 'month-change')}/flights"
    flights = [tuple(flight(day, n)[c] for c in FLIGHT_COLUMNS) for n in (1, 2)]
    write_flight_table(spark.createDataFrame(flights, FLIGHT_SCHEMA), table)
    change = flight(day, 1, MONTH=3)
    revision = (1, "U", dt.datetime(2024, 7, 1), *[change[c] for c in FEED_COLUMNS])
    merge_revisions(spark, table, spark.createDataFrame([revision], REVISION_SCHEMA))
    assert sorted((r.FL_NUM, r.MONTH) for r in read_flight_table(spark, table).collect()) == [(1, 3), (2, 4)]


def test_jobs_accept_tables_without_rows(spark):
    flights, airports = (spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("flight_records", "airports"))
    counts = validate_flights(spark, flights, airports, new_run_dir(spark, "empty-validation"))
    assert {r.failing_rows for r in counts.collect()} == {0} and counts.count() == 4
    folder = new_run_dir(spark, "empty-tables")
    flights.write.parquet(f"{folder}/flight_records.parquet")
    assert modelling.naive_bayes_job(spark, folder).count() <= 1


def test_merge_keeps_no_copy_of_the_flights(spark, small_dir, monkeypatch):
    flights, revisions = (load(spark, small_dir, x) for x in ("flight_records", "flight_revisions"))
    path = write_flight_table(dedupe_flights(flights.where("YEAR = 2021 and MONTH = 3")), f"{new_run_dir(spark, 'merge')}/flights")
    kept, persist = [], type(flights).persist
    monkeypatch.setattr(type(flights), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    merge_revisions(spark, path, revisions.where("YEAR = 2021 and MONTH = 3"))
    assert kept and not any("LOADED_AT" in columns for columns in kept)  # corrections don't have it


def test_file_sizes_after_a_merge_come_without_reading_the_flights(spark, monkeypatch):
    rows = [tuple(flight(dt.date(2024, month, 1 + n % 28), n)[c] for c in FLIGHT_COLUMNS) for month, n in [*((3, n) for n in range(200)), (4, 0)]]
    path = write_flight_table(spark.createDataFrame(rows, FLIGHT_SCHEMA), f"{new_run_dir(spark, 'merge-sizes')}/flights")
    changes = [(n, "U", dt.datetime(2024, 7, 1), *[flight(dt.date(2024, month, 1), 1000 + n)[c] for c in FEED_COLUMNS]) for month, n in [(3, 0), (4, 1), *((5, n) for n in range(2, 202))]]
    sizes, lay_out = [], flight_table.bucket_by_size
    monkeypatch.setattr(flight_table, "bucket_by_size", lambda df, groups, sized, *rest, **more: sizes.append(sized) or lay_out(df, groups, sized, *rest, **more))
    merge_revisions(spark, path, spark.createDataFrame(changes, REVISION_SCHEMA))
    assert len(sizes) == 1 and not sizes[0].inputFiles()
    march, april, may = (r.bytes for r in sizes[0].orderBy("FLIGHT_MONTH").collect())
    assert april < march and 0.9 * march < may < 1.1 * march  # a month that comes with the changes is sized by its rows


def test_merge_deletes_in_a_month_without_other_changes(spark):
    rows = [tuple(flight(dt.date(2024, month, 1), n)[c] for c in FLIGHT_COLUMNS) for month, n in [(3, 1), (3, 2), (4, 1), (5, 1)]]
    path = write_flight_table(spark.createDataFrame(rows, FLIGHT_SCHEMA), f"{new_run_dir(spark, 'merge-deletes')}/flights")
    gone = [(i, "D", dt.datetime(2024, 7, 1), *[flight(dt.date(2024, month, 1), 1)[c] for c in FEED_COLUMNS]) for i, month in enumerate((3, 4))]
    assert merge_revisions(spark, path, spark.createDataFrame(gone, REVISION_SCHEMA)) == 2
    assert sorted((r.MONTH, r.FL_NUM) for r in read_flight_table(spark, path).collect()) == [(3, 2), (5, 1)]


def test_merge_matches_no_flight_with_an_incomplete_key(spark):
    rows = [tuple(flight(dt.date(2024, 3, 1), n)[c] for c in FLIGHT_COLUMNS) for n in (None, None, 1, 1, 2, 2)]
    path = write_flight_table(spark.createDataFrame(rows, FLIGHT_SCHEMA), f"{new_run_dir(spark, 'merge-nulls')}/flights")
    changes = [(i, kind, dt.datetime(2024, 7, 1), *[flight(dt.date(2024, 3, 1), n)[c] for c in FEED_COLUMNS]) for i, (kind, n) in enumerate([("U", None), (None, 1)])]
    merge_revisions(spark, path, spark.createDataFrame(changes, REVISION_SCHEMA))
    assert sorted(r.FL_NUM or 0 for r in read_flight_table(spark, path).collect()) == [0, 0, 0, 2, 2]


def test_merge_shuffles_the_flights_once(spark, monkeypatch):
    rows = [tuple(flight(dt.date(2024, 3, 1), n)[c] for c in FLIGHT_COLUMNS) for n in range(9)]
    path = write_flight_table(spark.createDataFrame(rows, FLIGHT_SCHEMA), f"{new_run_dir(spark, 'merge-shuffles')}/flights")
    plans, write = [], flight_table.write_version
    monkeypatch.setattr(flight_table, "write_version", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *rest))
    change = (1, "U", dt.datetime(2024, 7, 1), *[flight(dt.date(2024, 3, 1), 1)[c] for c in FEED_COLUMNS])
    merge_revisions(spark, path, spark.createDataFrame([change], REVISION_SCHEMA))
    together, _, apart = plans[0].partition("Union")  # flights and corrections are shuffled together, and not before
    assert together.count("Exchange hashpartitioning") == 1 and "LeftAnti" not in apart
