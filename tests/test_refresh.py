"""The regular load and the reports of a delivery folder, against SQL over the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from punctuality.jobs import exploration, refresh
from punctuality.operators.flight_table import read_flight_table, write_flight_table
from punctuality.operators.records import dedupe_flights
from punctuality.schema import FEED_FIELDS, FLIGHT_KEY
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir

HEADER = ",".join(n for n, _ in FEED_FIELDS) + ","
# made-up delivery line for the test
LINE = '2020,1,2,4,2020-01-02,AA,1,10001,30001,"City, ST",10002,"Town, ST",800,30.00,1.00,2,1000,955,20.00,1,500.00,20.00,0.00,0.00,0.00,0.00,'


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refresh_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    got = refresh.flight_table_refresh(spark, base)
    ok, message = same_rows(rows_of_spark(got), rows_of_duck(duck(base), refresh.FLIGHT_TABLE_REFRESH_SQL))
    assert ok, message
    assert got.where("current_flights <> history_flights + delivered_flights + corrected_in - removed_flights").isEmpty()


def test_loading_twice_changes_nothing(spark, odd_dir):
    run = new_run_dir(spark, "refresh-twice")
    write_flight_table(dedupe_flights(load(spark, odd_dir, "flight_records")), f"{run}/table")
    lines, revisions = load(spark, odd_dir, "flight_files"), load(spark, odd_dir, "flight_revisions")
    refresh.refresh_flight_table(spark, f"{run}/table", lines, revisions, f"{run}/one")
    first = rows_of_spark(read_flight_table(spark, f"{run}/table"))
    again = refresh.refresh_flight_table(spark, f"{run}/table", lines, revisions, f"{run}/two")
    ok, message = same_rows(first, rows_of_spark(read_flight_table(spark, f"{run}/table")))
    assert ok, message
    assert len(first) == len({tuple(r[c] for c in FLIGHT_KEY) for r in read_flight_table(spark, f"{run}/table").collect()})
    assert again.agg(F.sum("corrected_in")).first()[0] == 0


def test_last_line_wins_and_corrections_come_after(spark, tiny_dir):
    run = new_run_dir(spark, "refresh-order")
    write_flight_table(load(spark, tiny_dir, "flight_records").limit(0), f"{run}/table")
    other = LINE.replace(",AA,1,", ",AA,2,")
    lines = [
        ("b.csv", 1, LINE.replace(",30.00,", ",31.00,")), ("b.csv", 2, LINE.replace(",30.00,", ",32.00,")), ("a.csv", 9, LINE),
        ("a.csv", 10, other), ("a.csv", 11, LINE.replace(",AA,1,", ",,1,")), ("a.csv", 12, "junk"), ("a.csv", 13, LINE.replace(",AA,1,", ",AA,3,")),
    ]
    revisions = load(spark, tiny_dir, "flight_revisions").limit(1)
    revision = lambda number, kind: revisions.select(*[
        {"CHANGE_TYPE": F.lit(kind), "FL_DATE": F.lit("2020-01-02").cast("date"), "UNIQUE_CARRIER": F.lit("AA"), "FL_NUM": F.lit(number),
         "ORIGIN_AIRPORT_ID": F.lit(10001), "DEP_DELAY": F.lit(5.0)}.get(c, F.col(c)).alias(c) for c in revisions.columns
    ])
    changes = revision(2, "U").unionByName(revision(3, "D")).unionByName(revision(4, "U"))
    counts = refresh.refresh_flight_table(spark, f"{run}/table", spark.createDataFrame(lines, "FILE_NAME string, LINE_NO int, LINE string"), changes, f"{run}/out")
    assert [tuple(r)[1:] for r in counts.collect()] == [(0, 3, 1, 1, 3, 1)]
    assert {r.FL_NUM: r.DEP_DELAY for r in read_flight_table(spark, f"{run}/table").collect()} == {1: 32.0, 2: 5.0, 4: 5.0}
    assert [r.LINE_NO for r in spark.read.parquet(f"{run}/out/incomplete").collect()] == [11]


def test_folder_reports_quarantine_bad_lines(spark):
    run = new_run_dir(spark, "folder-reports")
    os.makedirs(f"{run}/in/2020")
    # made-up delivery files for the test
    files = {"a.csv": [HEADER, LINE, "", "one,two", LINE], "2020/b.csv": [HEADER, LINE.replace(",30.00,", ",-3.00,"), LINE.replace("2020-01-02", "2020-02-30")]}
    for name, lines in files.items():
        with open(f"{run}/in/{name}", "w", newline="") as handle:
            handle.write("\r\n".join(lines))
    rows = {(r.report, r.key1): r for r in exploration.folder_reports(spark, f"{run}/in", f"{run}/out").collect()}
    assert len(rows) == 10 and rows["cause", "carrier"].minutes == 60 and rows["cause", "weather"].minutes == 0
    assert tuple(rows["carrier", "AA"])[3:] == (2, 3, 200 / 3, None)
    bad = spark.read.parquet(f"{run}/out/deliveries/quarantine").collect()
    assert {(r.FILE_NAME, r.LINE_NO, r.LINE[:7]) for r in bad} == {("a.csv", 4, "one,two"), ("2020/b.csv", 3, "2020,1,")}
