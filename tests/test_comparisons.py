"""Reports that put delays in relation, against plain SQL, brute force and planted effects."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from punctuality.jobs import comparisons as C
from punctuality.operators.track_record import periods_before, periods_of, track_records


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (C.scheduled_flight_track_record, C.SCHEDULED_FLIGHT_TRACK_RECORD_SQL),
    (C.knock_on_delay_by_airport, C.KNOCK_ON_DELAY_BY_AIRPORT_SQL),
    (C.worst_delay_combinations, C.WORST_DELAY_COMBINATIONS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_match_plain_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    ok, message = same_rows(rows_of_spark(job(spark, base)), rows_of_duck(duck(base), sql))
    assert ok, message


def test_track_record_counts_what_was_known(spark):
    day, time = dt.date, dt.datetime
    # Made-up flights of one route around the borders of the year before 1 March 2025, and of its publication.
    make = random.Random(1)
    past = [(day(2024, 3, 1) + dt.timedelta(n), make.choice([1, 2]), time(2024, 12, make.randrange(1, 28)), make.choice([None, 0.0, 15.0, 16.0])) for n in range(-40, 380)]
    plans = [(i, day(2025, make.randrange(1, 4), 1 + i), make.choice([1, 2, 3]), time(2024, 12, make.randrange(1, 28))) for i in range(28)]
    plans.append((99, day(2026, 6, 1), 1, time(2024, 1, 1)))
    flights = spark.createDataFrame(past, "FL_DATE date, FL_NUM int, LOADED_AT timestamp, DEP_DELAY double")
    schedule = spark.createDataFrame(plans, "SCHEDULE_ID long, FL_DATE date, FL_NUM int, PUBLISHED_AT timestamp")
    for days in (365, 20, 1):
        got = {r.SCHEDULE_ID: (r.n_flights, r.n_delayed, r.n_cancelled) for r in track_records(flights, schedule, {"n": ["FL_NUM"]}, days).collect()}
        for i, planned, number, published in plans:
            known = [d for date, n, loaded, d in past if n == number and 1 <= (planned - date).days <= days and loaded <= published]
            assert got[i] == (len(known), sum(d is not None and d > 15 for d in known), known.count(None)), (days, i)


def test_a_year_is_made_up_of_few_periods(spark):
    for days in (365, 20, 1):
        frame = spark.range(-3, 1100).select(F.col("id").cast("int").alias("day"))
        held = {r.day: {tuple(x) for x in r.of} for r in frame.select("day", periods_of(F.col("day"), days).alias("of")).collect()}
        for r in frame.where("day > 400").select("day", periods_before(F.col("day"), days).alias("before")).collect():
            before = [tuple(x) for x in r.before]
            assert len(before) <= 2 * days.bit_length() and sum(1 << level for level, _ in before) == days
            assert all(held[d] & set(before) for d in range(r.day - days, r.day))


def test_effects_of_carriers_and_airports_are_separated(spark):
    # Made-up counts that follow the model exactly: carrier B is 10 points later than A, but flies mostly from the punctual airport.
    carriers, airports = {"A": 0.0, "B": 0.1, "C": 0.05}, {1: 0.1, 2: 0.3, 3: 0.2}
    flights = {("A", 1): 100, ("A", 2): 900, ("B", 1): 900, ("B", 2): 100, ("B", 3): 500, ("C", 3): 700}
    rows = [(c, a, n, round(n * (carriers[c] + airports[a]))) for (c, a), n in flights.items()]
    apart = [("X", 8, 100, 10), ("Y", 8, 300, 90), ("X", 9, 100, 30), ("Y", 9, 300, 150)]  # shares no airport with the others
    counts = spark.createDataFrame(rows + apart, "UNIQUE_CARRIER string, ORIGIN_AIRPORT_ID int, flights long, delayed long")
    found = {r.UNIQUE_CARRIER: r for r in C.carrier_effects(counts).collect()}
    for one, other in itertools.combinations(carriers, 2):
        assert found[one].effect - found[other].effect == pytest.approx(carriers[one] - carriers[other])
    assert found["Y"].effect - found["X"].effect == pytest.approx(0.2) and found["X"].base == pytest.approx(280 / 800)
    assert sum(found[c].effect * n for (c, _), n in flights.items()) == pytest.approx(0, abs=1e-6)


def test_effects_add_up_for_each_carrier_and_airport(spark, small_dir):
    rows = C.carrier_and_airport_effects(spark, small_dir).collect()
    adjusted = {(r.kind, r.id): r.adjusted_pct for r in rows}
    flights = duck(small_dir).execute("SELECT UNIQUE_CARRIER, ORIGIN_AIRPORT_ID, DEP_DELAY > 15 FROM (SELECT DISTINCT * FROM flight_records)").fetchall()
    base = 100 * sum(bool(late) for *_, late in flights) / len(flights)
    expected, delayed = {}, {(r.kind, r.id): r.delayed_pct * r.flights for r in rows}
    for carrier, airport, _ in flights:
        value = adjusted["carrier", carrier] + adjusted["airport", str(airport)] - base
        for key in (("carrier", carrier), ("airport", str(airport))):
            expected[key] = expected.get(key, 0) + value
    assert expected == pytest.approx(delayed)


def test_empty_tables(spark, tmp_path, small_dir):
    for name in ("flight_records", "scheduled_flights"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (C.scheduled_flight_track_record, C.knock_on_delay_by_airport, C.worst_delay_combinations, C.carrier_and_airport_effects):
        assert job(spark, str(tmp_path)).collect() == []
