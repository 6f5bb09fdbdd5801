"""Error bars and calibrated probabilities: planted rates, laws, and plain implementations."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from punctuality.jobs import calibration, error_bars, exploration
from punctuality.storage import new_run_dir


def test_reports_are_the_usual_ones_and_bars_keep_their_laws(spark, odd_dir):
    bars = error_bars.delay_rate_error_bars(spark, odd_dir).cache()
    ok, message = same_rows(rows_of_spark(bars.drop("low_pct", "high_pct")), rows_of_spark(exploration.exploration_report_suite(spark, odd_dir)))
    assert ok, message
    rows = bars.collect()
    assert all((r.low_pct is None) == (r.high_pct is None) == (r.delayed_pct is None) for r in rows)
    assert all(0 <= r.low_pct <= r.high_pct <= 100 for r in rows if r.low_pct is not None)
    assert all(r.low_pct == r.high_pct == 100 for r in rows if r.delayed_flights == r.total_flights)
    assert any(r.delayed_pct is None for r in rows) and any(r.delayed_pct == 100 for r in rows)


def test_bars_cover_a_planted_rate(spark):
    # Made-up flights of 200 carriers that are all late 20% of the time, in days that are good or bad as a whole.
    make = np.random.default_rng(5)
    day_rates = make.choice([0.05, 0.35], (200, 150))
    rows = [(f"C{c}", dt.date(2024, 1, 1) + dt.timedelta(d), int(late), 12) for c in range(200) for d, late in enumerate(make.binomial(12, day_rates[c]))]
    counts = spark.createDataFrame(rows, "UNIQUE_CARRIER string, FL_DATE date, late int, n int")
    flights = counts.select("UNIQUE_CARRIER", "FL_DATE", "late", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    flights = flights.select("UNIQUE_CARRIER", "FL_DATE", F.when(F.col("i") <= F.col("late"), 30.0).alias("DEP_DELAY"))
    flights = flights.select("*", *[F.lit("X").alias(c) for c in ("ORIGIN_CITY_NAME", "DEST_CITY_NAME")], F.lit(1).alias("DAY_OF_WEEK"), F.lit(1).alias("MONTH"))
    bars = error_bars.rate_error_bars(flights).where("report = 'carrier'").collect()
    covered = sum(r.low_pct <= 20 <= r.high_pct for r in bars)
    assert len(bars) == 200 and 0.90 <= covered / 200 <= 0.985

    # Another set of draws gives nearly the same bars.
    again = {r.key1: r for r in error_bars.rate_error_bars(flights, draws=4000, seed=9).where("report = 'carrier'").collect()}
    assert all(abs(r[c] - again[r.key1][c]) < 0.15 * (r.high_pct - r.low_pct) for r in bars for c in ("low_pct", "high_pct"))


def test_bars_need_little_memory_beside_the_batch():
    # 300 made-up keys with a flight on each of 1000 days: as Python objects they would take some 100 MB.
    days = [dt.date(2021, 1, 1) + dt.timedelta(d) for d in range(1000)]
    of_key = [{"FL_DATE": d, "late": 1.0, "all": 4.0} for d in days]
    batch = pa.RecordBatch.from_pydict({"delayed_pct": [25.0] * 300, "days": pa.array([of_key] * 300)})
    redrawn = error_bars._redrawn(days, 10, 0.95, 1)
    tracemalloc.start()
    found = next(redrawn(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["low_pct"].to_pylist() == found["high_pct"].to_pylist() == [25.0] * 300
    assert peak < 5e6


def test_curve_is_the_best_that_never_falls(spark):
    make = random.Random(6)
    rows = [(round(make.random(), 1), float(make.random() < 0.4)) for _ in range(300)]
    curve = calibration.fit_curve(spark.createDataFrame(rows, "score double, label double"))
    blocks = []  # plain pooling of neighbours that fall
    for score in sorted({s for s, _ in rows}):
        labels = [label for s, label in rows if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    expected = {score: total / n for scores, total, n in blocks for score in scores}
    got = {r.score: r.probability for r in curve.transform(spark.createDataFrame([(s,) for s in expected], "score double")).collect()}
    assert got == pytest.approx(expected)


def test_calibrated_probabilities_hold_on_unseen_flights(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(calibration, "new_run_dir", lambda *_: str(tmp_path))
    bins = calibration.calibrated_delay_probabilities(spark, small_dir).collect()
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert 0.45 <= sum(r.flights for r in bins) / scores.count() <= 0.55
    assert all(r.bin / 10 <= r.mean_probability <= (r.bin + 1) / 10 for r in bins)
    assert all(abs(r.mean_probability - r.delayed_share) < 0.05 for r in bins if r.flights >= 700)
    schedule = spark.read.parquet(f"{tmp_path}/schedule")
    assert schedule.where("probability between 0 and 1").count() == schedule.count() > 0
    rising = [r.probability for r in schedule.orderBy("score").collect()]
    assert rising == sorted(rising)

    strange = spark.read.parquet(f"{small_dir}/scheduled_flights.parquet").limit(2).withColumn("UNIQUE_CARRIER", F.lit("??")).withColumn("ORIGIN_CITY_NAME", F.lit(None).cast("string"))
    assert calibration.score_with_curve(spark, f"{tmp_path}/model", strange).where("probability is null").isEmpty()


def test_empty_tables(spark, small_dir):
    base = new_run_dir(spark, "empty-tables")
    for name in ("flight_records", "scheduled_flights"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    assert error_bars.delay_rate_error_bars(spark, base).collect() == []
    assert calibration.calibrated_delay_probabilities(spark, base).collect() == []
