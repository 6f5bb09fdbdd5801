"""Corrections that wait for flights, and alarms of late airports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from punctuality.operators.keyed_table import read_current
from punctuality.schema import FLIGHT_SCHEMA
from punctuality.storage import new_run_dir
from punctuality.streaming import delay_alarms

DAY = dt.date(2024, 5, 1)


def at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, seconds=second)


@pytest.fixture(scope="module")
def days() -> list[tuple[int, dt.date, int, int]]:
    """Made-up daily counts of two airports, one of which gets worse."""
    make = random.Random(3)
    return [(a, DAY + dt.timedelta(i), n, sum(make.random() < (0.4 if a == 2 and i > 60 else 0.2) for _ in range(n))) for a in (1, 2) for i in range(120) if (n := make.randrange(1, 12)) > 2]


def alarms_of(days, usual: float) -> list[tuple]:
    out, score, since, airport = [], 0.0, None, None
    for a, day, n, d in days:
        if a != airport:
            airport, score = a, 0.0
        since = since if score > 0 else day
        score = max(0.0, score + (d - n * usual) / math.sqrt(n * usual * (1 - usual)) - 0.5)
        if score > 5:
            out.append((a, day, since, round(score, 6)))
            score = 0.0
    return out


def test_alarms_equal_a_replay_with_restarts(spark, days):
    run = new_run_dir(spark, "alarm-test")
    spark.createDataFrame([(1, 0.2), (2, 0.2)], "ORIGIN_AIRPORT_ID int, usual double").write.parquet(f"{run}/usual")
    counts = spark.createDataFrame(days, "ORIGIN_AIRPORT_ID int, FL_DATE date, n int, d int")
    rows = counts.select("ORIGIN_AIRPORT_ID", "FL_DATE", F.lit("AA").alias("UNIQUE_CARRIER"), "d", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("FL_NUM"))
    rows = rows.withColumn("DEP_DELAY", F.when(F.col("FL_NUM") <= F.col("d"), 16.0).otherwise(15.0))
    rows = rows.unionByName(rows.where("FL_NUM = 1"))  # delivered twice
    other = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in rows.columns else F.col(f.name).cast(f.dataType) for f in FLIGHT_SCHEMA]
    expected = alarms_of(days, 0.2)
    read = lambda: sorted((r[0], r[1], r[2], round(r[3], 6)) for r in read_current(spark, f"{run}/alarms").collect())
    for start, end in ((0, 50), (50, 85), (85, 200)):
        part = rows.select(*other).where(F.col("FL_DATE").between(DAY + dt.timedelta(start), DAY + dt.timedelta(end - 1)))
        part.write.mode("append").parquet(f"{run}/landing")
        query = delay_alarms.start_delay_alarms(spark, f"{run}/landing", f"{run}/usual", f"{run}/scores", f"{run}/alarms", f"{run}/checkpoint")
        query.awaitTermination()
        assert read() == [x for x in expected if (x[1] - DAY).days < end]
    assert len(expected) > 2 and {x[0] for x in expected if x[1] > DAY + dt.timedelta(60)} == {2}

    # A checkpoint that is lost makes the stream take all files again, which changes nothing.
    delay_alarms.start_delay_alarms(spark, f"{run}/landing", f"{run}/usual", f"{run}/scores", f"{run}/alarms", f"{run}/other-checkpoint").awaitTermination()
    assert read() == expected
