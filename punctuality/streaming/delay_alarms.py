"""Alarms for airports whose departures are late clearly more often than usual for some days.

Each airport has a score that rises on days with more delayed flights than usual and
falls on others, never below 0 (a cumulative sum control chart). One bad day rarely
raises an alarm, a run of moderately bad ones does. Scores are a small stored
table, so a stopped job goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.columns import is_delayed
from punctuality.operators.keyed_table import read_current, upsert, versions
from punctuality.schema import FLIGHT_KEY
from punctuality.streaming.flight_streams import flight_stream, run_batches

#: What a day must exceed the usual by, in standard deviations, to raise the score, and the score that raises an alarm.
SLACK, LIMIT = 0.5, 5.0
_ALARM = "struct<alarm_date: date, since_date: date, score: double>"
_STATE = f"struct<score: double, since: date, alarms: array<{_ALARM}>>"


def daily_delays(flights: DataFrame) -> DataFrame:
    """(ORIGIN_AIRPORT_ID, FL_DATE, n, d): flights that left and how many were delayed, each flight once."""
    left = flights.where("DEP_DELAY is not null").groupBy(*FLIGHT_KEY).agg(F.max("DEP_DELAY").alias("DEP_DELAY"))
    return left.groupBy("ORIGIN_AIRPORT_ID", "FL_DATE").agg(F.count("*").alias("n"), F.count_if(is_delayed()).alias("d"))


def usual_shares(flights: DataFrame) -> DataFrame:
    """(ORIGIN_AIRPORT_ID, usual): the delayed share of each airport to watch, those where it is neither 0 nor 1."""
    shares = daily_delays(flights).groupBy("ORIGIN_AIRPORT_ID").agg((F.sum("d") / F.sum("n")).alias("usual"))
    return shares.where("usual > 0 and usual < 1")


def follow_scores(days: DataFrame, slack: float = SLACK, limit: float = LIMIT) -> DataFrame:
    """Takes each airport's `score` and `since` through its new `days`, an array of (FL_DATE, n, d) in order; adds `alarms`."""
    spread = lambda day: F.sqrt(day.n * F.col("usual") * (1 - F.col("usual")))

    def after(state, day):
        score = F.greatest(F.lit(0.0), state.score + (day.d - day.n * F.col("usual")) / spread(day) - slack)
        since = F.when(state.score > 0, state.since).otherwise(day.FL_DATE)
        alarm = F.array(F.struct(day.FL_DATE.alias("alarm_date"), since.alias("since_date"), score.alias("score")))
        raised = F.struct(F.lit(0.0).alias("score"), since.alias("since"), F.concat(state.alarms, alarm).alias("alarms"))
        return F.when(score > limit, raised).otherwise(F.struct(score.alias("score"), since.alias("since"), state.alarms.alias("alarms"))).cast(_STATE)

    start = F.struct(F.col("score"), F.col("since"), F.array().cast(f"array<{_ALARM}>").alias("alarms")).cast(_STATE)
    return days.withColumn("state", F.aggregate("days", start, after)).select("ORIGIN_AIRPORT_ID", "state.*")


def start_delay_alarms(
    spark: SparkSession, landing_dir: str, usual_path: str, scores_path: str, alarms_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Watches the airports of the table at `usual_path` as flights land, and adds alarms to the one at `alarms_path`.

    Flights land in the order of their dates, each day's together. A micro-batch first
    stores its alarms, by airport and day, and then the scores. Days up to an airport's last one
    were counted before and are ignored. So whatever is replayed, each alarm is there once.
    """

    def sink(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        airports = session.read.parquet(usual_path)
        if versions(session, scores_path):
            known = read_current(session, scores_path)
        else:
            known = airports.limit(0).select("ORIGIN_AIRPORT_ID", F.lit(0.0).alias("score"), *[F.lit(None).cast("date").alias(c) for c in ("since", "last_day")])
        days = daily_delays(batch).join(airports, "ORIGIN_AIRPORT_ID").join(known.select("ORIGIN_AIRPORT_ID", "score", "since", "last_day"), "ORIGIN_AIRPORT_ID", "left")
        days = days.where("last_day is null or FL_DATE > last_day").groupBy("ORIGIN_AIRPORT_ID", "usual", "score", "since").agg(
            F.array_sort(F.collect_list(F.struct("FL_DATE", "n", "d"))).alias("days"), F.max("FL_DATE").alias("last_day")  # a few numbers a day
        )
        last = days.select("ORIGIN_AIRPORT_ID", "last_day")
        states = follow_scores(days.fillna(0.0, ["score"])).join(last, "ORIGIN_AIRPORT_ID").persist()
        upsert(session, alarms_path, states.select("ORIGIN_AIRPORT_ID", F.inline("alarms")), ["ORIGIN_AIRPORT_ID", "alarm_date"])
        upsert(session, scores_path, states.drop("alarms"), ["ORIGIN_AIRPORT_ID"])
        states.unpersist()

    return run_batches(flight_stream(spark, landing_dir), sink, checkpoint_dir, "append", available_now)
