"""Probabilities of delay that can be taken at their word.

Naive Bayes ranks flights well enough but is far too sure of itself, since it
counts related features as independent evidence. A curve that never falls, fitted on
flights the model has not seen, turns its scores into the shares that were really late.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import split_bucket
from punctuality.jobs.modelling import per_flight, prepare
from punctuality.operators.records import latest_schedule
from punctuality.plans import features as FT
from punctuality.plans.models import NaiveBayesModel, naive_bayes_fit
from punctuality.schema import FLIGHT_KEY
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir

#: Draws the half that the curve is fitted on; not the seed that parts training from test flights.
HALF_SEED = 99


def fit_curve(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising curve from `score` to `label` with the least squared error. Rows are counted per score first."""
    counts = scored.groupBy("score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows", predictionCol="probability").fit(counts)


def score_with_curve(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """`rows` with `score` and calibrated `probability` from a model stored at `path`. Values it never saw count as none."""
    encoding = FT.Encoding.load(spark, f"{path}/encoding")
    model = NaiveBayesModel(spark.read.parquet(f"{path}/parameters"), encoding.size)
    scored = model.predict(FT.encode(rows, encoding)).withColumnRenamed("probability_delayed", "score")
    return IsotonicRegressionModel.load(f"{path}/curve").transform(scored).select(*rows.columns, "score", "probability")


def reliability(checked: DataFrame, bins: int = 10) -> DataFrame:
    """Per bin of `probability`: flights, the means of score and probability, and the share that really was delayed."""
    number = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int").alias("bin")
    return checked.groupBy(number).agg(
        F.count("*").alias("flights"), F.avg("score").alias("mean_score"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("delayed_share")
    )


def calibrated_delay_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit naive Bayes and its curve, store both, score the published schedule, and check the curve on flights neither has seen.

    Without a flight to fit the model or the curve on, nothing is stored and the result has no rows.
    """
    out = new_run_dir(spark, "calibration")
    examples = prepare(spark, base_dir, "tree", keep=True)
    naive_bayes_fit(examples.rows.where("split = 'train'"), examples.size).write.parquet(f"{out}/model/parameters")
    examples.encoding.save(spark, f"{out}/model/encoding")
    model = NaiveBayesModel(spark.read.parquet(f"{out}/model/parameters"), examples.size)
    scored = per_flight(model.predict(examples.rows.where("split = 'test'")), "probability_delayed")
    scored = scored.select(*FLIGHT_KEY, F.col("label").cast("double").alias("label"), F.col("probability_delayed").alias("score"), (split_bucket(HALF_SEED) < 50).alias("fitted"))
    scored.write.parquet(f"{out}/scores")
    examples.rows.unpersist()
    examples.encoding.release()
    scored = spark.read.parquet(f"{out}/scores")
    if scored.where("fitted").isEmpty() or not model.classes:
        return reliability(scored.limit(0).withColumn("probability", F.col("score")))
    curve = fit_curve(scored.where("fitted"))
    curve.save(f"{out}/model/curve")
    schedule = score_with_curve(spark, f"{out}/model", latest_schedule(load(spark, base_dir, "scheduled_flights")))
    schedule.select("SCHEDULE_ID", *FLIGHT_KEY, "score", "probability").write.parquet(f"{out}/schedule")
    return reliability(curve.transform(scored.where("not fitted")))
