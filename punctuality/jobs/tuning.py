"""Choice of a model's settings by cross-validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.columns import split_bucket
from punctuality.jobs.modelling import prepare
from punctuality.operators.ranking import area_under_curve
from punctuality.plans.models import class_probability, fit_logistic
from punctuality.storage import new_run_dir

PENALTIES = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
FOLDS = 3
#: Draws the folds; not the seed that parts training from test flights.
FOLD_SEED = 77


def fit_penalties(train: DataFrame, penalties: list[float]) -> list[LogisticRegressionModel]:
    """One model per penalty. Their many short jobs run side by side, so that the cluster does not wait for the driver."""
    fit = inheritable_thread_target(train.sparkSession)(lambda penalty: fit_logistic(train, reg=penalty))
    with ThreadPoolExecutor(len(penalties)) as pool:
        return list(pool.map(fit, penalties))


def scored_by(models: dict[float, LogisticRegressionModel], rows: DataFrame) -> DataFrame:
    """(penalty, label, score) of every row and model, in one pass over the rows."""
    for i, model in enumerate(models.values()):
        rows = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"model_{i}").transform(rows)
    scores = [F.struct(F.lit(penalty).alias("penalty"), class_probability(f"model_{i}", 1).alias("score")) for i, penalty in enumerate(models)]
    return rows.select("label", F.inline(F.array(*scores)))


def tune_logistic_penalty(spark: SparkSession, base_dir: str, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Cross-validated ranking quality per penalty of the logistic model; the chosen one's on held-out flights, too.

    All rows of a flight are in one fold. The model with the best average, or the larger
    penalty of equal ones, is trained on all training rows and stored with its
    dictionaries in `model` and `encoding` of the job's folder. With too few rows to judge, nothing
    but the largest penalty speaks for itself: it is chosen, and its quality is null.
    """
    out = new_run_dir(spark, "logistic-penalty")
    examples = prepare(spark, base_dir, "present_linear", keep=True, vectors=True)
    # Every fit reads the rows several times, so their folds are drawn once, and keys stay behind.
    rows = examples.rows.select("label", "features", "split", (split_bucket(FOLD_SEED) % FOLDS).alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    examples.rows.unpersist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    quality, chosen, final = {}, max(penalties), None
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}  # one row per fold
    if len(sizes) == FOLDS:
        scored = None
        for fold in range(FOLDS):
            models = dict(zip(penalties, fit_penalties(train.where(F.col("fold") != fold), list(penalties)), strict=True))
            part = scored_by(models, train.where(F.col("fold") == fold)).withColumn("fold", F.lit(fold))
            scored = part if scored is None else scored.unionByName(part)
        per_fold = area_under_curve(scored, ["penalty", "fold"])
        quality = {r["penalty"]: r["auc"] for r in per_fold.groupBy("penalty").agg(F.avg("auc").alias("auc")).collect()}
        chosen = max(penalties, key=lambda p: (quality[p] or 0, p))
    if sizes:
        model = fit_logistic(train, reg=chosen)
        model.save(f"{out}/model")
        examples.encoding.save(spark, f"{out}/encoding")
        held_out = area_under_curve(scored_by({chosen: model}, test), ["penalty"]).first()
        final = held_out and held_out["auc"]
    result = [(p, quality.get(p), p == chosen, final if p == chosen else None) for p in penalties]
    spark.createDataFrame(result, "penalty double, cv_auc double, chosen boolean, test_auc double").coalesce(1).write.parquet(f"{out}/quality")
    rows.unpersist()
    examples.encoding.release()
    return spark.read.parquet(f"{out}/quality")
