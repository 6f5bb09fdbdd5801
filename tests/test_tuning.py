"""Ranking quality against a count of pairs, and the choice of a penalty."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from punctuality.jobs import tuning
from punctuality.operators.ranking import area_under_curve, with_totals_before
from punctuality.plans.features import Encoding
from punctuality.schema import FLIGHT_KEY


def test_running_totals_over_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("at"), (F.col("id") % 7).alias("n"))
    got = {(r.g, r.at): r.n_before for r in with_totals_before(rows.repartition(6), ["g"], "at", ["n"]).collect()}
    sums = [0, 0, 0]
    for i in range(5000):
        assert got[i % 3, i] == sums[i % 3]
        sums[i % 3] += i % 7


def test_auc_equals_count_of_pairs(spark):
    make = random.Random(8)
    rows = [(m, make.choice([0.1, 0.2, 0.2, 0.5, 0.9, make.random()]), float(make.random() < 0.3)) for m in "ab" for _ in range(300)]
    rows += [("constant", 0.5, 1.0), ("constant", 0.5, 0.0), ("one label", 0.4, 1.0), ("one label", 0.6, 1.0)]
    got = {r.m: r.auc for r in area_under_curve(spark.createDataFrame(rows, "m string, score double, label double"), ["m"]).collect()}
    for m in "ab":
        late, on_time = ([s for n, s, label in rows if n == m and label == x] for x in (1, 0))
        assert got[m] == pytest.approx(sum((a > b) + (a == b) / 2 for a in late for b in on_time) / len(late) / len(on_time))
    assert got["constant"] == 0.5 and got["one label"] is None


def test_chosen_model_is_stored(spark, tiny_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(tuning, "new_run_dir", lambda *_: str(tmp_path))
    rows = tuning.tune_logistic_penalty(spark, tiny_dir, (0.3, 0.01)).collect()
    quality = {r.penalty: r.cv_auc for r in rows}
    chosen = [r for r in rows if r.chosen]
    assert quality[0.3] == 0.5 and len(chosen) == 1 and chosen[0].cv_auc == max(quality.values()) and 0 <= chosen[0].test_auc <= 1
    assert all(r.test_auc is None for r in rows if not r.chosen)
    model = LogisticRegressionModel.load(f"{tmp_path}/model")
    assert model.getRegParam() == chosen[0].penalty and model.numFeatures == Encoding.load(spark, f"{tmp_path}/encoding").size


def test_too_few_rows_choose_the_largest_penalty(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/flight_records.parquet").limit(0).write.parquet(f"{tmp_path}/flight_records.parquet")
    rows = tuning.tune_logistic_penalty(spark, str(tmp_path), (0.1, 0.3)).collect()
    assert sorted(map(tuple, rows)) == [(0.1, None, False, None), (0.3, None, True, None)]


def test_fits_read_no_flight_keys(spark, tiny_dir, monkeypatch):
    read, fit = [], tuning.fit_penalties
    monkeypatch.setattr(tuning, "fit_penalties", lambda train, penalties: read.append(train.columns) or fit(train, penalties))
    tuning.tune_logistic_penalty(spark, tiny_dir, (0.3,))
    assert len(read) == tuning.FOLDS and not {c for columns in read for c in columns} & set(FLIGHT_KEY)
