"""Physical-plan checks: pushdown, pruning, broadcasts, no shuffles where none are needed, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctuality.jobs import modelling, records, reports
from punctuality.operators.records import rule_checks
from punctuality.operators.reports import suite_aggregate
from punctuality.plans import delay_trees
from punctuality.plans import features as FT
from punctuality.sources.tables import load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delay_filter_reaches_the_scan(spark, small_dir):
    text = plan(reports.delayed_flight_list(spark, small_dir))
    assert "GreaterThan(DEP_DELAY,15.0)" in text
    assert "Exchange" not in text


def test_rate_report_reads_two_columns(spark, small_dir):
    text = plan(reports.delay_rate_by_carrier(spark, small_dir))
    assert "ReadSchema: struct<UNIQUE_CARRIER:string,DEP_DELAY:double>" in text


def test_exploration_aggregate_is_one_scan(spark, small_dir):
    text = plan(suite_aggregate(reports.cleaned_flights(spark, small_dir), with_causes=True))
    assert text.count("FileScan") == 1
    assert "Join" not in text


def test_validation_lookups_are_broadcast(spark, small_dir):
    text = plan(rule_checks(load(spark, small_dir, "flight_records"), load(spark, small_dir, "airports")))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_dictionary_lookups_are_broadcast(spark, small_dir):
    rows = load(spark, small_dir, "flight_records").where(F.col("UNIQUE_CARRIER").isNotNull())
    enc = FT.fit_encoding(rows, [FT.Block("UNIQUE_CARRIER", FT.ONEHOT_INDEX), FT.Block("ORIGIN_CITY_NAME", FT.ONEHOT_INDEX)])
    text = plan(FT.encode(rows, enc))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    enc.release()


def test_naive_bayes_scoring_is_map_only(spark, tiny_dir):
    ex = modelling.prepare(spark, tiny_dir, "tree")
    _, model = modelling._fit_naive_bayes(ex)
    scored = model.predict(spark.read.parquet(f"{tiny_dir}/flight_records.parquet").select(
        F.array(F.struct(F.lit(0).alias("slot"), F.lit(1.0).alias("value"))).alias("slots")
    ))
    text = plan(scored)
    assert "Exchange" not in text and "Python" not in text


@pytest.mark.parametrize(
    "query",
    [
        reports.delay_rate_by_route, reports.top_delayed_routes, reports.delay_rate_by_market_route,
        records.latest_schedule_version, records.approx_delay_percentiles_by_carrier,
        modelling.train_test_assignment, modelling.category_dictionaries, modelling.one_hot_widths,
    ],
)
def test_no_python_in_plans(spark, tiny_dir, query):
    text = plan(query(spark, tiny_dir))
    assert "Python" not in text and "ArrowEval" not in text


def test_training_rows_are_spread_by_their_width(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(delay_trees, "fit_decision_tree", lambda rows, weight: fitted.append(rows.groupBy(F.spark_partition_id()).count().collect()))
    monkeypatch.setattr(delay_trees, "TASK_BYTES", 40_000)
    # One file's worth of made-up combinations, 200 airports wide.
    counts = spark.range(0, 2000, 1, 1).select(
        *[F.lit(1).alias(c) for c in ("MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK")], F.lit("C").alias("UNIQUE_CARRIER"), F.lit("City").alias("ORIGIN_CITY_NAME"),
        (F.col("id") % 200).cast("int").alias("ORIGIN_AIRPORT_ID"), (F.col("id") % 2).cast("double").alias("label"), F.lit(3).alias("rows"),
    )
    trees = delay_trees.fit_delay_trees(counts)
    assert trees.encoding.size > 200
    assert max(r["count"] for r in fitted[0]) * 4 * trees.encoding.size < 1.5 * 40_000


def test_forest_rows_do_not_grow_with_the_flights_of_a_combination(spark, monkeypatch):
    monkeypatch.setattr(delay_trees, "FOREST_ROWS", 100)
    for flights in (1, 5, 40):  # of each of 50 combinations
        counts = spark.range(50).select(F.lit(flights).cast("bigint").alias("rows"))
        parts = [r[0] for r in counts.select(delay_trees.forest_parts(50 * flights)).collect()]
        assert min(parts) >= 1 and sum(parts) <= 50 + 100
    few = spark.createDataFrame([(1,), (7,), (90,)], "rows bigint")
    assert [r[0] for r in few.select(delay_trees.forest_parts(98)).collect()] == [1, 7, delay_trees.PARTS]



def test_encoded_rows_are_spread_by_their_number(spark, tiny_dir, monkeypatch):
    rows = load(spark, tiny_dir, "flight_records").count()
    monkeypatch.setattr(modelling, "ROWS_PER_TASK", rows // 40)
    examples = modelling.prepare(spark, tiny_dir, "tree")
    assert max(r["count"] for r in examples.rows.groupBy(F.spark_partition_id()).count().collect()) <= 1.5 * rows / 40
