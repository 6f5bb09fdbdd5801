"""Hand-built rows for the rules that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from punctuality.functions.columns import all_filled
from punctuality.jobs import modelling
from punctuality.operators.cleaning import clean_delays
from punctuality.operators.reports import cause_totals, delay_rate, most_delayed
from punctuality.plans import features as FT
from punctuality.plans.split import with_split
from punctuality.storage import new_run_dir

SCHEMA = "id INT, UNIQUE_CARRIER STRING, DEP_DELAY DOUBLE, DEP_DEL15 DOUBLE, WEATHER_DELAY DOUBLE"
ROWS = [
    (1, "A", -5.0, 0.0, None),   # clamped to 0; a NULL cause does not drop the row
    (2, "A", 15.0, 1.0, None),   # flagged, but exactly 15 is not "above 15"
    (3, "A", 16.0, 1.0, 16.0),   # the smallest whole delay that counts
    (4, "A", None, None, None),  # stays NULL, counts in the total, not complete
    (5, "B", 0.0, 0.0, None),    # a carrier without any delay
    (6, "C", 40.0, 1.0, 4.0),    # ties with A on delayed count
    (7, None, 30.0, 1.0, None),  # NULL carrier
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_clean_keeps_nulls_and_clamps(spark, edge):
    got = {r.id: r.DEP_DELAY for r in clean_delays(edge).collect()}
    assert got[1] == 0.0 and got[4] is None and got[2] == 15.0
    assert clean_delays(edge).count() == len(ROWS)


def test_carrier_report(spark, edge):
    got = rows_of_spark(delay_rate(clean_delays(edge), ["UNIQUE_CARRIER"]))
    ok, msg = same_rows(got, [("A", 1, 4, 25.0), ("C", 1, 1, 100.0), (None, 1, 0, None)])
    assert ok, msg


def test_carrier_report_with_zero_groups(spark, edge):
    got = rows_of_spark(delay_rate(clean_delays(edge), ["UNIQUE_CARRIER"], include_zero=True))
    ok, msg = same_rows(got, [("A", 1, 4, 25.0), ("B", 0, 1, 0.0), ("C", 1, 1, 100.0), (None, 1, 0, None)])
    assert ok, msg
    true_totals = rows_of_spark(
        delay_rate(clean_delays(edge), ["UNIQUE_CARRIER"], include_zero=True, null_keys_unmatched=False)
    )
    assert (None, 1, 1, 100.0) in true_totals


def test_presentation_order_breaks_ties_by_key_nulls_first(spark, edge):
    report = delay_rate(clean_delays(edge), ["UNIQUE_CARRIER"], order="delayed")
    assert [r.UNIQUE_CARRIER for r in report.collect()] == [None, "A", "C"]
    top = most_delayed(delay_rate(clean_delays(edge), ["UNIQUE_CARRIER"]), ["UNIQUE_CARRIER"], k=2)
    assert [r.UNIQUE_CARRIER for r in top.collect()] == [None, "A"]


def test_cause_total_skips_nulls(spark, edge):
    weather = [("weather", "WEATHER_DELAY")]
    assert cause_totals(edge, causes=weather).first().weather == 20.0
    empty = edge.where(F.lit(False))
    assert cause_totals(empty, causes=weather).first().weather is None
    assert delay_rate(empty, ["UNIQUE_CARRIER"]).count() == 0


def test_completeness_drops_only_incomplete(spark, edge):
    cols = ["UNIQUE_CARRIER", "DEP_DELAY", "DEP_DEL15"]
    kept = edge.where(all_filled(cols, dict(edge.dtypes)))
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 5, 6]


def test_dictionary_ties_are_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    got = {r.value: r.code for r in FT.dictionaries(df, ["x"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_label_index_puts_majority_first(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (1.0,), (1.0,)], "DEP_DEL15 double")
    got = {r.label_text: r.label_index for r in FT.label_dictionary(df).collect()}
    assert got == {"1.0": 0.0, "0.0": 1.0}


def test_integer_one_hot_uses_value_as_slot(spark):
    df = spark.createDataFrame([(1,), (3,), (7,), (7,)], "v int")
    enc = FT.fit_encoding(df, [FT.Block("v", FT.ONEHOT_INT)])
    assert enc.size == 7
    slots = [[s.slot for s in r.slots] for r in FT.encode(df, enc).collect()]
    assert slots == [[1], [3], [], []]
    vectors = [r.features for r in FT.encode(df, enc, vectors="features").collect()]
    assert [v.size for v in vectors] == [7, 7, 7, 7]
    assert [list(v.indices) for v in vectors] == [[1], [3], [], []]


def test_unseen_and_null_values_leave_blocks_empty(spark):
    train = spark.createDataFrame([("x", 2), ("y", 1), ("x", 2)], "c string, v int")
    enc = FT.fit_encoding(train, [FT.Block("c", FT.ONEHOT_INDEX), FT.Block("v", FT.ONEHOT_INT)])
    new = spark.createDataFrame([("z", 9), (None, None), ("x", 1)], "c string, v int")
    got = [[s.slot for s in r.slots] for r in FT.encode(new, enc).orderBy(F.col("c").asc_nulls_first()).collect()]
    # "x" has code 0 (slot 0); width of c is 1, v starts at slot 1 and v=1 sets slot 2
    assert got == [[], [0, 2], []]


def test_slot_categories_recode_zero_first(spark):
    rows = [
        ([(0, -1.0), (1, 1.0)],),
        ([(1, 2.0)],),
        ([(0, 5.0), (1, 3.0)],),
        ([(0, 5.0), (1, 4.0)],),
        ([(1, 5.0)],),
    ]
    df = spark.createDataFrame(rows, "slots array<struct<slot:int,value:double>>")
    got = rows_of_spark(FT.slot_categories(df, 2))
    ok, msg = same_rows(got, [(0, 0.0, 0), (0, -1.0, 1), (0, 5.0, 2)])
    assert ok, msg


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    from punctuality.sources.tables import load

    flights = load(spark, small_dir, "flight_records")
    one = with_split(flights.repartition(1)).groupBy("split").count()
    many = with_split(flights.repartition(7, "UNIQUE_CARRIER")).groupBy("split").count()
    ok, msg = same_rows(rows_of_spark(one), rows_of_spark(many))
    assert ok, msg
    # every copy of a flight lands on the same side
    sides = with_split(flights).groupBy("FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID").agg(
        F.countDistinct("split").alias("n")
    )
    assert sides.where("n > 1").count() == 0


def test_merge_empties_a_month_whose_flights_are_all_deleted(spark):
    import datetime as dt

    from punctuality.operators.flight_table import merge_revisions, read_flight_table, write_flight_table
    from punctuality.schema import FEED_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA, REVISION_SCHEMA
    from punctuality.storage import new_run_dir

    def values(day, num):
        out = dict.fromkeys(FLIGHT_COLUMNS)
        out.update(YEAR=day.year, MONTH=day.month, DAY_OF_MONTH=day.day, DAY_OF_WEEK=day.isoweekday(), FL_DATE=day,
                   UNIQUE_CARRIER="A", FL_NUM=num, ORIGIN_AIRPORT_ID=1, LOADED_AT=dt.datetime(2024, 6, 1))
        return out

    march, april = dt.date(2024, 3, 5), dt.date(2024, 4, 5)
    flights = [tuple(values(d, n)[c] for c in FLIGHT_COLUMNS) for d, n in ((march, 1), (march, 2), (april, 3))]
    deletes = [
        (i, "D", dt.datetime(2024, 7, 1), *[values(march, n)[c] for c in FEED_COLUMNS]) for i, n in ((1, 1), (2, 2))
    ]
    table = f"{new_run_dir(spark, 'empty-month')}/flights"
    write_flight_table(spark.createDataFrame(flights, FLIGHT_SCHEMA), table)
    merge_revisions(spark, table, spark.createDataFrame(deletes, REVISION_SCHEMA))
    assert [r.FL_NUM for r in read_flight_table(spark, table).collect()] == [3]


def test_upsert_replaces_rows_with_null_keys(spark):
    from punctuality.operators.keyed_table import read_keyed, upsert
    from punctuality.storage import new_run_dir

    path = f"{new_run_dir(spark, 'upsert-null')}/table"
    schema = "UNIQUE_CARRIER string, total bigint"
    upsert(spark, path, spark.createDataFrame([("A", 1), (None, 2)], schema), ["UNIQUE_CARRIER"])
    upsert(spark, path, spark.createDataFrame([(None, 5)], schema), ["UNIQUE_CARRIER"])
    upsert(spark, path, spark.createDataFrame([(None, 5), ("B", 1)], schema), ["UNIQUE_CARRIER"])
    got = sorted((r.UNIQUE_CARRIER or "", r.total) for r in read_keyed(spark, path, ["UNIQUE_CARRIER", "total"]).collect())
    assert got == [("", 5), ("A", 1), ("B", 1)]


def test_models_without_a_row_to_train_on_predict_nothing(spark, odd_dir):
    base = new_run_dir(spark, "untrained")
    spark.read.parquet(f"{odd_dir}/flight_records.parquet").limit(0).write.parquet(f"{base}/flight_records.parquet")
    spark.read.parquet(f"{odd_dir}/scheduled_flights.parquet").write.parquet(f"{base}/scheduled_flights.parquet")
    summaries = modelling.model_comparison(spark, base).collect()
    assert len(summaries) == 4 and all(r.accuracy is None for r in summaries)
    for job in (modelling.tree_rules, modelling.forest_rules, modelling.tree_feature_importance, modelling.logistic_coefficients, modelling.stored_model_backtest):
        assert job(spark, base).isEmpty()
    scores = modelling.score_scheduled_flights(spark, base)
    assert scores.where("probability_delayed is not null or predicted_delayed is not null").isEmpty() and not scores.isEmpty()
