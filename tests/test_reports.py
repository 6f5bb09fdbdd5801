"""Report queries against independent SQL over the raw tables (DuckDB)."""

from __future__ import annotations

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from punctuality.jobs import reports as R

CASES = [
    (R.delay_cause_totals, R.DELAY_CAUSE_TOTALS_SQL),
    (R.delay_cause_totals_by_carrier, R.DELAY_CAUSE_TOTALS_BY_CARRIER_SQL),
    (R.delay_cause_totals_by_month, R.DELAY_CAUSE_TOTALS_BY_MONTH_SQL),
    (R.delay_rate_by_origin_city, R.DELAY_RATE_BY_ORIGIN_CITY_SQL),
    (R.delay_rate_by_carrier, R.DELAY_RATE_BY_CARRIER_SQL),
    (R.delay_rate_by_route, R.DELAY_RATE_BY_ROUTE_SQL),
    (R.delay_rate_by_weekday, R.DELAY_RATE_BY_WEEKDAY_SQL),
    (R.delay_rate_by_month, R.DELAY_RATE_BY_MONTH_SQL),
    (R.delay_rate_by_origin_airport, R.DELAY_RATE_BY_ORIGIN_AIRPORT_SQL),
    (R.delay_rate_by_carrier_month, R.DELAY_RATE_BY_CARRIER_MONTH_SQL),
    (R.delay_rate_by_year_month, R.DELAY_RATE_BY_YEAR_MONTH_SQL),
    (R.delay_rate_by_dep_hour, R.DELAY_RATE_BY_DEP_HOUR_SQL),
    (R.delay_rate_by_carrier_with_zero, R.DELAY_RATE_BY_CARRIER_WITH_ZERO_SQL),
    (R.delay_rate_by_origin_market, R.DELAY_RATE_BY_ORIGIN_MARKET_SQL),
    (R.arrival_delay_rate_by_carrier, R.ARRIVAL_DELAY_RATE_BY_CARRIER_SQL),
    (R.delay_counts_inner_origin, R.DELAY_COUNTS_INNER_ORIGIN_SQL),
    (R.flight_counts_by_origin_city, R.FLIGHT_COUNTS_BY_ORIGIN_CITY_SQL),
    (R.delayed_counts_by_origin_city, R.DELAYED_COUNTS_BY_ORIGIN_CITY_SQL),
    (R.top_delayed_origin_cities, R.TOP_DELAYED_ORIGIN_CITIES_SQL),
    (R.top_delayed_carriers, R.TOP_DELAYED_CARRIERS_SQL),
    (R.top_delayed_routes, R.TOP_DELAYED_ROUTES_SQL),
    (R.delayed_flight_list, R.DELAYED_FLIGHT_LIST_SQL),
    (R.delay_flag_mismatch, R.DELAY_FLAG_MISMATCH_SQL),
    (R.late_loaded_records, R.LATE_LOADED_RECORDS_SQL),
    (R.clean_flight_delays, R.CLEAN_FLIGHT_DELAYS_SQL),
    (R.cleaned_flight_preview, R.CLEANED_FLIGHT_PREVIEW_SQL),
    (R.delay_rate_by_market_route, R.DELAY_RATE_BY_MARKET_ROUTE_SQL),
    (R.carrier_delay_cause_share, R.CARRIER_DELAY_CAUSE_SHARE_SQL),
    (R.storm_airport_days, R.STORM_AIRPORT_DAYS_SQL),
    (R.late_delivery_impact, R.LATE_DELIVERY_IMPACT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(query(spark, base))
    want = rows_of_duck(duck(base), sql)
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_rate_report_order(spark, small_dir):
    rows = R.delay_rate_by_carrier(spark, small_dir).collect()
    counts = [r.delayed_flights for r in rows]
    assert counts == sorted(counts, reverse=True)
    days = [r.DAY_OF_WEEK for r in R.delay_rate_by_weekday(spark, small_dir).collect()]
    assert days == sorted(days)


def test_rate_report_has_one_scan_and_no_join(spark, small_dir):
    plan = R.delay_rate_by_carrier(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_exploration_suite_matches_sql(spark, request, which):
    from punctuality.jobs.exploration import EXPLORATION_REPORT_SUITE_SQL, exploration_report_suite

    base = request.getfixturevalue(which)
    got = rows_of_spark(exploration_report_suite(spark, base))
    ok, msg = same_rows(got, rows_of_duck(duck(base), EXPLORATION_REPORT_SUITE_SQL))
    assert ok, msg


def test_exploration_writes_each_report(spark, small_dir):
    from punctuality.jobs.exploration import run_exploration
    from punctuality.storage import new_run_dir

    out = new_run_dir(spark, "exploration-test")
    run_exploration(spark, f"{small_dir}/flight_records.parquet", out)
    got = rows_of_spark(spark.read.parquet(f"{out}/report_carrier"))
    ok, msg = same_rows(got, rows_of_spark(R.delay_rate_by_carrier(spark, small_dir)))
    assert ok, msg
    weekday = [r.DAY_OF_WEEK for r in spark.read.parquet(f"{out}/report_weekday").collect()]
    assert weekday == sorted(weekday)
    ok, msg = same_rows(
        rows_of_spark(spark.read.parquet(f"{out}/cause_totals")), rows_of_spark(R.delay_cause_totals(spark, small_dir))
    )
    assert ok, msg
    assert spark.table("cleaned_flights").count() == spark.read.parquet(f"{small_dir}/flight_records.parquet").count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cancellation_rate_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    got = rows_of_spark(R.cancellation_rate_by_carrier(spark, base))
    ok, msg = same_rows(got, rows_of_duck(duck(base), R.CANCELLATION_RATE_BY_CARRIER_SQL))
    assert ok, msg
