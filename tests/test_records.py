"""Record maintenance and sketch queries."""

from __future__ import annotations

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from punctuality.jobs import records as J
from punctuality.operators.flight_table import merge_revisions, read_flight_table, write_flight_table
from punctuality.operators.records import dedupe_flights
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir

CASES = [
    (J.dedupe_flight_records, J.DEDUPE_FLIGHT_RECORDS_SQL),
    (J.apply_flight_revisions, J.APPLY_FLIGHT_REVISIONS_SQL),
    (J.latest_schedule_version, J.LATEST_SCHEDULE_VERSION_SQL),
    (J.flight_record_validation, J.FLIGHT_RECORD_VALIDATION_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    ok, msg = same_rows(rows_of_spark(query(spark, base)), rows_of_duck(duck(base), sql))
    assert ok, msg


def test_merge_is_idempotent(spark, odd_dir):
    path = f"{new_run_dir(spark, 'merge-test')}/flights"
    write_flight_table(dedupe_flights(load(spark, odd_dir, "flight_records")), path)
    revisions = load(spark, odd_dir, "flight_revisions")
    merge_revisions(spark, path, revisions)
    once = rows_of_spark(read_flight_table(spark, path))
    merge_revisions(spark, path, revisions)
    twice = rows_of_spark(read_flight_table(spark, path))
    ok, msg = same_rows(once, twice)
    assert ok, msg


def test_merge_ignores_revision_order(spark, small_dir):
    revisions = load(spark, small_dir, "flight_revisions")
    path_a = f"{new_run_dir(spark, 'merge-order')}/flights"
    path_b = f"{new_run_dir(spark, 'merge-order')}/flights"
    base = dedupe_flights(load(spark, small_dir, "flight_records"))
    write_flight_table(base, path_a)
    write_flight_table(base, path_b)
    merge_revisions(spark, path_a, revisions)
    # apply in two halves, later revisions first
    late = revisions.where("REVISION_ID % 2 = 0")
    early = revisions.where("REVISION_ID % 2 = 1")
    merge_revisions(spark, path_b, late)
    merge_revisions(spark, path_b, early.unionByName(late))
    ok, msg = same_rows(rows_of_spark(read_flight_table(spark, path_a)), rows_of_spark(read_flight_table(spark, path_b)))
    assert ok, msg


def test_percentiles_within_rank_bounds(spark, odd_dir):
    got = {r.UNIQUE_CARRIER: r for r in J.approx_delay_percentiles_by_carrier(spark, odd_dir).collect()}
    con = duck(odd_dir)
    rows = con.execute(
        "SELECT UNIQUE_CARRIER, list(CASE WHEN DEP_DELAY < 0 THEN 0.0 ELSE DEP_DELAY END ORDER BY DEP_DELAY) "
        "FROM flight_records WHERE DEP_DELAY IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(rows) == len(got)
    for carrier, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[carrier]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (carrier, q, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (carrier, q, v)


def test_distinct_routes_close_to_exact(spark, odd_dir):
    got = {r.UNIQUE_CARRIER: r for r in J.approx_distinct_routes_by_carrier(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        "SELECT UNIQUE_CARRIER, count(DISTINCT (ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID)) FILTER "
        "(WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL), count(*) FROM flight_records GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for carrier, routes, flights in exact:
        assert got[carrier].flights == flights
        assert abs(got[carrier].routes_estimate - routes) <= 0.05 * routes


def test_sampled_rate_close_for_large_carriers(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = {r.UNIQUE_CARRIER: r for r in J.sampled_delay_rate_by_carrier(spark, base).collect()}
    exact = duck(base).execute(
        "SELECT UNIQUE_CARRIER, count(*), 100.0 * count(*) FILTER (WHERE DEP_DELAY > 15) / count(*) "
        "FROM flight_records GROUP BY 1"
    ).fetchall()
    checked = 0
    for carrier, n, pct in exact:
        if n >= 10_000:
            checked += 1
            assert abs(got[carrier].est_delayed_pct - pct) <= 1.5
            assert abs(got[carrier].sampled_rows - 0.1 * n) < 0.02 * n
    assert checked >= 1
