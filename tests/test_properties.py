"""Property tests on generated rows, against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import rows_of_spark, same_rows
from punctuality.operators.cleaning import clean_delays
from punctuality.operators.reports import delay_rate

ROW = st.tuples(
    st.sampled_from(["A", "B", "b", "A ", None]),
    st.one_of(st.none(), st.sampled_from([-20.0, -1.0, 0.0, 14.0, 15.0, 15.5, 16.0, 200.0]), st.just(math.nan)),
)


def brute(rows, include_zero, null_keys_unmatched):
    delayed, total = defaultdict(int), defaultdict(int)
    for key, delay in rows:
        clean = 0.0 if delay is not None and delay < 0 else delay
        total[key] += 1
        # SQL semantics: NaN compares greater than every number
        if clean is not None and (math.isnan(clean) or clean > 15):
            delayed[key] += 1
    out = []
    for key in total:
        d = delayed[key]
        if d == 0 and not include_zero:
            continue
        if key is None and null_keys_unmatched:
            out.append((key, d, 0, None))
        else:
            out.append((key, d, total[key], d * 100.0 / total[key]))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=30), include_zero=st.booleans(), unmatched=st.booleans())
def test_delay_rate_matches_brute_force(spark, rows, include_zero, unmatched):
    df = spark.createDataFrame(rows, "UNIQUE_CARRIER string, DEP_DELAY double")
    got = rows_of_spark(
        delay_rate(clean_delays(df), ["UNIQUE_CARRIER"], include_zero=include_zero, null_keys_unmatched=unmatched)
    )
    ok, msg = same_rows(got, brute(rows, include_zero, unmatched))
    assert ok, msg
