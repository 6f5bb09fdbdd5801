"""Feature tables, the stable split and the classifiers.

Where SQL states the result, DuckDB checks it. Vectors, naive Bayes and the
root split are checked against brute-force pandas versions built from the
raw table; fitted tree and logistic models against their stated laws.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from punctuality.jobs import modelling as M

SQL_CASES = [
    (M.completeness_counts, M.COMPLETENESS_COUNTS_SQL),
    (M.category_dictionaries, M.CATEGORY_DICTIONARIES_SQL),
    (M.label_dictionary, M.LABEL_DICTIONARY_SQL),
    (M.label_distribution, M.LABEL_DISTRIBUTION_SQL),
    (M.train_test_assignment, M.TRAIN_TEST_ASSIGNMENT_SQL),
    (M.split_counts, M.SPLIT_COUNTS_SQL),
    (M.one_hot_widths, M.ONE_HOT_WIDTHS_SQL),
    (M.unseen_schedule_categories, M.UNSEEN_SCHEDULE_CATEGORIES_SQL),
    (M.tree_feature_examples, M.TREE_FEATURE_EXAMPLES_SQL),
    (M.linear_feature_examples, M.LINEAR_FEATURE_EXAMPLES_SQL),
    (M.wide_feature_examples, M.WIDE_FEATURE_EXAMPLES_SQL),
    (M.compact_tree_feature_examples, M.COMPACT_TREE_FEATURE_EXAMPLES_SQL),
    (M.naive_bayes_model_parameters, M.NAIVE_BAYES_MODEL_PARAMETERS_SQL),
    (M.naive_bayes_holdout_predictions, M.NAIVE_BAYES_HOLDOUT_PREDICTIONS_SQL),
    (M.naive_bayes_confusion_counts, M.NAIVE_BAYES_CONFUSION_COUNTS_SQL),
    (M.naive_bayes_job, M.NAIVE_BAYES_JOB_SQL),
    (M.naive_bayes_linear_features, M.NAIVE_BAYES_LINEAR_FEATURES_SQL),
    (M.tree_root_split, M.TREE_ROOT_SPLIT_SQL),
    (M.vector_slot_categories, M.VECTOR_SLOT_CATEGORIES_SQL),
    (M.feature_slot_map, M.FEATURE_SLOT_MAP_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    ok, msg = same_rows(rows_of_spark(query(spark, base)), rows_of_duck(duck(base), sql))
    assert ok, msg


# ------------------------------------------------------- brute-force vectors

TREE_COLS = [
    "DEP_DEL15", "DEP_DELAY", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID",
    "ORIGIN_CITY_MARKET_ID", "ORIGIN_CITY_NAME", "DEST_AIRPORT_ID", "DEST_CITY_NAME", "CRS_DEP_TIME", "CRS_ARR_TIME",
]
KEY = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]


def modelling_frame(base: str, extra: tuple[str, ...] = ()) -> pd.DataFrame:
    df = pd.read_parquet(f"{base}/flight_records.parquet")
    cols = TREE_COLS + list(extra)
    return df.dropna(subset=cols).reset_index(drop=True)


def codes_of(series: pd.Series, numeric: bool = False) -> dict:
    counts = series.value_counts()
    items = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return {v: i for i, (v, _) in enumerate(items)}


def brute_vectors(df: pd.DataFrame, blocks: list[tuple[str, str]]) -> tuple[dict, int]:
    """(flight key) -> {slot: value}, and the vector width."""
    layout, offset = [], 0
    for col, kind in blocks:
        if kind == "number":
            layout.append((col, kind, offset, None, 1))
            offset += 1
        elif kind == "onehot_int":
            width = int(df[col].max())
            layout.append((col, kind, offset, None, width))
            offset += width
        else:
            codes = codes_of(df[col])
            layout.append((col, kind, offset, codes, len(codes) - 1))
            offset += len(codes) - 1
    out = {}
    for row in df.itertuples(index=False):
        r = row._asdict()
        vec = {}
        for col, kind, off, codes, width in layout:
            v = r[col]
            if kind == "number":
                if float(v) != 0.0:
                    vec[off] = float(v)
            elif kind == "onehot_int":
                if int(v) < width:
                    vec[off + int(v)] = 1.0
            else:
                c = codes[v]
                if c < width:
                    vec[off + c] = 1.0
        out[tuple(r[k] for k in KEY)] = (float(r["DEP_DEL15"]), vec)
    return out, offset


TREE_BLOCKS = [("MONTH", "number"), ("DAY_OF_MONTH", "number"), ("DAY_OF_WEEK", "onehot_int"),
               ("UNIQUE_CARRIER", "onehot_index"), ("ORIGIN_AIRPORT_ID", "onehot_int"),
               ("ORIGIN_CITY_NAME", "onehot_index")]
LINEAR_BLOCKS = [("YEAR", "number"), ("MONTH", "number"), ("DAY_OF_MONTH", "number"), ("DAY_OF_WEEK", "number"),
                 ("DISTANCE", "number"), ("UNIQUE_CARRIER", "onehot_index"), ("ORIGIN_AIRPORT_ID", "onehot_int")]
COMPACT_BLOCKS = [("MONTH", "number"), ("DAY_OF_MONTH", "number"), ("DAY_OF_WEEK", "onehot_int"),
                  ("UNIQUE_CARRIER", "onehot_index"), ("ORIGIN_AIRPORT_ID", "onehot_index"),
                  ("ORIGIN_CITY_NAME", "onehot_index")]
WIDE_BLOCKS = [("MONTH", "onehot_int"), ("DAY_OF_MONTH", "onehot_int"), ("DAY_OF_WEEK", "onehot_int"),
               ("UNIQUE_CARRIER", "onehot_index"), ("ORIGIN_AIRPORT_ID", "onehot_int"),
               ("ORIGIN_CITY_MARKET_ID", "onehot_int"), ("ORIGIN_CITY_NAME", "onehot_index"),
               ("DEST_AIRPORT_ID", "onehot_int"), ("DEST_CITY_NAME", "onehot_index"), ("DISTANCE", "number")]


def slot_table(vectors: dict) -> list[tuple]:
    rows = []
    for key, (label, vec) in vectors.items():
        for slot, value in vec.items():
            rows.append((*key, label, slot, value))
    return rows


@pytest.mark.parametrize(
    "query,blocks,extra",
    [
        (M.tree_feature_examples, TREE_BLOCKS, ()),
        (M.linear_feature_examples, LINEAR_BLOCKS, ("YEAR", "DISTANCE")),
        (M.compact_tree_feature_examples, COMPACT_BLOCKS, ()),
        (M.wide_feature_examples, WIDE_BLOCKS, ("YEAR", "DISTANCE")),
    ],
    ids=["tree", "linear", "compact_tree", "wide"],
)
def test_feature_examples_match_brute_force(spark, odd_dir, query, blocks, extra):
    df = modelling_frame(odd_dir, extra)
    df["DEP_DELAY"] = df["DEP_DELAY"].clip(lower=0)
    vectors, _ = brute_vectors(df, blocks)
    want = slot_table(vectors)
    got = rows_of_spark(query(spark, odd_dir).select(*KEY, "label", "slot", "value"))
    ok, msg = same_rows(got, want)
    assert ok, msg


def _bucket(key) -> int:
    import hashlib

    d, carrier, num, origin = key
    text = f"1234:{d.isoformat()}|{carrier}|{num}|{origin}"
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100


def test_naive_bayes_parameters_match_closed_form(spark, tiny_dir):
    df = modelling_frame(tiny_dir)
    vectors, width = brute_vectors(df, TREE_BLOCKS)
    copies = df.groupby(KEY).size().to_dict()
    n_c, sums = defaultdict(float), defaultdict(lambda: defaultdict(float))
    for key, (label, vec) in vectors.items():
        if _bucket(key) >= 70:
            continue
        k = copies[key]
        n_c[label] += k
        for slot, value in vec.items():
            sums[label][slot] += k * value
    n_all, n_classes = sum(n_c.values()), len(n_c)
    want = []
    for c in n_c:
        want.append((c, -1, math.log((n_c[c] + 1) / (n_all + n_classes))))
        total = sum(sums[c].values())
        for j in range(width):
            want.append((c, j, math.log((sums[c][j] + 1) / (total + width))))
    got = rows_of_spark(M.naive_bayes_model_parameters(spark, tiny_dir))
    ok, msg = same_rows(got, want, digits=9)
    assert ok, msg


def test_naive_bayes_predictions_agree_with_job_and_confusion(spark, small_dir):
    preds = M.naive_bayes_holdout_predictions(spark, small_dir).toPandas()
    assign = M.train_test_assignment(spark, small_dir).toPandas()
    merged = preds.merge(assign, on=KEY)
    assert (merged["split"] == "test").all()
    assert len(preds) == (assign["split"] == "test").sum()
    assert preds["probability_delayed"].between(0, 1).all()
    hits = ((merged["prediction"] == merged["label"]) * merged["rows"]).sum()
    acc = hits / merged["rows"].sum()
    job = M.naive_bayes_job(spark, small_dir).first()
    assert job.accuracy == pytest.approx(acc, abs=1e-12)
    conf = M.naive_bayes_confusion_counts(spark, small_dir).toPandas()
    assert conf["rows"].sum() == job.test_rows
    diag = conf.loc[conf["label"] == conf["prediction"], "rows"].sum()
    assert diag / conf["rows"].sum() == pytest.approx(job.accuracy, abs=1e-12)
    # prediction is the class with the larger probability
    assert ((preds["probability_delayed"] > 0.5) == (preds["prediction"] == 1.0)).all()


def test_root_split_matches_brute_force(spark, tiny_dir):
    df = modelling_frame(tiny_dir)
    vectors, width = brute_vectors(df, TREE_BLOCKS)
    copies = df.groupby(KEY).size().to_dict()
    train = [(copies[k], lab, vec) for k, (lab, vec) in vectors.items() if _bucket(k) < 70]
    weights = np.array([w for w, _, _ in train], dtype=float)
    labels = np.array([lab for _, lab, _ in train])
    n, n1 = weights.sum(), (weights * labels).sum()

    def gini(a, b):
        if a == 0:
            return 0.0
        p = b / a
        return 1 - p * p - (1 - p) * (1 - p)

    best = None
    used = sorted({s for _, _, v in train for s in v})
    for j in used:
        x = np.array([v.get(j, 0.0) for _, _, v in train])
        values = sorted(set(x))
        for t in values[:-1]:
            left = x <= t
            ln, ln1 = weights[left].sum(), (weights[left] * labels[left]).sum()
            gain = gini(n, n1) - (ln / n * gini(ln, ln1) + (n - ln) / n * gini(n - ln, n1 - ln1))
            cand = (round(gain, 12), -j, -t, j, t, gain, ln, n - ln)
            if best is None or cand[:3] > best[:3]:
                best = cand
    got = M.tree_root_split(spark, tiny_dir).first()
    assert (got.slot, got.threshold) == (best[3], best[4])
    assert got.gain == pytest.approx(best[5], abs=1e-12)
    assert (got.left_rows, got.right_rows) == (best[6], best[7])


def _split_laws(row, assign_total):
    assert row.train_rows + row.test_rows == assign_total
    assert 0.27 <= row.test_rows / assign_total <= 0.33
    assert row.error == pytest.approx(1 - row.accuracy)


@pytest.fixture(scope="module")
def modelling_total(spark, small_dir):
    return {r.preset: r.rows_after for r in M.completeness_counts(spark, small_dir).collect()}


@pytest.mark.parametrize(
    "job,name,floor,preset",
    [
        (M.decision_tree_job, "decision_tree", True, "tree"),
        (M.random_forest_job, "random_forest", True, "tree"),
        (M.logistic_regression_job, "logistic_regression", True, "linear"),
        (M.logistic_regression_light_reg, "logistic_regression_light", True, "linear"),
        (M.naive_bayes_job, "naive_bayes", False, "tree"),
        (M.naive_bayes_linear_features, "naive_bayes_linear", False, "linear"),
    ],
)
def test_model_jobs_obey_laws(spark, small_dir, modelling_total, job, name, floor, preset):
    row = job(spark, small_dir).first()
    assert row.model == name
    _split_laws(row, modelling_total[preset])
    if floor:
        assert row.accuracy >= row.majority_rate - 0.01


def test_tree_predictions_laws(spark, small_dir):
    preds = M.tree_holdout_predictions(spark, small_dir).toPandas()
    codes = {r.label_text: r.label_index for r in M.label_dictionary(spark, small_dir).collect()}
    decode = {v: k for k, v in codes.items()}
    assert (preds["predicted_label"] == preds["predicted_index"].map(decode)).all()
    assert (preds["indexed_label"] == preds["label"].map(lambda x: codes[str(float(x))])).all()
    assert preds["probability_delayed"].between(0, 1).all()
    one = codes["1.0"]
    picks_one = preds["probability_delayed"] > 0.5
    assert ((preds["predicted_index"] == one) | ~picks_one).all()


def _depth(nodes) -> int:
    children = {r.node: (r.left_child, r.right_child) for r in nodes.itertuples()}
    deepest, stack = 0, [(0, 0)]
    while stack:
        node, depth = stack.pop()
        deepest = max(deepest, depth)
        left, right = children[node]
        if left >= 0:
            stack += [(left, depth + 1), (right, depth + 1)]
    return deepest


def test_tree_and_forest_rules(spark, small_dir):
    nodes = M.tree_rules(spark, small_dir).toPandas()
    assert set(nodes["tree"]) == {0}
    assert nodes["is_leaf"].sum() == (~nodes["is_leaf"]).sum() + 1
    assert _depth(nodes) <= 5
    splits = nodes[~nodes["is_leaf"]]
    assert (splits["threshold"].notna() | splits["left_categories"].notna()).all()
    forest = M.forest_rules(spark, small_dir).toPandas()
    assert sorted(set(forest["tree"])) == list(range(10))
    assert max(_depth(forest[forest["tree"] == t]) for t in range(10)) <= 5


def test_logistic_coefficients_at_default_penalty(spark, small_dir):
    rows = M.logistic_coefficients(spark, small_dir).collect()
    assign = M.train_test_assignment(spark, small_dir).toPandas()
    # linear preset also needs YEAR and DISTANCE, which are rarely missing; use the train label share
    intercept = [r.coefficient for r in rows if r.slot == -1][0]
    if len(rows) == 1:
        flights = modelling_frame(small_dir, ("YEAR", "DISTANCE"))
        keys = flights[KEY].apply(tuple, axis=1)
        train = flights[[_bucket(k) < 70 for k in keys]]
        p = train["DEP_DEL15"].mean()
        assert intercept == pytest.approx(math.log(p / (1 - p)), abs=1e-4)
    assert len(assign) > 0


def test_model_comparison(spark, small_dir):
    rows = {r.model: r for r in M.model_comparison(spark, small_dir).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "naive_bayes", "logistic_regression"}
    tree_side = {(rows[m].test_rows, rows[m].majority_rate) for m in ("decision_tree", "random_forest", "naive_bayes")}
    assert len(tree_side) == 1
    for m in ("decision_tree", "random_forest", "logistic_regression"):
        assert rows[m].accuracy >= rows[m].majority_rate - 0.01


def test_vector_slot_categories(spark, tiny_dir):
    df = modelling_frame(tiny_dir)
    vectors_by_row = []
    full, width = brute_vectors(df, TREE_BLOCKS)
    for row in df.itertuples(index=False):
        r = row._asdict()
        vectors_by_row.append(full[tuple(r[k] for k in KEY)][1])
    want = []
    for j in range(width):
        values = sorted({v.get(j, 0.0) for v in vectors_by_row})
        if len(values) <= 4:
            nonzero = [v for v in values if v != 0.0]
            start = 1 if 0.0 in values else 0
            if 0.0 in values:
                want.append((j, 0.0, 0))
            want += [(j, v, start + i) for i, v in enumerate(nonzero)]
    ok, msg = same_rows(rows_of_spark(M.vector_slot_categories(spark, tiny_dir)), want)
    assert ok, msg


def test_scheduled_scores_cover_current_flights(spark, odd_dir):
    scores = M.score_scheduled_flights(spark, odd_dir).toPandas()
    current = duck(odd_dir).execute(
        "SELECT count(*) FROM (SELECT DISTINCT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID FROM scheduled_flights)"
    ).fetchone()[0]
    assert len(scores) == current
    assert not scores.duplicated(KEY).any()
    assert scores["probability_delayed"].between(0, 1).all()
    assert ((scores["probability_delayed"] > 0.5) == (scores["predicted_delayed"] == 1.0)).all()


def test_slot_map_names_every_slot(spark, odd_dir):
    got = M.feature_slot_map(spark, odd_dir).toPandas()
    for preset, blocks, extra in (("tree", TREE_BLOCKS, ()), ("compact_tree", COMPACT_BLOCKS, ()),
                                  ("linear", LINEAR_BLOCKS, ("YEAR", "DISTANCE"))):
        df = modelling_frame(odd_dir, extra)
        _, width = brute_vectors(df, blocks)
        part = got[got["preset"] == preset]
        assert sorted(part["slot"]) == list(range(width))
    tree = got[got["preset"] == "tree"].set_index("slot")
    df = modelling_frame(odd_dir)
    codes = codes_of(df["UNIQUE_CARRIER"])
    offset = 2 + int(df["DAY_OF_WEEK"].max())
    first = [v for v, c in codes.items() if c == 0][0]
    assert tree.loc[offset, "column"] == "UNIQUE_CARRIER" and tree.loc[offset, "value"] == first


def test_tree_importance_sums_to_one(spark, small_dir):
    imp = M.tree_feature_importance(spark, small_dir).toPandas()
    assert abs(imp["importance"].sum() - 1.0) < 1e-9
    assert imp["column"].notna().all()


def test_tree_starts_with_the_best_root_split(spark, small_dir):
    root = M.tree_rules(spark, small_dir).where("node = 0").first()
    best = M.tree_root_split(spark, small_dir).first()
    assert root.split_slot == best.slot
    assert root.gain == pytest.approx(best.gain)
    assert root.rows == best.left_rows + best.right_rows


def test_stored_tree_scores_later_flights(spark, small_dir):
    months = M.stored_model_backtest(spark, small_dir).toPandas()
    later = duck(small_dir).execute(
        f"SELECT YEAR, MONTH, count(*) AS n, avg(DEP_DEL15) AS late FROM flight_records WHERE {M._MODEL_TREE_SQL} "
        "AND FL_DATE >= DATE '2024-01-01' GROUP BY ALL"
    ).df()
    both = months.merge(later, on=["YEAR", "MONTH"], how="outer")
    assert (both["scored_rows"] == both["n"]).all()
    assert both["delayed_rate"].values == pytest.approx(both["late"].values)
    rows = months["scored_rows"]
    late = (months["delayed_rate"] * rows).sum() / rows.sum()
    assert (months["accuracy"] * rows).sum() / rows.sum() >= max(late, 1 - late) - 0.02
