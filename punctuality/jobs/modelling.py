"""Modelling jobs: feature tables, the stable split, and the four delay classifiers.

Every job starts from the flight table, keeps the complete modelling rows of
its feature set (repeated rows stay), fits dictionaries and encoders on all of
them before splitting, and splits by a hash of the flight key. Jobs write
their examples, predictions, model descriptions and summaries as tables
under a fresh run folder, and return what they wrote.

Tree models (decision tree, forest, scheduled-flight scoring) are trained on
counted combinations of feature values, see `plans.delay_trees`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators.cleaning import completeness_counts as count_complete
from punctuality.operators.cleaning import modelling_rows
from punctuality.operators.layout import spread
from punctuality.operators.records import latest_schedule
from punctuality.plans import features as FT
from punctuality.plans.delay_trees import FEATURES, DelayTrees, count_combinations, fit_delay_trees
from punctuality.plans.models import (
    NaiveBayesModel,
    best_root_split,
    class_probability,
    coefficients_table,
    fit_logistic,
    holdout_summary,
    naive_bayes_fit,
)
from punctuality.plans.split import assignment, label_balance, split_sizes, with_split
from punctuality.schema import FLIGHT_KEY, LABEL, MODEL_COLUMNS
from punctuality.sources.tables import load
from punctuality.storage import new_run_dir

_MODEL_TREE_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (" AND NOT isnan(" + c + ")" if c in ("DEP_DEL15", "DEP_DELAY") else "")
    for c in MODEL_COLUMNS["tree"]
)
# Modelling rows of the tree feature set, as SQL.
_MODEL_ROWS_CTE = (
    "WITH m AS (SELECT * REPLACE (CASE WHEN DEP_DELAY < 0 THEN 0.0 ELSE DEP_DELAY END AS DEP_DELAY) "
    f"FROM flight_records WHERE {_MODEL_TREE_SQL})"
)
_BUCKET_SQL = (
    "CAST(('0x' || substr(md5('1234:' || strftime(FL_DATE, '%Y-%m-%d') || '|' || UNIQUE_CARRIER || '|' || "
    "CAST(FL_NUM AS VARCHAR) || '|' || CAST(ORIGIN_AIRPORT_ID AS VARCHAR)), 1, 8)) AS BIGINT) % 100"
)
COMPLETENESS_COUNTS_SQL = (
    "SELECT 'tree' AS preset, count(*) AS rows_before, count(*) FILTER (WHERE "
    + _MODEL_TREE_SQL
    + ") AS rows_after FROM flight_records UNION ALL SELECT 'linear', count(*), count(*) FILTER (WHERE "
    + _MODEL_TREE_SQL
    + " AND YEAR IS NOT NULL AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE)) FROM flight_records"
)
CATEGORY_DICTIONARIES_SQL = (
    f"{_MODEL_ROWS_CTE}, v AS ("
    "SELECT 'UNIQUE_CARRIER' AS \"column\", UNIQUE_CARRIER AS value FROM m UNION ALL "
    "SELECT 'ORIGIN_CITY_NAME', ORIGIN_CITY_NAME FROM m UNION ALL "
    "SELECT 'DEST_CITY_NAME', DEST_CITY_NAME FROM m), c AS (SELECT \"column\", value, count(*) AS rows FROM v GROUP BY 1, 2) "
    "SELECT \"column\", value, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY rows DESC, value ASC) - 1 AS INTEGER) "
    "AS code, rows FROM c"
)
LABEL_DICTIONARY_SQL = (
    f"{_MODEL_ROWS_CTE}, c AS (SELECT CASE WHEN DEP_DEL15 = 1 THEN '1.0' ELSE '0.0' END AS label_text, count(*) AS rows "
    "FROM m GROUP BY 1) SELECT label_text, CAST(row_number() OVER (ORDER BY rows DESC, label_text) - 1 AS DOUBLE) "
    "AS label_index, rows FROM c"
)
LABEL_DISTRIBUTION_SQL = (
    f"{_MODEL_ROWS_CTE} SELECT DEP_DEL15, count(*) AS rows, count(*) / (SELECT count(*) FROM m) AS share "
    "FROM m GROUP BY DEP_DEL15"
)
TRAIN_TEST_ASSIGNMENT_SQL = (
    f"{_MODEL_ROWS_CTE} SELECT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, "
    f"CASE WHEN {_BUCKET_SQL} < 70 THEN 'train' ELSE 'test' END AS split, count(*) AS rows "
    "FROM m GROUP BY ALL"
)
SPLIT_COUNTS_SQL = (
    f"{_MODEL_ROWS_CTE} SELECT CASE WHEN {_BUCKET_SQL} < 70 THEN 'train' ELSE 'test' END AS split, count(*) AS rows "
    "FROM m GROUP BY 1"
)
ONE_HOT_WIDTHS_SQL = (
    f"{_MODEL_ROWS_CTE} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) - 1 AS INTEGER) AS width, count(DISTINCT {c}) AS distinct_values FROM m"
        for c in FT.ENCODED_STRINGS
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{c}', CAST(max({c}) AS INTEGER), count(DISTINCT {c}) FROM m" for c in FT.ENCODED_INTEGERS
    )
)
UNSEEN_SCHEDULE_CATEGORIES_SQL = (
    f"{_MODEL_ROWS_CTE}, k AS ("
    + " UNION ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM m" for c in
                     ["UNIQUE_CARRIER", "ORIGIN_CITY_NAME", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"])
    + "), s AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM scheduled_flights" for c in
                         ["UNIQUE_CARRIER", "ORIGIN_CITY_NAME", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"])
    + ") SELECT \"column\", value, count(*) AS rows FROM s WHERE value IS NOT NULL AND (\"column\", value) NOT IN "
    "(SELECT (\"column\", value) FROM k) GROUP BY 1, 2"
)


def feature_examples_sql(preset: str) -> str:
    """SQL stating a feature set's (flight key, label, slot, value) rows from the raw flight table.

    Dictionaries are ranked with window functions, block widths come from
    max / count, and offsets are sums of the earlier widths.
    """
    cols = MODEL_COLUMNS[FT.MODEL_PRESET[preset]]
    doubles = {"DEP_DEL15", "DEP_DELAY", "DISTANCE"}
    filled = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "") for c in cols)
    key = "FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID"
    blocks = FT.PRESETS[preset]
    ctes = [f"m AS (SELECT * FROM flight_records WHERE {filled})"]
    widths, joins, code_cols = [], [], []
    for i, b in enumerate(blocks):
        if b.kind == FT.ONEHOT_INDEX:
            ctes.append(
                f"d{i} AS (SELECT {b.column} AS v, row_number() OVER (ORDER BY count(*) DESC, {b.column}) - 1 AS code "
                f"FROM m GROUP BY {b.column})"
            )
            widths.append(f"(SELECT count(*) - 1 FROM d{i}) AS w{i}")
            joins.append(f"LEFT JOIN d{i} ON m.{b.column} = d{i}.v")
            code_cols.append(f"d{i}.code AS c{i}")
        elif b.kind == FT.ONEHOT_INT:
            widths.append(f"(SELECT max({b.column}) FROM m) AS w{i}")
        else:
            widths.append(f"1 AS w{i}")
    ctes.append("w AS (SELECT " + ", ".join(widths) + ")")
    block_cols = ", ".join(dict.fromkeys(f"m.{b.column}" for b in blocks if b.column not in key))
    select = f"m.FL_DATE, m.UNIQUE_CARRIER, m.FL_NUM, m.ORIGIN_AIRPORT_ID, m.DEP_DEL15 AS label"
    ctes.append(
        f"f AS (SELECT DISTINCT {select}{', ' + block_cols if block_cols else ''}"
        f"{', ' + ', '.join(code_cols) if code_cols else ''} FROM m {' '.join(joins)})"
    )
    parts = []
    for i, b in enumerate(blocks):
        offset = " + ".join([f"w.w{j}" for j in range(i)]) or "0"
        head = f"SELECT {key}, label, CAST({offset} + "
        if b.kind == FT.NUMBER:
            parts.append(f"SELECT {key}, label, CAST({offset} AS INTEGER) AS slot, CAST({b.column} AS DOUBLE) AS value "
                         f"FROM f, w WHERE {b.column} <> 0")
        elif b.kind == FT.ONEHOT_INT:
            parts.append(f"{head}{b.column} AS INTEGER), 1.0 FROM f, w WHERE {b.column} >= 0 AND {b.column} < w.w{i}")
        else:
            parts.append(f"{head}c{i} AS INTEGER), 1.0 FROM f, w WHERE c{i} < w.w{i}")
    return "WITH " + ", ".join(ctes) + " " + " UNION ALL ".join(parts)


def naive_bayes_parameters_sql(preset: str = "tree") -> str:
    """SQL stating the smoothed naive Bayes log priors and slot log probabilities on the training side.

    Training rows are modelling rows whose flight bucket is below 70; copies of
    a flight each count. The width W is the sum of the feature set's block
    widths; every slot 0..W-1 gets a row per class.
    """
    cols = MODEL_COLUMNS[FT.MODEL_PRESET[preset]]
    doubles = {"DEP_DEL15", "DEP_DELAY", "DISTANCE"}
    filled = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "") for c in cols)
    blocks = FT.PRESETS[preset]
    widths = []
    for b in blocks:
        if b.kind == FT.ONEHOT_INDEX:
            widths.append(f"(SELECT count(DISTINCT {b.column}) - 1 FROM m)")
        elif b.kind == FT.ONEHOT_INT:
            widths.append(f"(SELECT max({b.column}) FROM m)")
        else:
            widths.append("1")
    key = "FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID"
    return (
        f"WITH m AS (SELECT * FROM flight_records WHERE {filled}), "
        f"ex AS ({feature_examples_sql(preset)}), "
        f"wd AS (SELECT CAST({' + '.join(widths)} AS BIGINT) AS W), "
        f"t AS (SELECT {key}, DEP_DEL15 AS label, count(*) AS n FROM m WHERE {_BUCKET_SQL} < 70 GROUP BY ALL), "
        "nc AS (SELECT label, sum(n) AS n_c FROM t GROUP BY label), "
        "s AS (SELECT t.label, ex.slot, sum(ex.value * t.n) AS s FROM t JOIN ex USING "
        f"({key}) GROUP BY ALL), "
        "tot AS (SELECT label, sum(s) AS tot FROM s GROUP BY label), "
        "g AS (SELECT label, unnest(range(0, W)) AS slot FROM nc, wd) "
        "SELECT label, -1 AS slot, ln((n_c + 1) / ((SELECT sum(n_c) FROM nc) + (SELECT count(*) FROM nc))) AS log_prob "
        "FROM nc UNION ALL "
        "SELECT g.label, CAST(g.slot AS INTEGER), ln((coalesce(s.s, 0) + 1) / (coalesce(tot.tot, 0) + wd.W)) "
        "FROM g CROSS JOIN wd LEFT JOIN s ON g.label = s.label AND g.slot = s.slot LEFT JOIN tot ON g.label = tot.label"
    )


NAIVE_BAYES_MODEL_PARAMETERS_SQL = naive_bayes_parameters_sql("tree")


def naive_bayes_predictions_sql(preset: str = "tree") -> str:
    """SQL stating naive Bayes predictions per held-out flight (bucket 70 and up), with copies as `n`."""
    cols = MODEL_COLUMNS[FT.MODEL_PRESET[preset]]
    doubles = {"DEP_DEL15", "DEP_DELAY", "DISTANCE"}
    filled = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "") for c in cols)
    key = "FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID"
    return (
        f"WITH p AS ({naive_bayes_parameters_sql(preset)}), "
        f"m AS (SELECT * FROM flight_records WHERE {filled}), "
        f"ex AS ({feature_examples_sql(preset)}), "
        f"q AS (SELECT {key}, DEP_DEL15 AS label, count(*) AS n FROM m WHERE {_BUCKET_SQL} >= 70 GROUP BY ALL), "
        "c AS (SELECT label AS cls, log_prob AS prior FROM p WHERE slot = -1), "
        "sc AS (SELECT q.FL_DATE, q.UNIQUE_CARRIER, q.FL_NUM, q.ORIGIN_AIRPORT_ID, c.cls, "
        "c.prior + coalesce(sum(ex.value * p.log_prob), 0) AS score "
        "FROM q CROSS JOIN c LEFT JOIN ex USING (FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID) "
        "LEFT JOIN p ON p.label = c.cls AND p.slot = ex.slot "
        "GROUP BY q.FL_DATE, q.UNIQUE_CARRIER, q.FL_NUM, q.ORIGIN_AIRPORT_ID, c.cls, c.prior), "
        "best AS (SELECT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, "
        "first(cls ORDER BY score DESC, cls ASC) AS prediction, max(score) AS top FROM sc GROUP BY ALL), "
        "pr AS (SELECT sc.FL_DATE, sc.UNIQUE_CARRIER, sc.FL_NUM, sc.ORIGIN_AIRPORT_ID, "
        "coalesce(sum(CASE WHEN sc.cls = 1.0 THEN exp(sc.score - b.top) END), 0) / sum(exp(sc.score - b.top)) AS prob "
        "FROM sc JOIN best b USING (FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID) GROUP BY ALL) "
        "SELECT q.FL_DATE, q.UNIQUE_CARRIER, q.FL_NUM, q.ORIGIN_AIRPORT_ID, q.label, b.prediction, "
        "pr.prob AS probability_delayed, q.n "
        "FROM q JOIN best b USING (FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID) "
        "JOIN pr USING (FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID)"
    )


def _modelling_ctes(preset: str) -> str:
    cols = MODEL_COLUMNS[FT.MODEL_PRESET[preset]]
    doubles = {"DEP_DEL15", "DEP_DELAY", "DISTANCE"}
    filled = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "") for c in cols)
    widths = []
    for b in FT.PRESETS[preset]:
        if b.kind == FT.ONEHOT_INDEX:
            widths.append(f"(SELECT count(DISTINCT {b.column}) - 1 FROM m)")
        elif b.kind == FT.ONEHOT_INT:
            widths.append(f"(SELECT max({b.column}) FROM m)")
        else:
            widths.append("1")
    return (
        f"m AS (SELECT * FROM flight_records WHERE {filled}), ex AS ({feature_examples_sql(preset)}), "
        f"wd AS (SELECT CAST({' + '.join(widths)} AS BIGINT) AS W), "
        f"cp AS (SELECT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, DEP_DEL15 AS label, count(*) AS n, "
        f"{_BUCKET_SQL} < 70 AS train FROM m GROUP BY ALL)"
    )


def naive_bayes_summary_sql(preset: str, model: str) -> str:
    """SQL stating a naive Bayes job's one-row summary on the stable split."""
    return (
        f"WITH {_modelling_ctes(preset)}, pr AS ({naive_bayes_predictions_sql(preset)}), "
        "lab AS (SELECT label, sum(n) AS k FROM pr GROUP BY label) "
        f"SELECT '{model}' AS model, (SELECT sum(n) FROM cp WHERE train) AS train_rows, sum(n) AS test_rows, "
        "CAST(sum(n) FILTER (WHERE prediction = label) AS DOUBLE) / sum(n) AS accuracy, "
        "1 - CAST(sum(n) FILTER (WHERE prediction = label) AS DOUBLE) / sum(n) AS error, "
        "CAST((SELECT max(k) FROM lab) AS DOUBLE) / sum(n) AS majority_rate FROM pr"
    )


def _gini_sql(n: str, n1: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN 1 - ({n1} / {n}) * ({n1} / {n}) - (1 - {n1} / {n}) * (1 - {n1} / {n}) ELSE 0 END)"


TREE_ROOT_SPLIT_SQL = (
    f"WITH {_modelling_ctes('tree')}, "
    "tot AS (SELECT CAST(sum(n) AS DOUBLE) AS all_n, CAST(sum(n * label) AS DOUBLE) AS all_n1 FROM cp WHERE train), "
    "pv AS (SELECT ex.slot, ex.value, CAST(sum(cp.n) AS DOUBLE) AS n, CAST(sum(cp.n * cp.label) AS DOUBLE) AS n1 "
    "FROM cp JOIN ex USING (FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID) WHERE cp.train GROUP BY ALL), "
    "z AS (SELECT slot, 0.0 AS value, max(all_n) - sum(n) AS n, max(all_n1) - sum(n1) AS n1 FROM pv, tot "
    "GROUP BY slot HAVING max(all_n) - sum(n) > 0), "
    "v AS (SELECT * FROM pv UNION ALL SELECT * FROM z), "
    "c AS (SELECT slot, value, sum(n) OVER w AS ln, sum(n1) OVER w AS ln1, "
    "lead(value) OVER (PARTITION BY slot ORDER BY value) AS nxt FROM v "
    "WINDOW w AS (PARTITION BY slot ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    f"g AS (SELECT slot, value, ln, all_n, {_gini_sql('all_n', 'all_n1')} - (ln / all_n * {_gini_sql('ln', 'ln1')} "
    f"+ (all_n - ln) / all_n * {_gini_sql('(all_n - ln)', '(all_n1 - ln1)')}) AS gain FROM c, tot WHERE nxt IS NOT NULL) "
    "SELECT CAST(slot AS INTEGER) AS slot, value AS threshold, gain, CAST(ln AS BIGINT) AS left_rows, "
    "CAST(all_n - ln AS BIGINT) AS right_rows FROM g ORDER BY round(gain, 12) DESC, slot, value LIMIT 1"
)
VECTOR_SLOT_CATEGORIES_SQL = (
    f"WITH {_modelling_ctes('tree')}, "
    "allrows AS (SELECT sum(n) AS total FROM cp), "
    "nz AS (SELECT ex.slot, ex.value, sum(cp.n) AS k FROM cp JOIN ex USING (FL_DATE, UNIQUE_CARRIER, FL_NUM, "
    "ORIGIN_AIRPORT_ID) GROUP BY ALL), "
    "slots AS (SELECT unnest(range(0, W)) AS slot FROM wd), "
    "st AS (SELECT s.slot, count(nz.value) AS nonzero_values, coalesce(sum(nz.k), 0) < (SELECT total FROM allrows) "
    "AS has_zero FROM slots s LEFT JOIN nz ON s.slot = nz.slot GROUP BY s.slot), "
    "small AS (SELECT * FROM st WHERE nonzero_values + CAST(has_zero AS INTEGER) <= 4) "
    "SELECT CAST(slot AS INTEGER) AS slot, 0.0 AS value, 0 AS code FROM small WHERE has_zero "
    "UNION ALL SELECT CAST(nz.slot AS INTEGER), nz.value, CAST(row_number() OVER (PARTITION BY nz.slot ORDER BY nz.value) "
    "- 1 + CAST(small.has_zero AS INTEGER) AS INTEGER) FROM nz JOIN small ON nz.slot = small.slot"
)


NAIVE_BAYES_HOLDOUT_PREDICTIONS_SQL = (
    "SELECT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_ID, label, prediction, probability_delayed "
    f"FROM ({naive_bayes_predictions_sql('tree')})"
)
NAIVE_BAYES_JOB_SQL = naive_bayes_summary_sql("tree", "naive_bayes")
NAIVE_BAYES_LINEAR_FEATURES_SQL = naive_bayes_summary_sql("linear", "naive_bayes_linear")
NAIVE_BAYES_CONFUSION_COUNTS_SQL = (
    f"SELECT label, prediction, sum(n) AS rows FROM ({naive_bayes_predictions_sql('tree')}) GROUP BY label, prediction"
)
def slot_map_sql(presets: tuple[str, ...] = ("tree", "linear", "wide", "compact_tree")) -> str:
    """SQL stating what each slot of each feature set stands for (preset, slot, column, kind, value)."""
    doubles = {"DEP_DEL15", "DEP_DELAY", "DISTANCE"}
    ctes, parts = [], []
    for p, preset in enumerate(presets):
        cols = MODEL_COLUMNS[FT.MODEL_PRESET[preset]]
        filled = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "") for c in cols)
        ctes.append(f"m{p} AS (SELECT * FROM flight_records WHERE {filled})")
        widths = []
        for i, b in enumerate(FT.PRESETS[preset]):
            if b.kind == FT.ONEHOT_INDEX:
                ctes.append(
                    f"d{p}_{i} AS (SELECT CAST({b.column} AS VARCHAR) AS v, row_number() OVER (ORDER BY count(*) DESC, "
                    f"{b.column}) - 1 AS code FROM m{p} GROUP BY {b.column})"
                )
                widths.append(f"(SELECT count(*) - 1 FROM d{p}_{i}) AS w{i}")
            elif b.kind == FT.ONEHOT_INT:
                widths.append(f"(SELECT max({b.column}) FROM m{p}) AS w{i}")
            else:
                widths.append(f"1 AS w{i}")
        ctes.append(f"w{p} AS (SELECT {', '.join(widths)})")
        for i, b in enumerate(FT.PRESETS[preset]):
            offset = " + ".join([f"w{p}.w{j}" for j in range(i)]) or "0"
            tag = f"'{preset}' AS preset"
            if b.kind == FT.NUMBER:
                parts.append(f"SELECT {tag}, CAST({offset} AS INTEGER) AS slot, '{b.column}' AS \"column\", "
                             f"'{b.kind}' AS kind, CAST(NULL AS VARCHAR) AS value FROM w{p}")
            elif b.kind == FT.ONEHOT_INT:
                parts.append(f"SELECT {tag}, CAST({offset} + r AS INTEGER), '{b.column}', '{b.kind}', CAST(r AS VARCHAR) "
                             f"FROM (SELECT unnest(range(0, w{i})) AS r FROM w{p}) CROSS JOIN w{p}")
            else:
                parts.append(f"SELECT {tag}, CAST({offset} + code AS INTEGER), '{b.column}', '{b.kind}', v "
                             f"FROM d{p}_{i} CROSS JOIN w{p} WHERE code < w{p}.w{i}")
    return "WITH " + ", ".join(ctes) + " " + " UNION ALL ".join(parts)


FEATURE_SLOT_MAP_SQL = slot_map_sql()
TREE_FEATURE_EXAMPLES_SQL = feature_examples_sql("tree")
LINEAR_FEATURE_EXAMPLES_SQL = feature_examples_sql("linear")
WIDE_FEATURE_EXAMPLES_SQL = feature_examples_sql("wide")
COMPACT_TREE_FEATURE_EXAMPLES_SQL = feature_examples_sql("compact_tree")


# ------------------------------------------------------------ preparation


#: Encoded rows that a task keeps, some hundred bytes each.
ROWS_PER_TASK = 500_000


@dataclass
class Examples:
    """Encoded modelling rows of one feature set, with the split and label."""

    encoding: FT.Encoding
    rows: DataFrame  # flight key, label, slots, split (one row per modelling row)

    @property
    def size(self) -> int:
        return self.encoding.size


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "flight_records")


def prepare(spark: SparkSession, base_dir: str, preset: str, keep: bool = False, vectors: bool = False) -> Examples:
    """Modelling rows of `preset`, encoded with dictionaries fitted on all of them, then split.

    With `keep=True` the encoded rows are persisted (memory, spilling to disk)
    because the caller reads them several times; the caller unpersists them.
    With `vectors=True` they also carry `features`, the MLlib vector.
    """
    # Only the key, the label and the feature columns travel on from here.
    needed = list(dict.fromkeys([*FLIGHT_KEY, LABEL, *[b.column for b in FT.PRESETS[preset]]]))
    table = flights(spark, base_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))
    rows = spread(modelling_rows(table, FT.MODEL_PRESET[preset]).select(*needed), tasks)
    if keep:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    enc = FT.fit_encoding(rows, preset)
    encoded = with_split(FT.encode(rows, enc, vectors="features" if vectors else None)).select(
        *FLIGHT_KEY, F.col(LABEL).alias("label"), "slots", *(["features"] if vectors else []), "split"
    )
    if keep:
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
        encoded.count()
        rows.unpersist()
    return Examples(enc, encoded)


def per_flight(scored: DataFrame, *results: str) -> DataFrame:
    """One row per distinct flight with its label and `results`, and `rows`, the number of its copies.

    Copies of a flight are identical, so they have the same results.
    """
    return scored.groupBy(*FLIGHT_KEY, "label", *results).agg(F.count(F.lit(1)).alias("rows"))


# -------------------------------------------------------- feature queries


def build_examples(spark: SparkSession, base_dir: str, preset: str, out_dir: str | None = None) -> DataFrame:
    """Write completeness counts and the labelled examples (sparse slot rows) of a feature set."""
    out_dir = out_dir or new_run_dir(spark, f"examples-{preset}")
    base = flights(spark, base_dir)
    count_complete(base, (FT.MODEL_PRESET[preset],)).write.mode("overwrite").parquet(f"{out_dir}/completeness")
    rows = modelling_rows(base, FT.MODEL_PRESET[preset])
    enc = FT.fit_encoding(rows, preset)
    FT.slot_rows(FT.encode(rows, enc)).write.mode("overwrite").parquet(f"{out_dir}/examples")
    return spark.read.parquet(f"{out_dir}/examples")


def tree_feature_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree feature set as (flight key, label, slot, value) rows."""
    return build_examples(spark, base_dir, "tree")


def linear_feature_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear feature set as (flight key, label, slot, value) rows."""
    return build_examples(spark, base_dir, "linear")


def wide_feature_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide feature set (nine one-hot blocks, then distance; no label) as slot rows."""
    return build_examples(spark, base_dir, "wide")


def compact_tree_feature_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree feature set with airport ids coded by frequency, as slot rows."""
    return build_examples(spark, base_dir, "compact_tree")


def completeness_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after the completeness filter for both feature presets."""
    return count_complete(flights(spark, base_dir))


def category_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency codes of carrier, origin city and destination city on modelling rows."""
    rows = modelling_rows(flights(spark, base_dir), "tree")
    return FT.dictionaries(rows, FT.ENCODED_STRINGS)


def label_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay label's text form, its index (0 = most frequent) and row count."""
    return FT.label_dictionary(modelling_rows(flights(spark, base_dir), "tree"))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share per label value on modelling rows."""
    return label_balance(modelling_rows(flights(spark, base_dir), "tree"))


def one_hot_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width and distinct values of each of the eleven encodings."""
    return FT.one_hot_widths(modelling_rows(flights(spark, base_dir), "tree"))


def train_test_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each modelling flight's side of the stable 70/30 split and its row count."""
    return assignment(modelling_rows(flights(spark, base_dir), "tree"))


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling rows on each side of the stable split."""
    return split_sizes(modelling_rows(flights(spark, base_dir), "tree"))


def vector_slot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree-vector slots with at most four distinct values, recoded as categories."""
    rows = modelling_rows(flights(spark, base_dir), "tree")
    enc = FT.fit_encoding(rows, "tree")
    return FT.slot_categories(FT.encode(rows, enc).select("slots"), enc.size)


def unseen_schedule_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled carriers, cities and airports that the modelling rows never contained."""
    cols = ["UNIQUE_CARRIER", "ORIGIN_CITY_NAME", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]
    known = FT.value_counts(modelling_rows(flights(spark, base_dir), "tree"), cols).select("column", "value")
    scheduled = FT.value_counts(load(spark, base_dir, "scheduled_flights"), cols)
    return scheduled.join(known, ["column", "value"], "left_anti").select("column", "value", "rows")


def feature_slot_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every feature set, what each vector slot stands for (column and value).

    Reads the fitted dictionaries and widths of each set over the modelling
    rows, so tree rules, coefficients and naive Bayes parameters, which name
    slots by number, can be read.
    """
    out = None
    for preset in ("tree", "linear", "wide", "compact_tree"):
        rows = modelling_rows(flights(spark, base_dir), FT.MODEL_PRESET[preset])
        part = FT.slot_map(spark, FT.fit_encoding(rows, preset)).select(F.lit(preset).alias("preset"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- naive Bayes


def _fit_naive_bayes(ex: Examples) -> tuple[DataFrame, NaiveBayesModel]:
    params = naive_bayes_fit(ex.rows.where(F.col("split") == "train"), ex.size)
    return params, NaiveBayesModel(params, ex.size)


def _stored(spark: SparkSession, df: DataFrame, name: str, ex: Examples) -> DataFrame:
    """Write a job's result to a fresh run folder, release the job's cached rows, and read it back."""
    path = f"{new_run_dir(spark, name)}/result"
    df.write.mode("overwrite").parquet(path)
    ex.rows.unpersist()
    ex.encoding.release()
    return spark.read.parquet(path)


def naive_bayes_model_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class log priors (slot -1) and per-slot log probabilities on the tree feature set."""
    ex = prepare(spark, base_dir, "tree", keep=True)
    params = naive_bayes_fit(ex.rows.where(F.col("split") == "train"), ex.size)
    return _stored(spark, params, "naive-bayes-parameters", ex)


def _naive_bayes_predictions(ex: Examples, model: NaiveBayesModel) -> DataFrame:
    return per_flight(model.predict(ex.rows.where(F.col("split") == "test")), "prediction", "probability_delayed")


def naive_bayes_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes prediction and delay probability per held-out flight."""
    ex = prepare(spark, base_dir, "tree", keep=True)
    _, model = _fit_naive_bayes(ex)
    preds = _naive_bayes_predictions(ex, model).select(*FLIGHT_KEY, "label", "prediction", "probability_delayed")
    return _stored(spark, preds, "naive-bayes-predictions", ex)


def naive_bayes_confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows by (true label, predicted label)."""
    ex = prepare(spark, base_dir, "tree", keep=True)
    _, model = _fit_naive_bayes(ex)
    preds = _naive_bayes_predictions(ex, model)
    counts = preds.groupBy("label", "prediction").agg(F.sum("rows").cast("bigint").alias("rows"))
    return _stored(spark, counts, "naive-bayes-confusion", ex)


def _naive_bayes_job(spark: SparkSession, base_dir: str, preset: str, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    ex = prepare(spark, base_dir, preset, keep=True)
    _, model = _fit_naive_bayes(ex)
    preds = _naive_bayes_predictions(ex, model)
    preds.select(*FLIGHT_KEY, "label", "prediction", "probability_delayed", "rows").write.mode("overwrite").parquet(
        f"{out}/predictions"
    )
    train_rows = ex.rows.where(F.col("split") == "train").count()
    written = spark.read.parquet(f"{out}/predictions")
    holdout_summary(written, name, train_rows, weight="rows").write.mode("overwrite").parquet(f"{out}/summary")
    ex.rows.unpersist()
    ex.encoding.release()
    return spark.read.parquet(f"{out}/summary")


def naive_bayes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the tree feature set: hold-out accuracy and error."""
    return _naive_bayes_job(spark, base_dir, "tree", "naive_bayes")


def naive_bayes_linear_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the linear feature set: hold-out accuracy and error."""
    return _naive_bayes_job(spark, base_dir, "linear", "naive_bayes_linear")


# ------------------------------------------------------------- tree models


def tree_rows(flights_df: DataFrame) -> DataFrame:
    """Modelling rows with the flight key, the label and the columns that tree models use."""
    columns = dict.fromkeys([*FLIGHT_KEY, *FEATURES])
    return modelling_rows(flights_df, "tree").select(*columns, F.col(LABEL).alias("label"))


def _fit_trees(spark: SparkSession, base_dir: str, name: str) -> tuple[str, DataFrame, DataFrame, DelayTrees]:
    """The job's folder, its rows with their side of the split, their counted combinations, and the fitted trees."""
    out = new_run_dir(spark, name)
    rows = with_split(tree_rows(flights(spark, base_dir)))
    counts = count_combinations(rows, f"{out}/combinations", "split")
    return out, rows, counts, fit_delay_trees(counts, F.col("split") == "train", forest=name == "random_forest")


def _tree_job(spark: SparkSession, base_dir: str, name: str) -> tuple[str, DataFrame]:
    """Fit a tree or forest on the training side and write predictions, nodes and summary."""
    out, rows, counts, trees = _fit_trees(spark, base_dir, name)
    count_complete(flights(spark, base_dir), ("tree",)).write.parquet(f"{out}/completeness")
    # Rows are scored where they are; only the small result columns are shuffled to join a flight's copies.
    scored = trees.score(rows.where("split = 'test'")).withColumn("indexed_label", trees.indexed("label"))
    results = ["indexed_label", "predicted_index", "predicted_label", "probability_delayed"]
    per_flight(scored, *results).write.parquet(f"{out}/predictions")
    trees.described(spark, f"{out}/model").write.parquet(f"{out}/nodes")
    train_rows = counts.where("split = 'train'").agg(F.sum("rows")).first()[0] or 0
    preds = spark.read.parquet(f"{out}/predictions")
    summary = holdout_summary(preds, name, train_rows, label="indexed_label", prediction="predicted_index", weight="rows")
    summary.write.parquet(f"{out}/summary")
    trees.encoding.release()
    return out, spark.read.parquet(f"{out}/summary")


def decision_tree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree (Gini, depth 5, 32 bins): hold-out accuracy, error and majority rate."""
    return _tree_job(spark, base_dir, "decision_tree")[1]


def random_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-tree random forest: hold-out accuracy, error and majority rate."""
    return _tree_job(spark, base_dir, "random_forest")[1]


def tree_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree predictions per held-out flight, decoded to the label's text form."""
    out, _ = _tree_job(spark, base_dir, "decision_tree")
    return spark.read.parquet(f"{out}/predictions").drop("rows")


def tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision tree's impurity-based importance per slot, with what the slot stands for."""
    out, _, _, trees = _fit_trees(spark, base_dir, "decision_tree")
    weights = trees.model and trees.model.featureImportances
    pairs = [(int(i), float(v)) for i, v in zip(weights.indices, weights.values) if v > 0] if weights else []
    table = spark.createDataFrame(pairs, "slot int, importance double").join(FT.full_slots(spark, trees.encoding), "slot")
    table.select(F.col("full_slot").alias("slot"), "column", "value", "importance").write.parquet(f"{out}/importance")
    trees.encoding.release()
    return spark.read.parquet(f"{out}/importance")


def tree_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted decision tree as a node table."""
    out, _ = _tree_job(spark, base_dir, "decision_tree")
    return spark.read.parquet(f"{out}/nodes")


def forest_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """All trees of the fitted random forest as one node table with a tree number."""
    out, _ = _tree_job(spark, base_dir, "random_forest")
    return spark.read.parquet(f"{out}/nodes")


def tree_root_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best first split (slot, threshold) on the tree feature set's training side.

    The totals and the per-value counts come straight from the training rows;
    the one-row result is stored and returned.
    """
    ex = prepare(spark, base_dir, "tree", keep=True)
    path = f"{new_run_dir(spark, 'root-split')}/split"
    best_root_split(ex.rows.where(F.col("split") == "train")).write.mode("overwrite").parquet(path)
    ex.rows.unpersist()
    ex.encoding.release()
    return spark.read.parquet(path)


# ---------------------------------------------------- logistic regression


def _logistic_job(spark: SparkSession, base_dir: str, name: str, reg: float, max_iter: int) -> DataFrame:
    out = new_run_dir(spark, name)
    base = flights(spark, base_dir)
    count_complete(base, ("linear",)).write.mode("overwrite").parquet(f"{out}/completeness")
    ex = prepare(spark, base_dir, "linear", keep=True, vectors=True)
    data = ex.rows
    train = data.where(F.col("split") == "train")
    split_sizes_df = data.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    split_sizes_df.write.mode("overwrite").parquet(f"{out}/split_counts")
    model = None if train.isEmpty() else fit_logistic(train, reg=reg, max_iter=max_iter)
    test, nothing = data.where(F.col("split") == "test"), F.lit(None).cast("double")
    if model:
        scored = model.transform(test).withColumn("probability_delayed", class_probability("probability", 1))
    else:
        scored = test.withColumn("prediction", nothing).withColumn("probability_delayed", nothing)
    per_flight(scored, "prediction", "probability_delayed").write.mode("overwrite").parquet(f"{out}/predictions")
    train_rows = spark.read.parquet(f"{out}/split_counts").where("split = 'train'").first()
    preds = spark.read.parquet(f"{out}/predictions")
    holdout_summary(preds, name, int(train_rows["rows"]) if train_rows else 0, weight="rows").write.mode(
        "overwrite"
    ).parquet(f"{out}/summary")
    coefficients_table(spark, model).write.mode("overwrite").parquet(f"{out}/coefficients")
    ex.rows.unpersist()
    ex.encoding.release()
    return spark.read.parquet(f"{out}/summary")


def logistic_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net logistic regression (penalty 0.3, 80% L1, 10 iterations) on the linear features."""
    return _logistic_job(spark, base_dir, "logistic_regression", 0.3, 10)


def logistic_regression_light_reg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression with a light penalty (0.01, 100 iterations) on the linear features."""
    return _logistic_job(spark, base_dir, "logistic_regression_light", 0.01, 100)


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and non-zero coefficients of the penalised logistic model on the training side.

    Fitted to convergence (up to 100 iterations) so the reported values are
    the optimum of the penalised loss at the default penalty.
    """
    ex = prepare(spark, base_dir, "linear", keep=True, vectors=True)
    train = ex.rows.where(F.col("split") == "train")
    model = None if train.isEmpty() else fit_logistic(train, max_iter=100)
    return _stored(spark, coefficients_table(spark, model), "logistic-coefficients", ex)


# ------------------------------------------------------------ comparison


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four classifiers on the same stable split: test rows, accuracy, majority rate."""
    parts = [
        decision_tree_job(spark, base_dir),
        random_forest_job(spark, base_dir),
        naive_bayes_job(spark, base_dir),
        logistic_regression_job(spark, base_dir),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = f"{new_run_dir(spark, 'model-comparison')}/results"
    out.select("model", "test_rows", "accuracy", "majority_rate").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- scoring


def store_delay_tree(spark: SparkSession, flights_df: DataFrame, path: str) -> None:
    """Train a tree on all modelling rows of `flights_df` and store it, with all that scoring needs, in a new folder."""
    trees = fit_delay_trees(count_combinations(tree_rows(flights_df), f"{path}/combinations"))
    trees.save(spark, path)
    trees.encoding.release()


def score_schedule(spark: SparkSession, model_path: str, schedule: DataFrame, out_path: str) -> DataFrame:
    """Score the current version of each scheduled flight with a stored tree.

    Unseen carriers, cities or airport ids (or NULLs) leave their one-hot block
    at zero, so every scheduled flight gets a score.
    """
    scored = DelayTrees.load(spark, model_path).score(latest_schedule(schedule))
    late = (F.col("probability_delayed") > 0.5).cast("double")
    scored.select("SCHEDULE_ID", *FLIGHT_KEY, "probability_delayed", late.alias("predicted_delayed")).write.parquet(out_path)
    return spark.read.parquet(out_path)


def score_scheduled_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay predictions for the current version of every published future flight."""
    run = new_run_dir(spark, "schedule-scores")
    store_delay_tree(spark, flights(spark, base_dir), f"{run}/tree")
    return score_schedule(spark, f"{run}/tree", load(spark, base_dir, "scheduled_flights"), f"{run}/predictions")


def backtest(spark: SparkSession, model_path: str, flights_df: DataFrame, out_path: str) -> DataFrame:
    """How well a stored tree predicts the given flights, per month. Writes each flight's prediction to `out_path`."""
    scored = DelayTrees.load(spark, model_path).score(tree_rows(flights_df))
    scored.select(*FLIGHT_KEY, "label", "probability_delayed").write.parquet(out_path)
    late, said = F.col("label") == 1, F.col("probability_delayed") > 0.5
    share = lambda which: F.avg(which.cast("double"))
    return spark.read.parquet(out_path).groupBy(F.year("FL_DATE").alias("YEAR"), F.month("FL_DATE").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("scored_rows"), share(late).alias("delayed_rate"), F.avg("probability_delayed").alias("predicted_rate"),
        share(late == said).alias("accuracy"), F.greatest(share(late), share(~late)).alias("majority_rate"),
    )


def stored_model_backtest(spark: SparkSession, base_dir: str, first_day: str = "2024-01-01") -> DataFrame:
    """Accuracy per month, from `first_day` on, of a tree that was trained on the flights before it and stored.

    The same stored tree also scores the published schedule.
    """
    run = new_run_dir(spark, "backtest")
    history, day = flights(spark, base_dir), F.lit(first_day).cast("date")
    store_delay_tree(spark, history.where(F.col("FL_DATE") < day), f"{run}/tree")
    score_schedule(spark, f"{run}/tree", load(spark, base_dir, "scheduled_flights"), f"{run}/schedule")
    return backtest(spark, f"{run}/tree", history.where(F.col("FL_DATE") >= day), f"{run}/predictions")
