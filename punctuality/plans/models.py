"""Delay classifiers: fitting, scoring, evaluation and model description.

- Naive Bayes is fitted in closed form with two aggregations over the sparse
  slot arrays (per class: row counts and per-slot sums); no vectors are
  built. Scoring ships the fitted log probabilities to the tasks as a
  constant array (like any broadcast model), so prediction is a map-only pass.
- Decision tree, random forest and logistic regression are stock
  `pyspark.ml` estimators on sparse vectors.
- The best root split is found from grouped counts, without fitting a tree.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.schema import FLIGHT_KEY

# -------------------------------------------------------------- naive Bayes


def naive_bayes_fit(train: DataFrame, size: int, smoothing: float = 1.0, slots: str = "slots",
                    label: str = "label") -> DataFrame:
    """Multinomial naive Bayes parameters with additive smoothing.

    Returns (label, slot, log_prob): slot -1 holds the class log prior
    ln((n_c + s) / (N + K s)); slot j holds ln((S_cj + s) / (sum_j S_cj + W s)),
    with S_cj the sum of slot j over class-c rows and W the vector width.
    Features must be non-negative.
    """
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    sums = (
        train.select(label, F.explode(slots).alias("s"))
        .groupBy(label, F.col("s.slot").alias("slot"))
        .agg(F.sum("s.value").alias("S"))
    )
    totals = sums.groupBy(label).agg(F.sum("S").alias("T"))
    everything = Window.partitionBy()
    priors = per_class.select(
        label,
        F.lit(-1).alias("slot"),
        (
            F.log(F.col("n_c") + smoothing)
            - F.log(F.sum("n_c").over(everything) + F.count(F.lit(1)).over(everything) * smoothing)
        ).alias("log_prob"),
    )
    grid = per_class.select(label, F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("slot")) if size > 0 else None
    if grid is None:
        return priors
    probs = (
        grid.join(sums, [label, "slot"], "left")
        .join(totals, [label], "left")
        .select(
            label,
            "slot",
            (
                F.log(F.coalesce(F.col("S"), F.lit(0.0)) + smoothing)
                - F.log(F.coalesce(F.col("T"), F.lit(0.0)) + size * smoothing)
            ).alias("log_prob"),
        )
    )
    return priors.unionByName(probs)


class NaiveBayesModel:
    """Fitted class priors and slot log probabilities, small enough to ship to every task."""

    def __init__(self, params: DataFrame, size: int, label: str = "label"):
        rows = params.orderBy(label, "slot").collect()
        self.size = size
        self.classes: list[float] = sorted({float(r[label]) for r in rows})
        self.prior = {float(r[label]): r["log_prob"] for r in rows if r["slot"] == -1}
        self.theta: dict[float, list[float]] = {c: [0.0] * size for c in self.classes}
        for r in rows:
            if r["slot"] >= 0:
                self.theta[float(r[label])][r["slot"]] = r["log_prob"]

    def _constant(self, values: list[float]) -> Column:
        # Folded to one array literal at planning time.
        return F.from_json(F.lit(json.dumps(values)), T.ArrayType(T.DoubleType()))

    def scores(self, slots: str = "slots") -> list[Column]:
        """Per class: log prior plus the sum of value * log probability over the row's slots."""

        def add_slot(theta: Column):
            return lambda acc, x: acc + x["value"] * F.element_at(theta, x["slot"] + 1)

        return [
            F.aggregate(slots, F.lit(self.prior[c]), add_slot(self._constant(self.theta[c]))) for c in self.classes
        ]

    def predict(self, df: DataFrame, slots: str = "slots") -> DataFrame:
        """Add `prediction` (highest score, smaller label on a tie) and `probability_delayed`.

        `probability_delayed` is the softmax probability of class 1.0 (0.0 when
        that class was never seen). A model fitted on no rows predicts NULL.
        """
        if not self.classes:
            return df.withColumn("prediction", F.lit(None).cast("double")).withColumn("probability_delayed", F.lit(0.0))
        scored = df.withColumn("_scores", F.array(*self.scores(slots)))
        best = F.lit(self.classes[0])
        best_score = F.col("_scores")[0]
        for i, c in enumerate(self.classes[1:], start=1):
            better = F.col("_scores")[i] > best_score
            best = F.when(better, F.lit(c)).otherwise(best)
            best_score = F.greatest(best_score, F.col("_scores")[i])
        top = F.array_max("_scores")
        denom = F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - top))
        if 1.0 in self.classes:
            prob = F.exp(F.col("_scores")[self.classes.index(1.0)] - top) / denom
        else:
            prob = F.lit(0.0)
        return scored.withColumn("prediction", best.cast("double")).withColumn("probability_delayed", prob).drop(
            "_scores"
        )


# ----------------------------------------------------------- pyspark.ml fits


def fit_decision_tree(train: DataFrame, label: str = "indexed_label", max_depth: int = 5, max_bins: int = 32,
                      seed: int = 1234, weight: str | None = None):
    from pyspark.ml.classification import DecisionTreeClassifier

    return DecisionTreeClassifier(
        labelCol=label, featuresCol="features", maxDepth=max_depth, maxBins=max_bins, impurity="gini",
        minInstancesPerNode=1, minInfoGain=0.0, seed=seed, weightCol=weight,
    ).fit(train)


def fit_random_forest(train: DataFrame, label: str = "indexed_label", num_trees: int = 10, max_depth: int = 5,
                      max_bins: int = 32, seed: int = 1234, weight: str | None = None):
    from pyspark.ml.classification import RandomForestClassifier

    return RandomForestClassifier(
        labelCol=label, featuresCol="features", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        impurity="gini", featureSubsetStrategy="auto", bootstrap=True, subsamplingRate=1.0, seed=seed,
        weightCol=weight,
    ).fit(train)


def fit_logistic(train: DataFrame, label: str = "label", max_iter: int = 10, reg: float = 0.3,
                 l1_ratio: float = 0.8):
    """Elastic-net logistic regression on standardised features.

    At the default penalty (0.3, 80% L1) the L1 part outweighs every slot's
    gradient unless a slot correlates with the label above about 0.48, so the
    model usually keeps only the intercept and predicts the majority class;
    pass a smaller `reg` to learn from weaker signals.
    """
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(
        labelCol=label, featuresCol="features", maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio,
        standardization=True, fitIntercept=True, threshold=0.5, tol=1e-6,
    ).fit(train)


def class_probability(col: str, index: int) -> Column:
    """Element `index` of a probability vector column."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[index]


def coefficients_table(spark, model) -> DataFrame:
    """Intercept (slot -1) and the non-zero coefficients of a logistic model; no rows without a model."""
    if model is None:
        return spark.createDataFrame([], "slot int, coefficient double")
    coef = model.coefficients
    rows = [(-1, float(model.intercept))]
    if hasattr(coef, "indices"):
        rows += [(int(i), float(v)) for i, v in zip(coef.indices, coef.values) if v != 0.0]
    else:
        rows += [(int(i), float(v)) for i, v in enumerate(coef.toArray()) if v != 0.0]
    return spark.createDataFrame(rows, "slot int, coefficient double")


NODE_SCHEMA = (
    "tree int, node int, prediction double, impurity double, gain double, rows long, left_child int, right_child int, "
    "split_slot int, threshold double, left_categories array<double>, is_leaf boolean"
)


def tree_nodes(spark, model, path: str) -> DataFrame:
    """The fitted tree(s) as a node table, from the model's saved form.

    One row per node: tree (0 for a single tree), node id, prediction,
    impurity, gain, row count (weighted), children (-1 at a leaf), split slot and
    threshold (or category set), and whether the node is a leaf.
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    node = "nodeData" if "nodeData" in data.columns else None
    nodes = data.select(F.col("treeID").alias("tree"), "nodeData.*") if node else data.select(
        F.lit(0).alias("tree"), "*"
    )
    return nodes.select(
        F.col("tree").cast("int"),
        F.col("id").cast("int").alias("node"),
        "prediction",
        "impurity",
        "gain",
        F.round(F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)).cast("bigint").alias("rows"),
        F.col("leftChild").cast("int").alias("left_child"),
        F.col("rightChild").cast("int").alias("right_child"),
        F.when(F.col("leftChild") < 0, F.lit(None)).otherwise(F.col("split.featureIndex")).cast("int").alias("split_slot"),
        F.when((F.col("leftChild") >= 0) & (F.col("split.numCategories") < 0), F.col("split.leftCategoriesOrThreshold")[0])
        .alias("threshold"),
        F.when(F.col("split.numCategories") >= 0, F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        (F.col("leftChild") < 0).alias("is_leaf"),
    )


# -------------------------------------------------------------- evaluation


def holdout_summary(predictions: DataFrame, model: str, train_rows: int | Column, label: str = "label",
                    prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """One row: model, train_rows, test_rows, accuracy, error, majority_rate.

    `weight` (optional) is a per-row count, for predictions kept once per
    distinct flight. Computed with two small aggregations.
    """
    w = F.col(weight) if weight else F.lit(1)
    per_label = predictions.groupBy(label).agg(
        F.sum(w).alias("n"), F.sum(F.when(F.col(prediction) == F.col(label), w).otherwise(0)).alias("hits")
    )
    summary = per_label.agg(F.sum("n").alias("test_rows"), F.sum("hits").alias("hits"), F.max("n").alias("top"))
    acc = F.try_divide(F.col("hits").cast("double"), F.col("test_rows").cast("double"))
    return summary.select(
        F.lit(model).alias("model"),
        (train_rows if isinstance(train_rows, Column) else F.lit(train_rows)).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("error"),
        F.try_divide(F.col("top").cast("double"), F.col("test_rows").cast("double")).alias("majority_rate"),
    )


# ------------------------------------------------------------ root split


def _gini(n: Column, n1: Column) -> Column:
    p = n1 / n
    return F.when(n > 0, F.lit(1.0) - p * p - (F.lit(1.0) - p) * (F.lit(1.0) - p)).otherwise(F.lit(0.0))


def best_root_split(train: DataFrame, slots: str = "slots", label: str = "label", weight: str | None = None) -> DataFrame:
    """The single (slot, threshold) with the largest Gini gain for a binary 0/1 label.

    Candidates are every slot and every value it takes on training rows except
    its largest; rows with x <= t go left. Counts per (slot, value) come from
    the sparse entries; the zeros of a slot are the remaining rows. Ties go to
    the smaller slot, then the smaller threshold.
    """
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(label)
    # Two numbers: all training rows and those labelled 1.
    tot = train.agg(F.sum(w).alias("N"), F.sum(w * y).alias("N1")).first()
    n_all, n_one = F.lit(float(tot["N"] or 0)), F.lit(float(tot["N1"] or 0))
    entries = train.select(w.alias("w"), y.alias("y"), F.explode(slots).alias("s"))
    per_value = entries.groupBy(F.col("s.slot").alias("slot"), F.col("s.value").alias("value")).agg(
        F.sum("w").cast("double").alias("n"), F.sum(F.col("w") * F.col("y")).cast("double").alias("n1")
    )
    zeros = (
        per_value.groupBy("slot")
        .agg(F.sum("n").alias("nz"), F.sum("n1").alias("nz1"))
        .select("slot", F.lit(0.0).alias("value"), (n_all - F.col("nz")).alias("n"), (n_one - F.col("nz1")).alias("n1"))
        .where(F.col("n") > 0)
    )
    values = per_value.unionByName(zeros)
    order = Window.partitionBy("slot").orderBy("value")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = values.select(
        "slot", "value",
        F.sum("n").over(running).alias("left_n"),
        F.sum("n1").over(running).alias("left_n1"),
        F.lead("value").over(order).alias("next_value"),
    ).where(F.col("next_value").isNotNull())
    right_n = n_all - F.col("left_n")
    right_n1 = n_one - F.col("left_n1")
    gain = _gini(n_all, n_one) - (
        F.col("left_n") / n_all * _gini(F.col("left_n"), F.col("left_n1"))
        + right_n / n_all * _gini(right_n, right_n1)
    )
    scored = cand.select(
        F.col("slot").cast("int"), F.col("value").alias("threshold"), gain.alias("gain"),
        F.col("left_n").cast("bigint").alias("left_rows"), right_n.cast("bigint").alias("right_rows"),
    )
    # Round away float noise so mathematically equal gains tie and the stated tie rule decides.
    return scored.orderBy(F.round("gain", 12).desc(), "slot", "threshold").limit(1)
