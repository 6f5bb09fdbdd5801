"""Tree models of departure delay: fitted on counted feature combinations, stored, loaded and applied.

Flights that share month, day, weekday, carrier, airport and city have equal
feature vectors. Training reads one weighted row per combination and label, so
its size grows with airports and carriers, not with flights. One-hot slots that
no row sets are left out, since no tree can split on them; `described` gives
the slots their numbers in the full "tree" feature set again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators.layout import dealt
from punctuality.plans import features as FT
from punctuality.plans.models import NODE_SCHEMA, class_probability, fit_decision_tree, fit_random_forest, tree_nodes

PRESET = "present_tree"
FEATURES = [b.column for b in FT.PRESETS[PRESET]]
#: Rows that share a combination's count in a forest, at most. Its bootstrap draws whole rows.
PARTS = 16
#: A draw of so many rows varies by less than a thousandth; with more flights, each row stands for several.
FOREST_ROWS = 4_000_000
#: MLlib keeps four bytes for every slot of a training row; a task gets about this many.
TASK_BYTES = 128 << 20


def count_combinations(rows: DataFrame, path: str, *more: str) -> DataFrame:
    """`rows` (features, `label` and the columns in `more`) counted per combination, stored at `path`."""
    counts = rows.groupBy(*FEATURES, "label", *more).agg(F.count(F.lit(1)).alias("rows"))
    counts.write.parquet(path)
    return rows.sparkSession.read.schema(counts.schema).parquet(path)


@dataclass
class DelayTrees:
    """A fitted tree or forest with the dictionaries, block widths and label codes that it needs.

    Without a row to train on there is no `model`: all predictions are null, and there are no nodes.
    """

    encoding: FT.Encoding
    labels: dict[str, float]
    model: DecisionTreeClassificationModel | RandomForestClassificationModel | None

    def indexed(self, label: str) -> Column:
        """The index of a label (0 for the most frequent one)."""
        return F.coalesce(F.lit(None).cast("double"), *[F.when(F.col(label).cast("string") == text, F.lit(i)) for text, i in self.labels.items()])

    def score(self, df: DataFrame) -> DataFrame:
        """`df` with `predicted_index`, `predicted_label` and `probability_delayed`.

        Values that training never had, and nulls, leave their one-hot block at zero.
        """
        if self.model is None:
            nothing = [("predicted_index", "double"), ("predicted_label", "string"), ("probability_delayed", "double")]
            return df.select(*df.columns, *[F.lit(None).cast(kind).alias(name) for name, kind in nothing])
        late = self.labels.get("1.0")
        text = F.coalesce(*[F.when(F.col("prediction") == i, F.lit(text)) for text, i in self.labels.items()])
        return self.model.transform(FT.encode(df, self.encoding, vectors="features")).select(
            *df.columns, F.col("prediction").alias("predicted_index"), text.alias("predicted_label"),
            (F.lit(0.0) if late is None else class_probability("probability", int(late))).alias("probability_delayed"),
        )

    def described(self, spark: SparkSession, path: str) -> DataFrame:
        """The table of nodes, with slots numbered as in the "tree" feature set. Stores the bare model at `path`."""
        if self.model is None:
            return spark.createDataFrame([], NODE_SCHEMA)
        slots = FT.full_slots(spark, self.encoding).select(F.col("slot").alias("split_slot"), "full_slot")
        nodes = tree_nodes(spark, self.model, path)
        return nodes.join(slots, "split_slot", "left").withColumn("split_slot", F.col("full_slot")).select(nodes.columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Stores all parts in a new folder."""
        if self.model:
            self.model.save(f"{path}/model")
        self.encoding.save(spark, f"{path}/encoding")
        spark.createDataFrame(list(self.labels.items()) if self.model else [], "label string, code double").write.parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayTrees:
        """A decision tree that `save` stored."""
        labels = {r["label"]: r["code"] for r in spark.read.parquet(f"{path}/labels").collect()}
        model = DecisionTreeClassificationModel.load(f"{path}/model") if labels else None
        return cls(FT.Encoding.load(spark, f"{path}/encoding"), labels, model)


def training_tasks(examples: int, slots: int) -> int:
    """Over how many tasks this many training rows are spread, so that none holds much more than `TASK_BYTES`."""
    return -(-4 * examples * slots // TASK_BYTES)


def forest_parts(flights: int) -> Column:
    """Over how many training rows a forest spreads a combination's `rows`, with this many flights in all.

    All flights count. There are at most `FOREST_ROWS` rows more than combinations, however many flights there are.
    """
    return F.least(F.ceil(F.col("rows") / max(1, -(-flights // FOREST_ROWS))), F.lit(PARTS)).cast("int")


def fit_delay_trees(counts: DataFrame, train: Column | None = None, forest: bool = False) -> DelayTrees:
    """Fits dictionaries and label codes on all of `counts`, and a tree or forest on its rows in `train`."""
    encoding = FT.fit_encoding(counts, PRESET, weight="rows")
    labels = {r["label_text"]: r["label_index"] for r in FT.label_dictionary(counts, "label", weight="rows").collect()}
    fitted = DelayTrees(encoding, labels, None)
    rows = counts if train is None else counts.where(train)
    parts = forest_parts(rows.agg(F.sum("rows")).first()[0] or 0) if forest else F.lit(1)
    examples = rows.agg(F.sum(parts)).first()[0]
    if not examples:
        return fitted
    rows = FT.encode(rows, encoding, vectors="features")
    rows = rows.select(fitted.indexed("label").alias("indexed_label"), "features", F.col("rows").cast("double").alias("rows"))
    if forest:
        rows = rows.select("indexed_label", "features", (F.col("rows") / parts).alias("rows"), F.explode(F.sequence(F.lit(1), parts)))
    rows = dealt(rows, training_tasks(examples, encoding.size)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted.model = (fit_random_forest if forest else fit_decision_tree)(rows, weight="rows")
    rows.unpersist()
    return fitted
