"""Feature encoding: category dictionaries, one-hot blocks and sparse slot vectors.

A feature vector is a list of blocks laid end to end:

- `number`: the column's value in one slot;
- `onehot_int`: an integer column one-hot encoded on its raw value; the block
  is as wide as the column's maximum, value v sets slot v and the maximum
  itself sets none (a one-hot encoder with its last category dropped);
- `onehot_index`: a column coded 0..k-1 by descending row count (ties by
  ascending value), then one-hot encoded with width k-1 (code k-1 sets none);
- `onehot_value`: as `onehot_int`, without the slots of values that no row has.

Everything is fitted and applied with DataFrame operations. A dictionary has
one row per distinct value of its column, so it is small; it is joined back
with a broadcast only after its size is checked. Vectors are kept sparse as
an array of (slot, value) structs: the raw airport-id blocks are thousands of
slots wide, and a dense form would multiply the data by that width. MLlib
estimators get the same layout as sparse vectors from `OneHotEncoder` and
`VectorAssembler`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.schema import FLIGHT_KEY, LABEL

NUMBER, ONEHOT_INT, ONEHOT_INDEX, ONEHOT_VALUE = "number", "onehot_int", "onehot_index", "onehot_value"


@dataclass(frozen=True)
class Block:
    column: str
    kind: str


# Feature sets. "tree" (calendar, weekday, carrier, origin airport and city)
# suits tree models, "linear" (numeric calendar and distance, carrier, origin
# airport) suits linear ones, "wide" adds market and destination blocks, and
# "compact_tree" is the tree set with airport ids coded by frequency, so the
# block is as wide as the number of airports rather than the largest id.
# "present_tree" and "present_linear" are without the slots that are zero in every row.
PRESETS: dict[str, list[Block]] = {
    "tree": [
        Block("MONTH", NUMBER), Block("DAY_OF_MONTH", NUMBER), Block("DAY_OF_WEEK", ONEHOT_INT),
        Block("UNIQUE_CARRIER", ONEHOT_INDEX), Block("ORIGIN_AIRPORT_ID", ONEHOT_INT),
        Block("ORIGIN_CITY_NAME", ONEHOT_INDEX),
    ],
    "compact_tree": [
        Block("MONTH", NUMBER), Block("DAY_OF_MONTH", NUMBER), Block("DAY_OF_WEEK", ONEHOT_INT),
        Block("UNIQUE_CARRIER", ONEHOT_INDEX), Block("ORIGIN_AIRPORT_ID", ONEHOT_INDEX),
        Block("ORIGIN_CITY_NAME", ONEHOT_INDEX),
    ],
    "present_tree": [
        Block("MONTH", NUMBER), Block("DAY_OF_MONTH", NUMBER), Block("DAY_OF_WEEK", ONEHOT_VALUE),
        Block("UNIQUE_CARRIER", ONEHOT_INDEX), Block("ORIGIN_AIRPORT_ID", ONEHOT_VALUE),
        Block("ORIGIN_CITY_NAME", ONEHOT_INDEX),
    ],
    "linear": [
        Block("YEAR", NUMBER), Block("MONTH", NUMBER), Block("DAY_OF_MONTH", NUMBER),
        Block("DAY_OF_WEEK", NUMBER), Block("DISTANCE", NUMBER),
        Block("UNIQUE_CARRIER", ONEHOT_INDEX), Block("ORIGIN_AIRPORT_ID", ONEHOT_INT),
    ],
    "present_linear": [
        Block("YEAR", NUMBER), Block("MONTH", NUMBER), Block("DAY_OF_MONTH", NUMBER),
        Block("DAY_OF_WEEK", NUMBER), Block("DISTANCE", NUMBER),
        Block("UNIQUE_CARRIER", ONEHOT_INDEX), Block("ORIGIN_AIRPORT_ID", ONEHOT_VALUE),
    ],
    "wide": [
        Block("MONTH", ONEHOT_INT), Block("DAY_OF_MONTH", ONEHOT_INT), Block("DAY_OF_WEEK", ONEHOT_INT),
        Block("UNIQUE_CARRIER", ONEHOT_INDEX), Block("ORIGIN_AIRPORT_ID", ONEHOT_INT),
        Block("ORIGIN_CITY_MARKET_ID", ONEHOT_INT), Block("ORIGIN_CITY_NAME", ONEHOT_INDEX),
        Block("DEST_AIRPORT_ID", ONEHOT_INT), Block("DEST_CITY_NAME", ONEHOT_INDEX),
        Block("DISTANCE", NUMBER),
    ],
}

# Which modelling-column set (completeness filter) each feature set uses.
MODEL_PRESET = {"tree": "tree", "compact_tree": "tree", "present_tree": "tree", "linear": "linear", "present_linear": "linear", "wide": "wide"}

# The eleven encodable columns of the modelling data: three string columns
# coded by frequency, eight integer columns one-hot encoded on their raw value.
ENCODED_STRINGS = ["UNIQUE_CARRIER", "ORIGIN_CITY_NAME", "DEST_CITY_NAME"]
ENCODED_INTEGERS = [
    "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "ORIGIN_AIRPORT_ID", "ORIGIN_CITY_MARKET_ID",
    "DEST_AIRPORT_ID", "CRS_DEP_TIME", "CRS_ARR_TIME",
]


# ----------------------------------------------------------- dictionaries


def value_counts(df: DataFrame, cols: list[str], weight: str | None = None) -> DataFrame:
    """Rows per (column, exact value) for several columns in one pass.

    Columns: column, value (text), num (the value as a number for numeric
    columns, else NULL; used to order ties numerically), rows. NULL values
    are left out. `weight` names a column that says how many rows a row stands for.
    """
    types = dict(df.dtypes)
    pairs = []
    for c in cols:
        numeric = types[c] in ("int", "bigint", "smallint", "tinyint", "double", "float")
        pairs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
        )
    n = F.col(weight) if weight else F.lit(1)
    exploded = df.select(F.explode(F.array(*pairs)).alias("p"), n.alias("n")).select("p.*", "n").where(F.col("value").isNotNull())
    return exploded.groupBy("column", "value", "num").agg(F.sum("n").cast("bigint").alias("rows"))


def frequency_codes(counts: DataFrame, by_value: list[str] | None = None) -> DataFrame:
    """Code each column's values 0..k-1 by descending rows, ties by ascending value.

    The columns in `by_value` are coded by ascending value alone.

    The window is partitioned by column, so each dictionary is ranked in its
    own task; a dictionary has one row per distinct value, not per flight.
    """
    w = Window.partitionBy("column").orderBy(
        F.when(F.col("column").isin(by_value or []), 0).otherwise(F.col("rows")).desc(), F.col("num").asc_nulls_last(), F.col("value").asc()
    )
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def dictionaries(df: DataFrame, cols: list[str], weight: str | None = None) -> DataFrame:
    """Frequency codes for `cols`: column, value, code, rows."""
    return frequency_codes(value_counts(df, cols, weight)).select("column", "value", "code", "rows")


# --------------------------------------------------------------- encoding


@dataclass
class FittedBlock:
    column: str
    kind: str
    offset: int
    width: int
    full_width: int = 0  # with the slots that no row sets


@dataclass
class Encoding:
    """A fitted feature set: block layout plus the dictionaries of indexed columns."""

    preset: str
    blocks: list[FittedBlock]
    codes: DataFrame | None = None
    size: int = 0
    code_counts: dict[str, int] = field(default_factory=dict)
    counts: DataFrame | None = None

    def describe(self) -> list[tuple[str, str, int, int]]:
        return [(b.column, b.kind, b.offset, b.width) for b in self.blocks]

    def save(self, spark: SparkSession, path: str) -> None:
        """Stores the layout and the dictionaries in a new folder."""
        layout = [(b.column, b.kind, b.offset, b.width, b.full_width) for b in self.blocks]
        spark.createDataFrame(layout, "column string, kind string, offset int, width int, full_width int").write.parquet(f"{path}/blocks")
        self.codes.write.parquet(f"{path}/codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """An encoding that `save` stored; it reads none of the rows it was fitted on."""
        blocks = [FittedBlock(*row) for row in spark.read.parquet(f"{path}/blocks").orderBy("offset", "width").collect()]
        return cls("stored", blocks, spark.read.parquet(f"{path}/codes"), sum(b.width for b in blocks))

    def release(self) -> None:
        """Drop the cached dictionaries once nothing will encode with them again."""
        for frame in (self.codes, self.counts):
            if frame is not None:
                frame.unpersist()


def fit_encoding(rows: DataFrame, preset: str | list[Block], weight: str | None = None) -> Encoding:
    """Fit a feature set (a preset name or a list of blocks) on modelling rows.

    Returns the block layout (widths and offsets) and the dictionaries.

    One grouped pass counts the values of every encoded column; the integer
    maxima and the frequency codes both come from that small table, which is
    kept (memory, spilling to disk) because every encode joins it. Only a
    handful of widths return to the driver.
    """
    blocks = PRESETS[preset] if isinstance(preset, str) else list(preset)
    by_value = [b.column for b in blocks if b.kind == ONEHOT_VALUE]
    idx_cols = [b.column for b in blocks if b.kind == ONEHOT_INDEX] + by_value
    int_cols = [b.column for b in blocks if b.kind == ONEHOT_INT]
    maxima: dict[str, int] = {}
    counts: dict[str, int] = {}
    codes = None
    if idx_cols or int_cols:
        values = value_counts(rows, idx_cols + int_cols, weight).persist(StorageLevel.MEMORY_AND_DISK)
        summary = values.groupBy("column").agg(F.count(F.lit(1)).alias("k"), F.max("num").alias("top")).collect()
        maxima = {r["column"]: int(r["top"] or 0) for r in summary if r["column"] in int_cols + by_value}
        counts = {r["column"]: r["k"] for r in summary if r["column"] in idx_cols}
        if idx_cols:
            codes = (
                frequency_codes(values.where(F.col("column").isin(idx_cols)), by_value)
                .select("column", "value", "code", "rows")
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
    fitted, offset = [], 0
    for b in blocks:
        if b.kind == NUMBER:
            width = 1
        elif b.kind == ONEHOT_INT:
            width = maxima.get(b.column, 0)
        else:
            width = max(counts.get(b.column, 0) - 1, 0)
        fitted.append(FittedBlock(b.column, b.kind, offset, width, maxima.get(b.column, 0) if b.kind == ONEHOT_VALUE else width))
        offset += width
    name = preset if isinstance(preset, str) else "custom"
    return Encoding(name, fitted, codes, offset, counts, values if (idx_cols or int_cols) else None)


def _code_lookup(df: DataFrame, enc: Encoding, column: str, alias: str) -> DataFrame:
    lookup = enc.codes.where(F.col("column") == column).select(
        F.col("value").alias(f"_{alias}_value"), F.col("code").alias(alias)
    )
    return df.join(lookup, df[column].cast("string") == F.col(f"_{alias}_value"), "left").drop(f"_{alias}_value")


def positions(df: DataFrame, enc: Encoding) -> DataFrame:
    """Add `_p<i>`: each one-hot block's position, or its width when the block is all zero.

    The position is the code (indexed columns) or the raw value (integer
    columns). A value the dictionaries never saw, a value past the block, or a
    NULL maps to the width, the dropped last category, so new data can be
    scored with an old encoding instead of failing.
    """
    for i, b in enumerate(enc.blocks):
        if b.kind == NUMBER:
            continue
        if b.kind == ONEHOT_INT:
            p = F.col(b.column)
        else:
            df = _code_lookup(df, enc, b.column, f"_code{i}")
            p = F.col(f"_code{i}")
        hit = p.isNotNull() & (p >= 0) & (p < b.width)
        df = df.withColumn(f"_p{i}", F.when(hit, p).otherwise(F.lit(b.width)).cast("int"))
        if b.kind != ONEHOT_INT:
            df = df.drop(f"_code{i}")
    return df


def _position_columns(enc: Encoding) -> list[str]:
    return [f"_p{i}" for i, b in enumerate(enc.blocks) if b.kind != NUMBER]


def encode(df: DataFrame, enc: Encoding, out: str = "slots", vectors: str | None = None) -> DataFrame:
    """Add `out`: the sorted non-zero (slot, value) pairs of each row's vector.

    With `vectors`, also add that column as an MLlib vector of width
    `enc.size` (see `assemble`).
    """
    df = positions(df, enc)
    entries: list[Column] = []
    for i, b in enumerate(enc.blocks):
        if b.kind == NUMBER:
            entries.append(F.struct(F.lit(b.offset).alias("slot"), F.col(b.column).cast("double").alias("value")))
        else:
            p = F.col(f"_p{i}")
            entries.append(
                F.when(p < b.width, F.struct((p + b.offset).cast("int").alias("slot"), F.lit(1.0).alias("value")))
            )
    arr = F.filter(F.array(*entries), lambda x: x.isNotNull() & (x["value"] != 0) & ~F.isnan(x["value"]))
    df = df.withColumn(out, arr)
    if vectors:
        df = assemble(df, enc, vectors)
    return df.drop(*_position_columns(enc))


def assemble(df: DataFrame, enc: Encoding, out: str = "features") -> DataFrame:
    """The feature vector as an MLlib vector, built with stock `pyspark.ml` transformers.

    Each one-hot block is a `OneHotEncoder` over its position column, told the
    block's size through nominal column metadata (so fitting reads no data),
    with the last category dropped; `VectorAssembler` then lays the blocks out
    in order, keeping the result sparse. Everything runs in the JVM.
    """
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    inputs, onehot_in, onehot_out = [], [], []
    for i, b in enumerate(enc.blocks):
        if b.kind == NUMBER:
            inputs.append(f"_n{i}")
            df = df.withColumn(f"_n{i}", F.col(b.column).cast("double"))
        elif b.width > 0:
            meta = {"ml_attr": {"type": "nominal", "num_vals": b.width + 1, "name": f"_p{i}"}}
            df = df.withColumn(f"_p{i}", F.col(f"_p{i}").cast("double").alias(f"_p{i}", metadata=meta))
            onehot_in.append(f"_p{i}")
            onehot_out.append(f"_v{i}")
            inputs.append(f"_v{i}")
    if onehot_in:
        model = OneHotEncoder(inputCols=onehot_in, outputCols=onehot_out, dropLast=True).fit(df)
        df = model.transform(df)
    df = VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(df)
    temp = [c for c in inputs if c.startswith("_n") or c.startswith("_v")]
    return df.drop(*temp)


def slot_rows(encoded: DataFrame, slots: str = "slots", label: str = LABEL) -> DataFrame:
    """One row per distinct flight and non-zero slot: the flight key, label, slot, value.

    Copies of a flight are identical, so the flight's rows are collapsed
    before the explode.
    """
    per_flight = encoded.dropDuplicates(FLIGHT_KEY)
    return per_flight.select(*FLIGHT_KEY, F.col(label).alias("label"), F.explode(slots).alias("s")).select(
        *FLIGHT_KEY, "label", F.col("s.slot").alias("slot"), F.col("s.value").alias("value")
    )


# ------------------------------------------------------------ descriptions


def one_hot_widths(rows: DataFrame) -> DataFrame:
    """Width and distinct-value count of the eleven encodings, in one grouped pass."""
    counts = value_counts(rows, ENCODED_STRINGS + ENCODED_INTEGERS)
    per_col = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.max("num").alias("max_value")
    )
    width = F.when(
        F.col("column").isin(ENCODED_STRINGS), F.col("distinct_values") - 1
    ).otherwise(F.col("max_value"))
    return per_col.select("column", width.cast("int").alias("width"), F.col("distinct_values").cast("bigint"))


def label_dictionary(rows: DataFrame, label: str = LABEL, weight: str | None = None) -> DataFrame:
    """The label's text form and its frequency code (0 = most frequent)."""
    codes = dictionaries(rows.withColumn("label_text", F.col(label).cast("string")), ["label_text"], weight)
    return codes.select(
        F.col("value").alias("label_text"), F.col("code").cast("double").alias("label_index"), F.col("rows")
    )


def slot_categories(encoded: DataFrame, size: int, max_categories: int = 4, slots: str = "slots") -> DataFrame:
    """Slots of a vector with at most `max_categories` distinct values, recoded as categories.

    0.0 keeps code 0 and the other values get 1, 2, ... in ascending order.
    Distinct values come from the non-zero entries; a slot holds 0.0 as well
    when fewer rows set it than there are rows. Slots no row sets hold only
    0.0. The slot range is generated from the width, not from the data.
    """
    spark = encoded.sparkSession
    total = encoded.count()
    nz = encoded.select(F.explode(slots).alias("s")).select("s.slot", "s.value")
    per_value = nz.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))
    per_slot = per_value.groupBy("slot").agg(
        F.count(F.lit(1)).alias("nonzero_values"), F.sum("n").alias("nonzero_rows")
    )
    all_slots = spark.range(size).select(F.col("id").cast("int").alias("slot"))
    stats = all_slots.join(per_slot, "slot", "left").select(
        "slot",
        F.coalesce("nonzero_values", F.lit(0)).alias("nonzero_values"),
        (F.coalesce("nonzero_rows", F.lit(0)) < F.lit(total)).alias("has_zero"),
    )
    small = stats.where(F.col("nonzero_values") + F.col("has_zero").cast("int") <= max_categories)
    zero_rows = small.where("has_zero").select("slot", F.lit(0.0).alias("value"), F.lit(0).alias("code"))
    w = Window.partitionBy("slot").orderBy("value")
    other = (
        per_value.join(small, "slot", "inner")
        .select("slot", "value", (F.row_number().over(w) - 1 + F.col("has_zero").cast("int")).cast("int").alias("code"))
    )
    return zero_rows.unionByName(other)


def slot_map(spark, enc: Encoding) -> DataFrame:
    """What each slot of a fitted feature set stands for: slot, column, kind, value.

    A number slot carries the column itself (value NULL); a one-hot slot
    carries the raw value or dictionary value that sets it. Built from the
    block widths and the dictionaries, so it has one row per slot.
    """
    frames = []
    for b in enc.blocks:
        tag = [F.lit(b.column).alias("column"), F.lit(b.kind).alias("kind")]
        if b.kind == NUMBER:
            frames.append(spark.range(1).select(F.lit(b.offset).alias("slot"), *tag, F.lit(None).cast("string").alias("value")))
        elif b.kind == ONEHOT_INT:
            frames.append(
                spark.range(b.width).select(
                    (F.col("id") + b.offset).cast("int").alias("slot"), *tag, F.col("id").cast("string").alias("value")
                )
            )
        else:
            block = enc.codes.where((F.col("column") == b.column) & (F.col("code") < b.width))
            frames.append(block.select((F.col("code") + b.offset).cast("int").alias("slot"), *tag, F.col("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def full_slots(spark: SparkSession, enc: Encoding) -> DataFrame:
    """(slot, full_slot, column, value): the number each slot has when the slots that no row sets are kept."""
    start, number = 0, F.lit(None)
    for b in enc.blocks:
        place = F.col("value").cast("int") if b.kind == ONEHOT_VALUE else F.col("slot") - b.offset
        number = F.when(F.col("column") == b.column, start + place).otherwise(number)
        start += b.full_width
    return slot_map(spark, enc).select("slot", number.cast("int").alias("full_slot"), "column", "value")
