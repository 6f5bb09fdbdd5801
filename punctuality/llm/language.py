"""Language identification with string kernels.

Two texts are as similar as the share of n-grams they have in common: the
normalised presence kernel over all n-grams of one to four bytes. The kernel is
approximated by its values at landmark texts (Nyström), and one ridge regression
per language separates it from the rest. Prediction is a product of matrices: a
batch's n-gram presence, times that of the landmarks, times their weights. The
last two are multiplied once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from punctuality.llm.blocks import mixed, texts
from punctuality.llm.store import stored

#: N-grams are told apart by a hash of so many bits.
BITS, LONGEST = 16, 4
UNKNOWN = "und"
#: So many tasks share the choice among a language's texts.
SHARES = 32

_RESULT = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]


def presence(text: bytes) -> np.ndarray:
    """The sorted hashes of the n-grams that a text has."""
    letters = np.frombuffer(text.lower(), np.uint8).astype(np.uint64)
    found, gram = np.zeros(1 << BITS, bool), letters
    for n in range(1, LONGEST + 1):
        if n > 1:
            gram = (gram[:-1] << np.uint64(8)) | letters[n - 1 :]
        found[(mixed(gram + np.uint64(n << 40)) >> np.uint64(64 - BITS)).astype(np.int64)] = True
    return np.flatnonzero(found)


def _matrix(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), 1 << BITS), np.float32)
    for row, grams in zip(out, rows, strict=True):
        row[grams] = 1 / max(len(grams), 1) ** 0.5
    return out


def fit_languages(
    examples: DataFrame, per_language: int = 250, languages: int = 200, landmarks: int = 300, ridge: float = 0.1
) -> tuple[list[str], np.ndarray]:
    """The languages of `examples` (text, lang), and the weight of each n-gram for each of them.

    The commonest `languages` are learnt, each from at most `per_language` different
    texts, chosen by a hash of the text, with `landmarks` of all these as
    landmarks. Rows without text or language are ignored. Only hashes are
    compared to choose the texts, and only their kernel values come together for the fit.
    """
    known = examples.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    chosen = known.join(F.broadcast(common), "lang").select("lang", "hash").distinct()
    for keys in (["lang", F.pmod("hash", F.lit(SHARES))], ["lang"]):  # the lowest hashes of each share first, then of these
        order = Window.partitionBy(*keys).orderBy("hash")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    sample = known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))  # one of equal texts
    sample = stored(sample.mapInArrow(_grams, "lang string, rank int, grams binary"), "language-examples")

    # Low ranks come first, so all languages take part.
    marks = [_unpacked(r["grams"]) for r in sample.orderBy("rank", "lang").limit(landmarks).collect()]
    if not marks:
        return [], np.zeros((1 << BITS, 0), np.float32)
    marks = _matrix(marks)
    shared = sample.sparkSession.sparkContext.broadcast(marks)  # landmarks times n-grams: of fixed size
    rows = sample.mapInArrow(_kernel(shared), "lang string, rank int, near binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["rank"]))
    names = sorted({r["lang"] for r in rows})
    truth = np.array([[1.0 if r["lang"] == name else -1.0 for name in names] for r in rows])
    near, own = np.array([np.frombuffer(r["near"], "<f4") for r in rows], np.float64), (marks @ marks.T).astype(np.float64)
    left = near.T @ near + ridge * own + 1e-6 * len(rows) * np.eye(len(marks))
    return names, marks.T @ np.linalg.solve(left, near.T @ truth).astype(np.float32)


def _unpacked(grams: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(grams, np.uint8)))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each example's n-grams, with a bit for every hash."""
    for batch in batches:
        rows = []
        for text in texts(batch["text"]):
            found = np.zeros(1 << BITS, bool)
            found[presence(text)] = True
            rows.append(np.packbits(found).tobytes())
        yield pa.record_batch([batch["lang"], batch["rank"], pa.array(rows, pa.binary())], ["lang", "rank", "grams"])


def _kernel(shared) -> Callable:
    """Each example's kernel values at the landmarks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch.slice(start, 64)
                near = _matrix([_unpacked(x) for x in some["grams"].to_pylist()]) @ shared.value.T
                yield pa.record_batch([some["lang"], some["rank"], pa.array([x.astype("<f4").tobytes() for x in near], pa.binary())], ["lang", "rank", "near"])

    return run


def identify_languages(docs: DataFrame, names: list[str], weights: np.ndarray) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1) from the text alone.

    A text that is null or has no letter is `und` with score 0, as is every text
    when no language was learnt. The columns of `docs` pass through, but for two
    of these names.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # languages times n-grams: of fixed size
    return docs.mapInArrow(_predicted(names, shared), StructType([*docs.schema.fields, *_RESULT]))


def _predicted(names: list[str], shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            found, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            column = texts(batch["text"])
            known = [i for i, x in enumerate(column) if names and x and any(map(str.isalpha, x.decode("utf-8", "replace")))]
            for start in range(0, len(known), 64):
                some = known[start : start + 64]
                values = _matrix([presence(column[i]) for i in some]) @ weights
                for i, value in zip(some, values, strict=True):
                    best = int(np.argmax(value))
                    found[i], scores[i] = names[best], min(max((float(value[best]) + 1) / 2, 0.0), 1.0)
            yield batch.append_column("lang_pred", pa.array(found, pa.string())).append_column("score", pa.array(scores))

    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document; the held-out ones took no part in the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, weights = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), names, weights)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
