"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns the documents it keeps (the last one: the pieces
of sequences). Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.decontamination import contaminated_documents
from punctuality.llm.language import UNKNOWN, fit_languages, identify_languages
from punctuality.llm.packing import byte_vocabulary, pack, token_pieces
from punctuality.llm.set_join import similar_documents
from punctuality.llm.store import stored
from punctuality.llm.substring_dedup import remove_repeated_passages

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without a letter go. The prediction fills in a missing `lang`, if there are examples to learn from."""
    names, weights = fit_languages(docs)
    if not names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, names, weights).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")  # ids may be missing or repeated
    groups = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    members = stored(groups.join(keyed.select("row_key", "doc_id"), "row_key"), "near-copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key"))
    copies = members.select("row_key").join(first, "row_key", "left_anti")
    return keyed.join(copies, "row_key", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no question of the benchmark."""
    row_key = F.xxhash64("doc_id", "text")  # ids may be missing or repeated
    leaks = contaminated_documents(docs.select(row_key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.withColumn("row_key", row_key).join(leaks, "row_key", "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with their place in sequences of 1024."""
    return pack(token_pieces(docs, byte_vocabulary(), ids=True))


STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the table of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
