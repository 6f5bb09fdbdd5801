"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over)
turns a unit vector, and the nearest signed axis is its bucket. Several rotations
give several tables. A query looks into its nearest buckets of each table, and
its candidates are ranked by their exact distance on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from punctuality.llm.blocks import per_pair
from punctuality.llm.store import stored

#: Vectors of a bucket that one task compares with queries at a time.
CHUNK = 20_000


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 14, probes: int = 10, seed: int = 7
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found of each query by Euclidean distance, ties by `vec_id`.

    Both tables need `vec_id` (long) and `embedding` (array of numbers, all of the
    most common length). A query is never its own neighbour. Null and zero vectors
    and those with null or non-finite components take no part, nor do null ids.

    Of equal vectors only the k + 1 smallest ids can be among anybody's k nearest,
    so only they are indexed. Queries whose buckets hold fewer than k candidates
    are compared with all vectors, in chunks.
    """
    good = lambda df: df.where(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)"
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, queries = good(vectors), good(queries)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = stored(vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    width = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = width["n"] if width else 1
    vectors, queries = vectors.where(F.size("embedding") == size), stored(queries.where(F.size("embedding") == size), "queries")

    schema = "bucket int, vec_id long, embedding array<double>"
    index = vectors.mapInArrow(_hashed(size, tables, 1, seed), schema)
    sizes = index.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))  # a row per axis and table
    sizes = F.broadcast(stored(sizes, "buckets"))
    index = index.join(sizes, "bucket").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")))
    asked = queries.mapInArrow(_hashed(size, tables, probes, seed), schema)
    asked = asked.join(sizes, "bucket").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - F.lit(1).cast("long"))))
    found = stored(_best(_compared(asked, index, ["bucket", "chunk"], k), k), "neighbours")

    full = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k).select("vec_id")
    short = queries.join(full, "vec_id", "left_anti")
    chunks = max(1, -(-vectors.count() // CHUNK))
    everything = vectors.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)))
    short = short.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    rest = _best(_compared(short, everything, ["chunk"], k), k)
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)


def _compared(queries: DataFrame, vectors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k nearest of each query within each group."""
    columns = [*keys, "vec_id", "embedding"]
    groups = queries.select(*columns).groupBy(*keys).cogroup(vectors.select(*columns).groupBy(*keys))
    return groups.applyInArrow(per_pair(_nearest, k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _nearest(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    out = []
    if len(queries) and len(vectors):
        ids, rows = vectors["vec_id"].to_numpy(), _rows(vectors["embedding"])
        for query, vector in zip(queries["vec_id"].to_numpy(), _rows(queries["embedding"]), strict=True):
            distance = np.sqrt(((rows - vector) ** 2).sum(axis=1))
            distance[ids == query] = np.inf
            near = np.arange(len(ids))
            if len(ids) > k:
                near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
            near = near[np.lexsort((ids[near], distance[near]))][:k]
            out += [(int(query), int(ids[i]), float(distance[i])) for i in near if np.isfinite(distance[i])]
    query, other, score = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})


def rotated(rows: np.ndarray, seed: int) -> np.ndarray:
    """Unit vectors, filled up to a power of two, after three rounds of random signs and a Hadamard transform."""
    size = 1 << max(rows.shape[1] - 1, 1).bit_length()
    largest = np.abs(rows).max(axis=1, keepdims=True)  # first, so that no square overflows
    rows = rows / largest
    out = np.zeros((len(rows), size))
    out[:, : rows.shape[1]] = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out *= sign
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= size**0.5
    return out


def _hashed(size: int, tables: int, probes: int, seed: int) -> Callable:
    """Each vector once per table and probe, with the bucket's number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _rows(batch["embedding"])
            for table in range(tables):
                turned = rotated(rows, seed * 1000 + table)
                both = np.concatenate([turned, -turned], axis=1)  # an axis for each sign
                best = np.argsort(-both, axis=1, kind="stable")[:, :probes]
                for probe in best.T:
                    bucket = pa.array((table * both.shape[1] + probe).astype(np.int32))
                    yield pa.record_batch([bucket, batch["vec_id"], batch["embedding"]], ["bucket", "vec_id", "embedding"])

    return run


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
