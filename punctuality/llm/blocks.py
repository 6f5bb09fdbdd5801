"""Hashing of words and word windows with numpy, and the dealing of packed keys over a cluster.

Operators that compare every window of every document would drown in rows if
each window were one. They work on blocks of documents instead: a task hashes a
whole block with numpy and sends, for every slice of the hash range, one row
that holds the block's keys as packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a task hashes at a time.
CHUNK_BYTES = 8_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which follows the size of the input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_of(blocks: int, *columns: str) -> Column:
    """The block of a row, from a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """Strings as UTF-8 bytes."""
    return column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of a string column that hold about limit bytes each, one text at least."""
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.float64))
    start, total = 0, 0.0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0.0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads nearby ones."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of pairs of hashes, in this order."""
    return mixed(a * _ODD + b)


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n hashes; windows double in width until they make up n."""
    size = len(words) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out, done, width, run = None, 0, 1, words
    while True:
        if n & width:
            part = run[done : done + size]
            out = part if out is None else joined(out, part)
            done += width
        if done == n:
            return mixed(out + np.uint64(n))
        run = joined(run[:-width], run[width:])
        width *= 2


def cut(order: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(key, positions) for each run of equal keys, where order sorts the keys."""
    if len(order):
        found = keys[order]
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], len(order)], strict=True):
            yield int(found[a]), order[a:b]


def per_group(function: Callable[..., pa.Table], *arguments: object) -> Callable[[pa.Table], pa.Table]:
    """`function` with its first arguments set, for `applyInArrow` on grouped rows."""

    def run(table: pa.Table) -> pa.Table:
        return function(*arguments, table)

    return run


def per_pair(function: Callable[..., pa.Table], *arguments: object) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """`function` with its first arguments set, for `applyInArrow` on cogrouped rows."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return function(*arguments, left, right)

    return run
