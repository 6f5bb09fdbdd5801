"""Stored Parquet tables with rows replaced by key, safe against writes that fail.

Spark's Parquet tables have no row-level update, so an upsert rewrites the
partitions that hold changed keys. It never touches files that readers use:
each write goes to a version folder of its own below the table's path, and
counts once Spark has marked it complete. Readers take each partition from the
newest complete version that has it. A write that fails midway leaves the table
as it was, and rows carry absolute values, so running it again cannot
double-count. Older versions stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "version-"


def _listed(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; empty if there is none. Local, HDFS or object store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []


def versions(spark: SparkSession, path: str, until: str | None = None) -> list[str]:
    """The complete version folders of a table, newest first; with `until`, only those up to that one."""
    names = sorted((x for x in _listed(spark, path) if x.startswith(_VERSION)), reverse=True)
    names = [x for x in names if until is None or f"{path}/{x}" <= until]
    return [f"{path}/{x}" for x in names if "_SUCCESS" in _listed(spark, f"{path}/{x}")]


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version, after those that failed as well."""
    numbers = [int(x.removeprefix(_VERSION)) for x in _listed(spark, path) if x.startswith(_VERSION)]
    return f"{path}/{_VERSION}{max(numbers, default=0) + 1:08d}"


def partition_folders(spark: SparkSession, path: str, partition_by: list[str], until: str | None = None) -> dict[str, str]:
    """For each partition (as a relative folder) the newest complete version that has it."""
    found: dict[str, str] = {}
    for version in versions(spark, path, until):
        folders = [""]
        for column in partition_by:
            folders = [f"{x}/{y}" for x in folders for y in _listed(spark, version + x) if y.startswith(f"{column}=")]
        for folder in folders:
            found.setdefault(folder, version)
    return found


def read_current(
    spark: SparkSession, path: str, schema: StructType | None = None, partition_by: list[str] | None = None, until: str | None = None
) -> DataFrame:
    """The table's current rows, or those it had as of the version `until`. An empty table needs `schema`."""
    reader = spark.read.schema(schema) if schema else spark.read
    if not partition_by:
        return reader.parquet(versions(spark, path, until)[0])
    folders: dict[str, list[str]] = {}
    for folder, version in partition_folders(spark, path, partition_by, until).items():
        folders.setdefault(version, []).append(version + folder)
    parts = [reader.option("basePath", version).parquet(*some) for version, some in folders.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None, emptied: list[tuple] | None = None) -> None:
    """Write `df` as the table's next version; `emptied` partitions (their values) are stored without rows."""
    spark, target = df.sparkSession, next_version(df.sparkSession, path)
    for values in emptied or []:
        folder = "/".join(f"{c}={v}" for c, v in zip(partition_by, values, strict=True))
        spark.createDataFrame([], df.drop(*partition_by).schema).write.parquet(f"{target}/{folder}")
    df.write.mode("append").partitionBy(*(partition_by or [])).parquet(target)


def is_any_of(columns: list[str], values: list[tuple]) -> Column:
    """Whether a row's columns hold one of the tuples, nulls included."""
    same = [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, x, strict=True)]) for x in values]
    return reduce(lambda a, b: a | b, same, F.lit(False))


def upsert(
    spark: SparkSession, path: str, changes: DataFrame, keys: list[str], partition_by: list[str] | None = None
) -> None:
    """Replace or add the rows of `changes` (by `keys`) in the table at `path`.

    `partition_by` names the table's partition columns. They must follow from
    the keys, so that a key never changes partition. Only partitions with a
    changed key are read and rewritten; their values are fetched as a short list,
    bounded by the number of partitions.
    """
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = changes
        if versions(spark, path):
            current = read_current(spark, path, changes.schema, partition_by)
            if partition_by:
                touched = [tuple(r) for r in changes.select(*partition_by).distinct().collect()]
                if not touched:
                    return
                current = current.where(is_any_of(partition_by, touched))
            # Keys may be NULL (a report's NULL group), so they are matched null-safely.
            changed = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            match = [current[k].eqNullSafe(changed[f"_k_{k}"]) for k in keys]
            rows = current.join(changed, match, "left_anti").select(*changes.columns).unionByName(changes)
        if partition_by:  # or every task would write a small file into every partition
            # Streams that keep state run without adaptive execution, and Spark then ignores the hint.
            adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            rows = rows.hint("rebalance", *partition_by) if adaptive else rows.repartition(*partition_by)
        write_version(rows, path, partition_by)
    finally:
        changes.unpersist()


def read_keyed(spark: SparkSession, path: str, columns: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Read an upserted table back with its columns in the given order."""
    return read_current(spark, path, partition_by=partition_by).select(*columns)
