"""Row layout helpers: spreading work over the cluster and sizing output files.

Output tables are partitioned by a group column (flight month, delivery
file). Each group is written as ceil(bytes / target) files: the group's size
comes from one small aggregate, and rows are hashed into that many buckets
within their group before the write. A group holding a large share of all
rows therefore gets as many tasks and files as its size needs, and a small
group gets one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Aim for output files of about this size.
TARGET_FILE_BYTES = 256 << 20


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Spread rows over at least `minimum` partitions (default: the cluster's parallelism).

    Large inputs arrive in many file splits already and pass through
    unchanged. A small input stored as one file would otherwise be parsed,
    encoded or trained on in a single task.
    """
    minimum = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < minimum:
        return df.repartition(minimum)
    return df


def dealt(df: DataFrame, tasks: int) -> DataFrame:
    """Deal rows that grow once they are read over at least `tasks` tasks; few rows stay where they are.

    Compact files make large splits, and encoding makes each of their rows many
    times wider, so the size of the files does not tell how many tasks the rows need.
    """
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism)) if tasks > 1 else df


def bucket_by_size(
    df: DataFrame,
    groups: list[str],
    group_bytes: DataFrame,
    hash_cols: list[str],
    target: int = TARGET_FILE_BYTES,
    bucket: str | None = None,
) -> DataFrame:
    """Repartition `df` so each group is split into ceil(bytes / target) buckets.

    `group_bytes` has the `groups` columns and `bytes`, one row per group. The
    bucket counts are joined in; rows of a group go to a bucket by a hash of
    `hash_cols`. `bucket` names a column to keep the bucket's number in: with the
    groups, it lets later steps work within the buckets without another shuffle.
    """
    files = F.greatest(F.ceil(F.col("bytes") / F.lit(target)).cast("int"), F.lit(1))
    sized = df.join(group_bytes.select(*groups, files.alias("_files")), groups, "left")
    number = F.pmod(F.hash(*[F.col(c) for c in hash_cols]), F.coalesce("_files", F.lit(1)))
    if bucket:
        return sized.select(*df.columns, number.alias(bucket)).repartition(*groups, bucket)
    return sized.repartition(*[F.col(c) for c in groups], number).select(*df.columns)
