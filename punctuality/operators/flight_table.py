"""The stored flight table: a Parquet table partitioned by the month of the flight date.

The month comes from `FL_DATE`, which is part of the flight key, and not from the
feed's own calendar columns: a correction of those leaves a flight in its
partition. A correction batch reads and rewrites only the months it touches, in a
new version of the table (see `operators.keyed_table`).

Each month is written as as many files as its size needs (see
`operators.layout.bucket_by_size`): a month holding a large share of the
flights is split over many tasks, a quiet month gets one file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.operators.keyed_table import (
    is_any_of,
    partition_folders,
    read_current,
    upsert,
    versions,
    write_version,
)
from punctuality.operators.layout import bucket_by_size
from punctuality.operators.records import apply_revisions, winning_revisions
from punctuality.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_SCHEMA
from punctuality.storage import stored_bytes

#: Year and month of the flight date as one number, 202403 for March 2024.
FLIGHT_MONTH = "FLIGHT_MONTH"
STORED_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField(FLIGHT_MONTH, T.IntegerType())])
APPLIED_COLUMNS = [*FLIGHT_KEY, "REVISED_AT", "REVISION_ID", "CHANGE_TYPE", FLIGHT_MONTH]


def with_month(rows: DataFrame) -> DataFrame:
    """`rows` with the partition column."""
    return rows.withColumn(FLIGHT_MONTH, F.year("FL_DATE") * 100 + F.month("FL_DATE"))


def month_bytes(rows: DataFrame, total_bytes: int) -> DataFrame:
    """Estimated stored bytes per month: the month's share of rows times `total_bytes`."""
    counts = with_month(rows.select("FL_DATE")).groupBy(FLIGHT_MONTH).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())  # one row per month
    return counts.select(FLIGHT_MONTH, (share * F.lit(float(total_bytes))).alias("bytes"))


def _laid_out(flights: DataFrame, sizes: DataFrame | None) -> DataFrame:
    rows = with_month(flights.select(*FLIGHT_COLUMNS))
    if sizes is None:
        return rows.repartition(FLIGHT_MONTH)
    return bucket_by_size(rows, [FLIGHT_MONTH], sizes, FLIGHT_KEY)


def write_flight_table(flights: DataFrame, path: str, sizes: DataFrame | None = None) -> str:
    """Write a flight table at `path`, where none is yet.

    `sizes` (see `month_bytes`) sets how many files each month gets; without
    it each month is one file.
    """
    write_version(_laid_out(flights, sizes), path, [FLIGHT_MONTH])
    return path


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored flight table back in the feed's column order and types."""
    return read_current(spark, path, STORED_SCHEMA, [FLIGHT_MONTH]).select(*FLIGHT_COLUMNS)


def months_written(spark: SparkSession, path: str, since: str | None) -> Column:
    """Whether a row of the table is in a month that was written after the version `since` (None: before the first)."""
    now = partition_folders(spark, path, [FLIGHT_MONTH])
    then = partition_folders(spark, path, [FLIGHT_MONTH], since) if since else {}
    values = [folder.rpartition("=")[2] for folder, version in now.items() if then.get(folder) != version]
    return is_any_of([FLIGHT_MONTH], [(int(x) if x.isdigit() else None,) for x in values])  # a flight without a date has no month


def changed_flights(spark: SparkSession, path: str, since: str, columns: list[str]) -> DataFrame:
    """What changed in `columns` since a version of the table: (columns, `change`), the rows that came (1) or went (-1).

    A flight with another value goes with the old one and comes with the new one. Only
    months written since that version are read; rows that are the same in both cancel out.
    """
    written = months_written(spark, path, since)
    read = lambda until, change: read_current(spark, path, STORED_SCHEMA, [FLIGHT_MONTH], until).where(written).select(*columns, F.lit(change).alias("change"))
    both = read(None, 1).unionByName(read(since, -1))
    return both.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")


def _merged_bytes(stored: DataFrame, held: dict[int | None, int], upserts: dict[int | None, int]) -> DataFrame:
    """Estimated stored bytes per month after a merge: the bytes `held` before, and those of as many rows as `upserts` tells.

    A row's bytes are taken from the largest month, so the other months aren't read for this.
    """
    largest = max(held, key=held.get, default=None)
    rows = stored.where(is_any_of([FLIGHT_MONTH], [(largest,)])).count() if held else 0
    row_bytes = held[largest] / rows if rows else 0
    months = [F.struct(F.lit(x).cast("int").alias(FLIGHT_MONTH), F.lit(float(held.get(x, 0) + upserts.get(x, 0) * row_bytes)).alias("bytes")) for x in held | upserts]
    return stored.sparkSession.range(1).select(F.inline(F.array(*months)))


def merge_revisions(spark: SparkSession, path: str, revisions: DataFrame, applied_path: str | None = None) -> int:
    """Upsert and delete corrections in the stored table; returns the months rewritten.

    Only the months that the corrections touch are read and rewritten. The set
    of touched months is bounded by the calendar span, so it is fetched as a
    short list and used as a partition filter. Rerunning with the same
    corrections leaves the table unchanged, also after a run that failed.
    Rewritten months get as many files as their size needs.

    With `applied_path`, corrections arrive in parts (a stream): that table
    remembers, per flight, the revision applied last (time, id, change type),
    partitioned by month like the flight table. A part's winners are applied
    only where they are newer than what was applied before, so a revision that
    arrives after a newer one never overrides it, and replaying a part changes
    nothing. This memory lives in shared storage, not in executor state.
    """
    winners = with_month(winning_revisions(revisions)).persist(StorageLevel.MEMORY_AND_DISK)
    months = [tuple(r) for r in winners.select(FLIGHT_MONTH).distinct().collect()]
    if not months:
        winners.unpersist()
        return 0
    newest = winners
    if applied_path is not None and versions(spark, applied_path):
        seen = read_current(spark, applied_path, winners.select(*APPLIED_COLUMNS).schema, [FLIGHT_MONTH])
        seen = seen.where(is_any_of([FLIGHT_MONTH], months)).select(
            *FLIGHT_KEY, F.col("REVISED_AT").alias("_at"), F.col("REVISION_ID").alias("_id")
        )
        newer = F.col("_at").isNull() | (F.struct("REVISED_AT", "REVISION_ID") > F.struct("_at", "_id"))
        newest = winners.join(seen, FLIGHT_KEY, "left").where(newer).drop("_at", "_id")
    stored = read_current(spark, path, STORED_SCHEMA, [FLIGHT_MONTH]).where(is_any_of([FLIGHT_MONTH], months))
    merge = lambda flights, changes, **layout: apply_revisions(flights.select(*FLIGHT_COLUMNS), changes.drop(FLIGHT_MONTH), deduplicated=True, won=True, **layout)
    upserts = dict(newest.where("CHANGE_TYPE = 'U'").groupBy(FLIGHT_MONTH).count().collect())
    folders = partition_folders(spark, path, [FLIGHT_MONTH])
    touched = {x[0]: f"/{FLIGHT_MONTH}={x[0]}" for x in months}
    held = {month: stored_bytes(spark, folders[x] + x) for month, x in touched.items() if x in folders}
    # Months whose flights were all deleted are stored without rows, or their old version would show.
    emptied = [x for x in months if x[0] not in upserts and x[0] is not None]
    if emptied:
        within = is_any_of([FLIGHT_MONTH], emptied)
        left = with_month(merge(stored.where(within), newest.where(within))).select(FLIGHT_MONTH).distinct().collect()
        emptied = sorted({*emptied} - {tuple(r) for r in left})
    sizes = _merged_bytes(stored, held, upserts)
    lay_out = lambda rows: bucket_by_size(with_month(rows), [FLIGHT_MONTH], sizes, FLIGHT_KEY, bucket="_bucket")
    merged = merge(stored, newest, lay_out=lay_out, within=(FLIGHT_MONTH, "_bucket"))
    write_version(merged.drop("_bucket"), path, [FLIGHT_MONTH], emptied)
    if applied_path is not None:
        # Recorded after the flight table, so a replay after a failure re-applies the same winners.
        upsert(spark, applied_path, newest.select(*APPLIED_COLUMNS), FLIGHT_KEY, partition_by=[FLIGHT_MONTH])
    winners.unpersist()
    return len(months)
