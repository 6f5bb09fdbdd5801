"""Readers for the stored tables and for CSV delivery folders.

Every reader applies the feed's explicit schema: no type is guessed from the
data, and a scan reads only the columns a query later selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.schema import FEED_SCHEMA, TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table; if `name` is a known table, cast to its schema.

    Casting only changes columns whose stored type differs, so on conforming
    files the projection is free and column pruning still reaches the scan.
    """
    df = spark.read.parquet(path)
    schema = TABLE_SCHEMAS.get(name or "")
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[field.name].dataType != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder of Parquet tables, with its schema."""
    return read_table(spark, table_path(base_dir, name), name)


def read_flight_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a folder of CSV delivery files with headers.

    By default the feed schema is applied (plus the unnamed trailing field,
    which Spark names by its place, `_c26`); `infer=True` reproduces a header-and-inference
    read, at the cost of an extra pass over the files.
    """
    # City names can carry leading or trailing spaces; keep them as delivered.
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if infer:
        return reader.option("inferSchema", True).csv(path)
    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField(f"_c{len(FEED_SCHEMA)}", T.StringType(), True)])
    return reader.schema(schema).option("dateFormat", "yyyy-MM-dd").csv(path)
