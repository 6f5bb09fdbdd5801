"""Tables that a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from punctuality.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once as Parquet into a fresh folder under the shared root, and read from there.

    Later steps neither compute it again nor depend on the executors that did. The files stay
    while results are read from them, so they are compressed more than by default.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
