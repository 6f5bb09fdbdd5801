"""Cleaning, the modelling-row filter and completeness counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.columns import all_filled, clamp_negative
from punctuality.schema import MODEL_COLUMNS

CLEANED_VIEW = "cleaned_flights"


def clean_delays(df: DataFrame, cols: tuple[str, ...] = ("DEP_DELAY", "ARR_DELAY")) -> DataFrame:
    """Set negative delays in `cols` to 0.0 in place; NULL stays NULL.

    Every other column, including the delay flag, delay groups and cause
    minutes, keeps its value; the row count does not change.
    """
    return df.withColumns({c: clamp_negative(c) for c in cols if c in df.columns})


def publish(df: DataFrame, name: str = CLEANED_VIEW) -> DataFrame:
    """Register `df` as a session view so SQL reports can read it by name."""
    df.createOrReplaceTempView(name)
    return df


def _dtypes(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def complete_rows(df: DataFrame, preset: str = "tree") -> DataFrame:
    """Rows with no NULL or NaN in the preset's modelling columns.

    The check is on the preset's modelling columns only: cause minutes and
    other unused columns never drop a row. Repeated rows stay.
    """
    cols = MODEL_COLUMNS[preset]
    return df.where(all_filled(cols, _dtypes(df)))


def modelling_rows(flights: DataFrame, preset: str = "tree") -> DataFrame:
    """Cleaned flights that are complete in the preset's modelling columns."""
    return complete_rows(clean_delays(flights), preset)


def completeness_counts(flights: DataFrame, presets: tuple[str, ...] = ("tree", "linear")) -> DataFrame:
    """Rows before and after the completeness filter, per preset, in one scan."""
    types = _dtypes(flights)
    aggs = [F.count(F.lit(1)).alias("rows_before")]
    for p in presets:
        aggs.append(F.count_if(all_filled(MODEL_COLUMNS[p], types)).alias(f"after_{p}"))
    wide = flights.agg(*aggs)
    stack = ", ".join(f"'{p}', after_{p}" for p in presets)
    return wide.selectExpr(f"stack({len(presets)}, {stack}) as (preset, rows_after)", "rows_before").select(
        "preset", F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint")
    )
