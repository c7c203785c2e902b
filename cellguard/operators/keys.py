"""Checking that a declared key can identify rows, and setting aside rows it cannot.

Parquet carries no constraints, so before a keyed update the key is checked:
no NULL key part and no key held by two rows.  Both checks group by the key
with map-side partial aggregation, so a key repeated in a third of all rows
arrives at the reducer as one partial count per task, not as its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL parts included): the key and how many rows hold it."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def check_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row: row_count, null_key_rows, duplicate_key_rows and ok."""
    if not keys:
        raise ValueError(f"{table_name}: no key columns")
    grouped = key_counts(df.select(*keys), keys).withColumn("_null", any_null(keys))
    summary = grouped.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_key_rows"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "null_key_rows",
        "duplicate_key_rows",
        ((F.col("null_key_rows") == 0) & (F.col("duplicate_key_rows") == 0)).alias("ok"),
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys (without NULL parts) that more than one row holds, one row each."""
    return (
        key_counts(df.where(~any_null(keys)).select(*keys), keys)
        .where(F.col("_rows") > 1)
        .select(*keys, F.lit(True).alias("_dup"))
    )


def label_key_problems(df: DataFrame, keys: Sequence[str], repeated: DataFrame | None = None) -> DataFrame:
    """All rows plus ``reason``: 'null_key', 'duplicate_key' or NULL for a usable key.

    Repeated keys are found by joining the rows with ``repeated_keys``, a
    frame far smaller than the table (pass it in to reuse one computation
    for several outputs).  When it is small, adaptive execution broadcasts
    it; a hot key otherwise makes one skewed join partition on the table
    side, which adaptive execution splits.
    """
    if repeated is None:
        repeated = repeated_keys(df, keys)
    # Rows with a NULL key can't match; in the join they would all meet in one task.
    nulls = df.where(any_null(keys)).select("*", F.lit("null_key").alias("reason"))
    joined = df.where(~any_null(keys)).join(repeated, list(keys), "left")
    return joined.select(*df.columns, F.when(F.col("_dup"), F.lit("duplicate_key")).alias("reason")).unionByName(nulls)


def quarantine_bad_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into (kept rows, quarantined rows with reason); together they are the input."""
    labelled = label_key_problems(df, keys)
    kept = labelled.where(F.col("reason").isNull()).drop("reason")
    quarantined = labelled.where(F.col("reason").isNotNull())
    return kept, quarantined
