"""Proof that a written table holds exactly the rows it should."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.functions.digests import rows_digest


def compare_by_month(expected: DataFrame, written: DataFrame, date: str) -> DataFrame:
    """Per month of ``date``: rows expected, rows written, and whether both versions hold the same rows.

    Each version is read once and nothing is joined but one row a month.  Repeated rows
    count, their order doesn't.  Both versions need the same columns.
    """

    def by_month(df: DataFrame, side: str) -> DataFrame:
        month = F.trunc(date, "month").alias("month")
        return df.groupBy(month).agg(F.count("*").alias(f"rows_{side}"), rows_digest(expected.columns).alias(f"digest_{side}"))

    a, b = by_month(expected, "expected"), by_month(written, "written").withColumnRenamed("month", "written_month")
    both = a.join(b, a["month"].eqNullSafe(b["written_month"]), "full")
    # A month without date exists on both sides or on the side that has rows.
    month = F.coalesce("month", "written_month").alias("month")
    intact = F.coalesce(F.col("digest_expected") == F.col("digest_written"), F.lit(False)).alias("intact")
    return both.select(month, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_expected", "rows_written")], intact)
