"""Keyed updates of a table from a change set.

Both kinds are a left join of the table with the change set on the key,
followed by one projection:

* sparse (``apply_changes``): a changed cell is set only when the change is
  not NULL, so NULL means "leave alone";
* dense (``bulk_update``): a matched row takes every listed column, NULLs
  included.

Change rows that match no table row add nothing, and the row count never
changes.  The change set must hold one row per key (see
``newest_per_key``).  When it is small, adaptive execution turns the
shuffle join into a broadcast join at run time, after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prefixed(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched"))


def apply_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sparse keyed update: non-NULL change values replace cells; NULL never overwrites."""
    joined = table.join(_prefixed(changes, keys, columns), list(keys), "left")
    out: dict[str, Column] = {c: F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in columns}
    return joined.withColumns(out).select(*table.columns)


def bulk_update(table: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Dense keyed update: matched rows take every listed column, NULL included."""
    joined = table.join(_prefixed(changes, keys, columns), list(keys), "left")
    out: dict[str, Column] = {
        c: F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns
    }
    return joined.withColumns(out).select(*table.columns)


def newest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """For each key, the row that is greatest by ``order_by`` (then by its other values).

    Written as ``max(struct(order..., row...))`` per key rather than a
    ``row_number`` window: the aggregate combines map-side, so a key repeated
    in a third of all rows never lands in one task as rows.  Exact copies
    collapse to one; remaining ties resolve to the greatest remaining values,
    which is deterministic.  NULL orders sort lowest.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    rest = [c for c in columns if c not in order_by]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[F.col(c).alias(f"_v_{c}") for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    pick = {c: F.col("_best").getField(f"_o{order_by.index(c)}") if c in order_by else F.col("_best").getField(f"_v_{c}") for c in columns}
    return best.select(*keys, *[pick[c].alias(c) for c in columns])
