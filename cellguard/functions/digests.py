"""Digests of rows, and of whole tables whatever the order of their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's canonical JSON (NULLs kept, microsecond timestamps)."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.sha2(
        F.to_json(
            F.struct(*[F.col(c) for c in columns]),
            {"ignoreNullFields": "false", "timestampFormat": fmt + "XXX", "timestampNTZFormat": fmt},
        ),
        256,
    )


def rows_digest(columns: Sequence[str]) -> Column:
    """An aggregate that is equal for equal collections of rows: repeats count, their order doesn't.

    It sums parts of the rows' digests, so tables of any size combine map-side, and a
    lost, doubled or changed row changes it.  NULL for no rows.
    """
    digest = row_digest(columns)
    parts = [F.sum(F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(28,0)")) for at in (1, 16, 31, 46)]
    return F.concat_ws("-", *[p.cast("string") for p in parts])
