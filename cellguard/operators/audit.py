"""Reports on the protection state of target cells.

Every report reads each table once.  Per-cell reports unpack a row's target
columns with ``inline(array(struct(...)))`` (one scan, a generator, no
union of scans); counting reports aggregate with ``count_if`` so each task
emits one partial row and the shuffle carries partial counts, not cells.
Multi-table reports combine the per-table results with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.functions.cells import (
    STATE_BLANK,
    STATE_NULL,
    STATE_PROTECTED,
    byte_length,
    cell_state,
    char_length,
    has_value,
    is_eligible,
    is_protected,
    is_shaped,
    mock_layers,
)
from cellguard.functions.ciphers import Cipher, MockCipher


@dataclass(frozen=True)
class Target:
    """One table's target columns: a name for reports, the data, its key and its targets."""

    name: str
    df: DataFrame
    keys: tuple[str, ...]
    columns: tuple[str, ...]

    @staticmethod
    def of(name: str, df: DataFrame, keys: Sequence[str] | str, columns: Sequence[str]) -> "Target":
        keys = (keys,) if isinstance(keys, str) else tuple(keys)
        return Target(name, df, keys, tuple(columns))


def _text(df: DataFrame, c: str) -> Column:
    return F.col(c) if dict(df.dtypes)[c] == "string" else F.col(c).cast("string")


def unpack_cells(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per (row, target column): keys, column_name, value (as text)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _text(df, c).alias("value")) for c in columns])
    return df.select(*keys, F.inline(cells))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def classify_cells(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per row and target: state ('null', 'blank', 'protected', 'plaintext'), eligibility and length."""
    cells = unpack_cells(df, keys, columns)
    v = F.col("value")
    return cells.select(
        *keys,
        "column_name",
        cell_state(v).alias("state"),
        is_eligible(v).alias("eligible"),
        char_length(v).alias("length"),
    )


def audit_encryption(targets: Sequence[Target]) -> DataFrame:
    """Per table and column: cells and how many are NULL, blank, protected or plaintext."""
    frames = []
    for t in targets:
        aggs = []
        for c in t.columns:
            v = _text(t.df, c)
            aggs += [
                F.count_if(v.isNull()).alias(f"{c}__null"),
                F.count_if(v.isNotNull() & ~has_value(v)).alias(f"{c}__blank"),
                F.count_if(is_protected(v)).alias(f"{c}__protected"),
                F.count_if(is_eligible(v)).alias(f"{c}__plaintext"),
            ]
        counted = t.df.agg(F.count(F.lit(1)).alias("cells"), *aggs)
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_cells"),
                    F.col(f"{c}__blank").alias("blank_cells"),
                    F.col(f"{c}__protected").alias("protected_cells"),
                    F.col(f"{c}__plaintext").alias("plaintext_cells"),
                )
                for c in t.columns
            ]
        )
        frames.append(
            counted.select(F.lit(t.name).alias("table_name"), "cells", F.inline(per_column)).select(
                "table_name",
                "column_name",
                "cells",
                "null_cells",
                "blank_cells",
                "protected_cells",
                "plaintext_cells",
            )
        )
    return _union(frames)


def _row_key(t: Target) -> Column:
    if len(t.keys) != 1:
        raise ValueError(f"{t.name}: a single-column key is needed for row_key")
    return F.col(t.keys[0]).cast("bigint").alias("row_key")


def plaintext_residue(targets: Sequence[Target]) -> DataFrame:
    """Every eligible (still plaintext) cell: table, row key, column and length, never the value."""
    frames = []
    for t in targets:
        cells = unpack_cells(t.df.select(*t.keys, *t.columns), t.keys, t.columns)
        frames.append(
            cells.where(is_eligible(F.col("value"))).select(
                F.lit(t.name).alias("table_name"),
                _row_key(t),
                "column_name",
                char_length("value").alias("value_length"),
            )
        )
    return _union(frames)


def double_encryption_report(targets: Sequence[Target]) -> DataFrame:
    """Cells whose value starts with the mock prefix two or more times in a row."""
    frames = []
    for t in targets:
        cells = unpack_cells(t.df.select(*t.keys, *t.columns), t.keys, t.columns)
        layered = cells.select(_row_key(t), "column_name", mock_layers("value").alias("layers"))
        frames.append(
            layered.where(F.col("layers") >= 2).select(
                F.lit(t.name).alias("table_name"), "row_key", "column_name", "layers"
            )
        )
    return _union(frames)


def detector_disagreement(targets: Sequence[Target], cipher: Cipher) -> DataFrame:
    """Cells where the shape test and trial decryption under ``cipher`` disagree."""
    frames = []
    for t in targets:
        cells = unpack_cells(t.df.select(*t.keys, *t.columns), t.keys, t.columns)
        v = F.col("value")
        judged = cells.select(
            _row_key(t), "column_name", is_shaped(v).alias("shaped"), cipher.opens(v).alias("decrypts")
        )
        frames.append(
            judged.where(F.col("shaped") != F.col("decrypts")).select(
                F.lit(t.name).alias("table_name"), "row_key", "column_name", "shaped", "decrypts"
            )
        )
    return _union(frames)


def backup_consistency(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Counts per target and class: protected or plaintext, with or without a backup, or empty."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(b).isNotNull().alias("has_bak"))
            for c, b in pairs
        ]
    )
    unpacked = df.select(F.inline(cells))
    state = cell_state(F.col("value"))
    state_class = (
        F.when(state.isin(STATE_NULL, STATE_BLANK), F.lit("empty"))
        .when((state == STATE_PROTECTED) & F.col("has_bak"), F.lit("protected_with_backup"))
        .when(state == STATE_PROTECTED, F.lit("protected_no_backup"))
        .when(F.col("has_bak"), F.lit("plaintext_with_backup"))
        .otherwise(F.lit("plaintext_no_backup"))
    )
    return unpacked.groupBy("column_name", state_class.alias("state_class")).agg(F.count(F.lit(1)).alias("cells"))


def metric_columns(
    df: DataFrame, columns: Sequence[str], *, mock_exempt: bool = True, own: Cipher | None = None
) -> list[Column]:
    """Aggregate expressions for a run's counters; usable in ``agg`` or ``observe``.

    Cells that the cipher ``own`` opens count as protected, as in a run that leaves them alone.
    """
    opened = [own.opens(_text(df, c)) if own else F.lit(False) for c in columns]
    elig = [is_eligible(_text(df, c), mock_exempt=mock_exempt) & ~o for c, o in zip(columns, opened)]
    any_elig = F.lit(False)
    n_elig = F.lit(0)
    n_prot = F.lit(0)
    for c, e, o in zip(columns, elig, opened):
        any_elig = any_elig | e
        n_elig = n_elig + e.cast("int")
        n_prot = n_prot + (is_protected(_text(df, c)) | o).cast("int")
    return [
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(any_elig).alias("rows_written"),
        F.coalesce(F.sum(n_elig), F.lit(0)).cast("bigint").alias("cells_encrypted"),
        F.coalesce(F.sum(n_prot), F.lit(0)).cast("bigint").alias("cells_already_protected"),
    ]


def per_column(t: Target, aggregates: Callable[[Column, str], Sequence[Column]]) -> DataFrame:
    """One row per target column with ``aggregates`` over its cells, also for an empty table."""
    columns = [F.struct(F.lit(c).alias("column_name"), *aggregates(_text(t.df, c), c)).alias(f"_{i}") for i, c in enumerate(t.columns)]
    found = t.df.agg(*columns)
    return found.select(F.lit(t.name).alias("table_name"), F.inline(F.array(*found.columns)))


def width_overflow_check(
    targets: Sequence[Target], widths: dict[tuple[str, str], int], cipher: Cipher | None = None
) -> DataFrame:
    """Per target column: cells that would not fit the declared width once protected."""
    cipher = cipher or MockCipher()

    def sizes(name: str) -> Callable[[Column, str], Sequence[Column]]:
        def aggregates(v: Column, c: str) -> Sequence[Column]:
            eligible, width = is_eligible(v), F.lit(widths[(name, c)])
            length = char_length(F.when(eligible, cipher.encrypt(v)).otherwise(v))
            return (
                width.cast("int").alias("width"),
                F.count_if(eligible).alias("eligible_cells"),
                F.count_if(length > width).alias("cells_over"),
                F.max(length).cast("int").alias("max_length"),
            )

        return aggregates

    return _union([per_column(t, sizes(t.name)) for t in targets])


def eligible_cell_counts(targets: Sequence[Target]) -> DataFrame:
    """Per table: value cells (protected or plaintext), protected cells and eligible cells."""
    frames = []
    for t in targets:
        value_cells = F.lit(0)
        protected = F.lit(0)
        eligible = F.lit(0)
        for c in t.columns:
            v = _text(t.df, c)
            value_cells = value_cells + has_value(v).cast("int")
            protected = protected + is_protected(v).cast("int")
            eligible = eligible + is_eligible(v).cast("int")
        frames.append(
            t.df.agg(
                F.coalesce(F.sum(value_cells), F.lit(0)).cast("bigint").alias("value_cells"),
                F.coalesce(F.sum(protected), F.lit(0)).cast("bigint").alias("protected_cells"),
                F.coalesce(F.sum(eligible), F.lit(0)).cast("bigint").alias("eligible_cells"),
            ).select(F.lit(t.name).alias("table_name"), "*")
        )
    return _union(frames)


def approx_distinct_plaintext(targets: Sequence[Target], sketch_bits: int = 14) -> DataFrame:
    """Estimate of distinct eligible values per target column, from a sketch of ``2**sketch_bits`` registers."""

    def distinct(v: Column, _: str) -> Sequence[Column]:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(is_eligible(v), v), sketch_bits))
        return (F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_distinct"),)

    return _union([per_column(t, distinct) for t in targets])


def approx_length_quantiles(targets: Sequence[Target], accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum of UTF-8 byte lengths of non-NULL cells; NULL without any."""

    def lengths(v: Column, _: str) -> Sequence[Column]:
        n = byte_length(v)
        shares = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
        return (*(F.percentile_approx(n, p, accuracy).cast("int").alias(name) for name, p in shares), F.max(n).cast("int").alias("max_length"))

    return _union([per_column(t, lengths) for t in targets])


def residue_by_period(df: DataFrame, date_column: str, columns: Sequence[str], unit: str = "month") -> DataFrame:
    """Per period of ``date_column``: rows, and per target the cells still holding plaintext.

    Grouping by a truncated date keeps one partial row per (task, period), so
    a period holding a third of all rows is no hot spot.  On a table
    partitioned by date this tells which partitions a migration still has to
    touch.
    """
    period = F.trunc(F.col(date_column), unit).alias("period")
    return df.groupBy(period).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_eligible(_text(df, c))).alias(f"{c}_plaintext") for c in columns],
    )
