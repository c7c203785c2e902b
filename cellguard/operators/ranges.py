"""Protection in resumable key ranges.

``protect_in_key_ranges`` protects a table range by range, where range k
holds ranks (k-1)*R+1 .. k*R.  The table is staged once, range-partitioned
and sorted by key, with each row's position in its partition; a rank is its
partition's offset plus that position.  Each commit reads only the staged
partitions it needs, writes its batch of ranges to a folder of its own and
only then appends the ranges' high keys and counters to a progress table.
A restart continues after the last recorded range, so committed ranges are
never redone and an interrupted batch is simply written again to a new
folder (the unrecorded one is never read).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions.ciphers import Cipher, MockCipher
from cellguard.operators.key_checks import require_key, with_key_check
from cellguard.operators.protect import eligible_mask, encrypt_columns, refuse_wide
from cellguard.sources.tables import matching_paths, try_read_parquet

PROGRESS_SCHEMA = (
    "range_no int, low_key bigint, high_key bigint, rows_read bigint, rows_written bigint, "
    "cells_encrypted bigint, path string"
)


# Input splits per range partition: ~128 MB splits make ~1 GB range partitions.
SPLITS_PER_RANGE_PARTITION = 8


def range_partition_count(df: DataFrame, splits_per_partition: int = SPLITS_PER_RANGE_PARTITION) -> int:
    """How many range partitions to cut ``df`` into: follows the input's size, never below the cores.

    The session's shuffle-partition setting is a poor guide here: a fixed
    count makes partitions that grow with the table (200 of them over 100 TB
    would be 500 GB each, sorted by one task).
    """
    spark = df.sparkSession
    splits = df.rdd.getNumPartitions()
    return max(spark.sparkContext.defaultParallelism, -(-splits // splits_per_partition))


def stage_by_key(df: DataFrame, key: str, path: str, partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``key``, with each row's place in its partition.

    One shuffle, once.  Output folders are ``_pid=<partition>``; ``_pos`` is
    the 0-based position of the row inside its partition, taken in the same
    stage as the sort, so it is exact, and it is written, so later reads and
    retries see the same order.  NULL keys sort first; ties keep the order
    they were staged in.
    """
    n = partitions or range_partition_count(df)
    ordered = df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
    pid = F.spark_partition_id()
    staged = ordered.withColumns(
        {"_pid": pid, "_pos": F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)}
    )
    staged.write.mode("errorifexists").partitionBy("_pid").parquet(path)


def partition_offsets(staged: DataFrame) -> dict[int, tuple[int, int]]:
    """Per staged partition: (rows before it in key order, rows in it); one row per partition."""
    sizes = sorted((r["_pid"], r["n"]) for r in staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    out, before = {}, 0
    for pid, n in sizes:
        out[pid] = (before, n)
        before += n
    return out


def read_progress(spark: SparkSession, root: str) -> DataFrame:
    got = try_read_parquet(spark, f"{root}/_progress", PROGRESS_SCHEMA)
    return got if got is not None else spark.createDataFrame([], PROGRESS_SCHEMA)


def read_ranges_output(spark: SparkSession, root: str) -> DataFrame:
    """The protected table: every committed range's rows."""
    paths = [r["path"] for r in read_progress(spark, root).select("path").distinct().collect()]
    if not paths:
        raise LookupError("no committed range")
    return spark.read.parquet(*paths)


def protect_in_key_ranges(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    root: str,
    rows_per_range: int,
    *,
    cipher: Cipher | None = None,
    ranges_per_commit: int | None = None,
    stop_after_commits: int | None = None,
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Protect ``df`` in key ranges under ``root``, resuming after the last committed range.

    The table is first staged once under ``root/_staged``, range-partitioned
    and sorted by key (that copy holds plaintext until its owner deletes it).
    Each commit then reads only the staged partitions its ranks fall in, so
    the work per commit follows the commit's size, not the table's.  Returns
    the progress table: one row per committed range with range_no, low_key,
    high_key, rows_read, rows_written and cells_encrypted.
    ``stop_after_commits`` ends the call early, as an interruption would.
    A cell over its column's width in ``widths`` fails the commit it is in.
    Resuming under another cipher or key raises ``WrongKey``.
    """
    spark = df.sparkSession
    cipher = cipher or MockCipher()
    require_key(df, columns, cipher)
    # Only a copy whose write has committed counts; a stopped one is left aside.
    whole = matching_paths(spark, f"{root}/_staged/*/_SUCCESS")
    staged_path = whole[0].removesuffix("/_SUCCESS") if whole else f"{root}/_staged/{uuid.uuid4().hex}"
    if not whole:
        # Cells are judged once, here; the ranges' counters then read only keys and these numbers.
        masks = eligible_mask(df, columns, cipher=cipher, recognise_own=True).values()
        counted = df.withColumn("_cells", sum((m.cast("int") for m in masks), F.lit(0)))
        stage_by_key(with_key_check(counted, columns, cipher), key, staged_path)
    # The staged copy names the key that its ranges are written with, also after a restart.
    staged = require_key(spark.read.parquet(staged_path), columns, cipher)
    offsets = partition_offsets(staged)
    total_rows = sum(n for _, n in offsets.values())
    total_ranges = -(-total_rows // rows_per_range)
    if ranges_per_commit is None:
        # Enough staged partitions at a time to keep every core busy.
        share = min(1.0, 4 * spark.sparkContext.defaultParallelism / max(1, len(offsets)))
        ranges_per_commit = max(1, int(total_ranges * share))
    last_range = read_progress(spark, root).agg(F.max("range_no")).first()[0] or 0

    commits = 0
    first = last_range + 1
    while first <= total_ranges:
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
        last = min(first + ranges_per_commit - 1, total_ranges)
        lo_rank, hi_rank = (first - 1) * rows_per_range + 1, last * rows_per_range
        pids = [p for p, (before, n) in offsets.items() if before + 1 <= hi_rank and before + n >= lo_rank]
        offset = F.element_at(
            F.create_map(*[x for p in pids for x in (F.lit(p), F.lit(offsets[p][0]))]), F.col("_pid")
        )
        rank = offset + F.col("_pos") + 1
        rows = (
            staged.where(F.col("_pid").isin(pids))
            .withColumn("range_no", (F.floor((rank - 1) / F.lit(rows_per_range)) + 1).cast("int"))
            .where(F.col("range_no").between(first, last))
        )
        path = f"{root}/ranges/{first:09d}-{last:09d}-{uuid.uuid4().hex[:8]}"
        protected = encrypt_columns(rows, columns, cipher, recognise_own=True).select(*df.columns)
        protected = refuse_wide(with_key_check(protected, columns, cipher), widths or {}, "cell over declared width: ")
        protected.write.mode("errorifexists").parquet(path)
        stats = rows.groupBy("range_no").agg(
            F.min(key).cast("bigint").alias("low_key"),
            F.max(key).cast("bigint").alias("high_key"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_cells") > 0).alias("rows_written"),
            F.sum("_cells").alias("cells_encrypted"),
        )
        stats.select(
            F.col("range_no").cast("int"), "low_key", "high_key", "rows_read", "rows_written", "cells_encrypted",
            F.lit(path).alias("path"),
        ).coalesce(1).write.mode("append").parquet(f"{root}/_progress")
        commits += 1
        first = last + 1
    return read_progress(spark, root).drop("path")
