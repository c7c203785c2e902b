"""Nightly jobs that take each new arrival file of the order feed exactly once.

The run ledger remembers which arrivals a job has taken.  A job's ledger row is the
last thing it writes, and each of its other writes can be repeated, so a job that
stopped anywhere can be started again: it neither repeats nor skips an arrival.

``load_arrivals`` merges arrivals into a table.  Rows may come late, so the newest
version of each order decides, deletions included; a small table remembers it between
runs.  ``audit_arrivals`` keeps counts and sketches of the arrivals' cells up to date
from the new files alone.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import sql_text as q
from cellguard.functions.cells import is_eligible
from cellguard.functions.ciphers import Cipher, MockCipher
from cellguard.operators.audit import unpack_cells
from cellguard.operators.feed import load_newest, newest_versions
from cellguard.operators.key_checks import require_key, with_key_check
from cellguard.operators.protect import eligible_mask, encrypt_columns
from cellguard.plans.common import ORDER_TARGETS
from cellguard.plans.store import JOB_RUNS_SCHEMA, TableStore
from cellguard.session import new_workspace
from cellguard.sources.tables import matching_paths

LOAD_JOB = "nightlyOrderLoad"
AUDIT_JOB = "nightlyFeedAudit"
LOAD_COUNTERS = ("rows_read", "cells_encrypted", "orders_inserted", "orders_updated", "orders_deleted")


def arrivals_in(spark: SparkSession, folder: str, feed: str) -> list[str]:
    """The arrival files ``<feed>_<number>`` of a folder, by number."""
    names = [p.rstrip("/").rsplit("/", 1)[1].removesuffix(".parquet") for p in matching_paths(spark, f"{folder.rstrip('/')}/{feed}_*.parquet")]
    return sorted((n for n in names if re.fullmatch(r"\d+", n[len(feed) + 1 :])), key=lambda n: int(n[len(feed) + 1 :]))


def finished_runs(store: TableStore, job: str, counters: Sequence[str] = ()) -> DataFrame:
    """The job's finished runs: run_no, arrival and the given counters, from the ledger."""
    runs = store.ledger("job_runs").where((F.col("job_name") == job) & (F.col("status") == "COMPLETED"))
    noted = runs.select(F.map_from_entries("parameters").alias("p"))
    return noted.select(
        F.col("p")["run_no"].cast("int").alias("run_no"), F.col("p")["arrival"].alias("arrival"), *[F.col("p")[c].cast("long").alias(c) for c in counters]
    )


def _take_new(store: TableStore, job: str, arrivals: Sequence[str], take) -> None:
    """Call ``take(name, run_no)`` for each arrival that the job hasn't taken yet, and note it with the counters returned."""
    taken = {r["arrival"]: r["run_no"] for r in finished_runs(store, job).collect()}
    for name in arrivals:
        if name in taken:
            continue
        run_no, started = len(taken) + 1, datetime.now(timezone.utc)
        counters = take(name, run_no)
        noted = [(k, str(v)) for k, v in {"run_no": run_no, "arrival": name, **counters}.items()]
        row = (int(time.time() * 1000), job, noted, "COMPLETED", started, datetime.now(timezone.utc), "")
        store.append_ledger("job_runs", store.spark.createDataFrame([row], JOB_RUNS_SCHEMA))
        taken[name] = run_no


def load_arrivals(
    store: TableStore, table: str, arrivals: Sequence[str], columns: Sequence[str], *, key: str = "order_id", cipher: Cipher | None = None
) -> DataFrame:
    """Merge each new arrival into ``table``, one run each, with its ``columns`` protected.

    After a run every order in the arrivals so far is as its newest row says: greatest
    ``updated_at`` (NULL lowest), then ``ingested_at``, then the earlier run, then a
    deletion.  Other orders stay.  Returns one row for each run so far, with its counters.
    """
    cipher = cipher or MockCipher()

    def take(name: str, run_no: int) -> dict[str, int]:
        arrived = store.require(name)
        held = require_key(store.require(table), columns, cipher)
        # Written before the table changes: it also says which orders the table held until then.
        memory = f"{table}_newest_{run_no}"
        if store.read(memory) is None:
            store.write(memory, newest_versions(store.read(f"{table}_newest_{run_no - 1}"), arrived, held, run_no, key))
        newest = store.require(memory)
        merged, changes = load_newest(held, arrived, newest, run_no, key)
        store.write(table, with_key_check(encrypt_columns(merged, columns, cipher, recognise_own=True), columns, cipher))
        masks = eligible_mask(arrived, columns, cipher=cipher, recognise_own=True).values()
        cells = sum((m.cast("long") for m in masks), F.lit(0))
        read = arrived.agg(F.count("*").alias("rows_read"), F.coalesce(F.sum(cells), F.lit(0)).alias("cells_encrypted")).first()
        return {**read.asDict(), **changes.first().asDict()}

    _take_new(store, LOAD_JOB, arrivals, take)
    return finished_runs(store, LOAD_JOB, LOAD_COUNTERS).drop("arrival")


def nightly_order_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order feed's arrival files into crm_order, one run each; one row per run with its counters."""
    store = TableStore(spark, sf_dir, new_workspace(spark, "nightly-load"))
    return load_arrivals(store, "crm_order", arrivals_in(spark, sf_dir, "order_feed"), ORDER_TARGETS)


# The registers of a sketch are 2**SKETCH_BITS; its standard error is 1.04 / sqrt(registers), here 0.8 percent.
SKETCH_BITS = 14
AUDIT_TABLE = "feed_audit"


def audit_arrivals(store: TableStore, arrivals: Sequence[str], columns: Sequence[str], *, date: str = "order_date") -> DataFrame:
    """Bring the stored audit up to date from each new arrival; a run reads its own arrival only.

    One row for each run, month of ``date`` and column: all cells so far, those holding
    plaintext, and an estimate of the distinct plaintext values.  The stored sketches
    can be merged but don't give values back.
    """

    def take(name: str, run_no: int) -> dict[str, int]:
        month = F.trunc(date, "month").alias("month")
        value = F.when(is_eligible("value"), F.col("value"))
        cells = unpack_cells(store.require(name).withColumn("month", month), ["month"], columns)
        new = cells.groupBy("month", "column_name").agg(
            F.count("*").alias("cells"), F.count(value).alias("plaintext_cells"), F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch")
        )
        kept = store.read(AUDIT_TABLE)
        if kept is None:
            total = new
        else:
            # A run that stopped after this table was written is replaced.
            kept = kept.where(F.col("run_no") < run_no)
            both = new.union(kept.where(F.col("run_no") == run_no - 1).select(new.columns))
            total = both.groupBy("month", "column_name").agg(
                F.sum("cells").alias("cells"), F.sum("plaintext_cells").alias("plaintext_cells"), F.hll_union_agg("sketch").alias("sketch")
            )
        total = total.withColumn("run_no", F.lit(run_no))
        store.write(AUDIT_TABLE, total if kept is None else kept.unionByName(total))
        return {}

    _take_new(store, AUDIT_JOB, arrivals, take)
    distinct = F.when(F.col("plaintext_cells") == 0, 0.0).otherwise(F.hll_sketch_estimate("sketch").cast("double"))
    return store.require(AUDIT_TABLE).select("run_no", "month", "column_name", "cells", "plaintext_cells", distinct.alias("distinct_values"))


def audit_new_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The privacy audit of the order feed's recipient columns after each of its arrival files."""
    store = TableStore(spark, sf_dir, new_workspace(spark, "arrival-audit"))
    return audit_arrivals(store, arrivals_in(spark, sf_dir, "order_feed"), ("recipient_name", "recipient_phone"))


_FEED_SQL = " UNION ALL ".join(f"SELECT {n} AS run_no, * FROM order_feed_{n}" for n in (1, 2, 3))
NIGHTLY_ORDER_LOAD_SQL = f"""
WITH f AS ({_FEED_SQL}),
runs AS (SELECT unnest([1, 2, 3]) AS r),
newest AS (
  SELECT r, order_id, run_no, op = 'D' AS gone FROM runs JOIN f ON run_no <= r
  QUALIFY row_number() OVER (PARTITION BY r, order_id
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, run_no, op = 'D' DESC) = 1),
steps AS (
  SELECT n.r, n.run_no, NOT n.gone AS present, coalesce(NOT p.gone, o.order_id IS NOT NULL) AS before
  FROM newest n LEFT JOIN newest p ON p.r = n.r - 1 AND p.order_id = n.order_id LEFT JOIN crm_order o ON o.order_id = n.order_id),
changed AS (
  SELECT r, count(*) FILTER (WHERE present AND NOT before) AS orders_inserted,
    count(*) FILTER (WHERE present AND before AND run_no = r) AS orders_updated,
    count(*) FILTER (WHERE before AND NOT present) AS orders_deleted FROM steps GROUP BY r)
SELECT run_no, count(*) AS rows_read,
  CAST(sum(CAST({q.is_eligible('recipient_name')} AS INT) + CAST({q.is_eligible('recipient_phone')} AS INT)) AS BIGINT) AS cells_encrypted,
  any_value(orders_inserted) AS orders_inserted, any_value(orders_updated) AS orders_updated, any_value(orders_deleted) AS orders_deleted
FROM f JOIN changed ON r = run_no GROUP BY run_no
"""
