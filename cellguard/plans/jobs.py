"""Ready-made migration queries: full runs, dry runs, one table, backups, ranges.

Each run writes into a fresh folder under the shared checkpoint folder (see
``cellguard.session``); the source folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import sql_text as q
from cellguard.functions.ciphers import Cipher, MockCipher
from cellguard.operators import control, keys as keyops, ledger, protect
from cellguard.operators.key_checks import require_key, with_key_check
from cellguard.operators.ranges import protect_in_key_ranges
from cellguard.plans.common import ITEM_TARGETS, ORDER_TARGETS, USER_TARGETS, load
from cellguard.plans.migration import MigrationOptions, mark_complete, run_migration, run_one_table
from cellguard.plans.store import TableStore
from cellguard.session import new_workspace, shared_dir

RUN_COLUMNS = ["table_name", "run_order", "rows_read", "rows_written", "rows_filtered", "cells_encrypted", "status"]


def store_for(spark: SparkSession, sf_dir: str, label: str) -> TableStore:
    return TableStore(spark, sf_dir, new_workspace(spark, label))


def migrate_all_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Protect every active table of the control table, stopping at the first failure."""
    results = run_migration(store_for(spark, sf_dir, "migrate"), MigrationOptions())
    return results.select(*RUN_COLUMNS)


def migrate_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a full run would do, computed without writing a table, status or ledger row."""
    results = run_migration(store_for(spark, sf_dir, "dry-run"), MigrationOptions(dry_run=True))
    return results.select(*RUN_COLUMNS)


def migrate_one_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manual run of crm_customer; returns the table as written (unchanged if not active)."""
    return run_one_table(store_for(spark, sf_dir, "one-table"), "crm_customer")


MIGRATE_ONE_TABLE_SQL = f"""
WITH go AS (SELECT count(*) > 0 AS active FROM migration_config
            WHERE target_table_name = 'crm_customer' AND (status IS NULL OR status = 'ACTIVE'))
SELECT customer_id, customer_name,
  CASE WHEN (SELECT active FROM go) THEN {q.protect_mock('phone')} ELSE phone END AS phone,
  CASE WHEN (SELECT active FROM go) THEN {q.protect_mock('email')} ELSE email END AS email,
  address, created_at, updated_at
FROM crm_customer
"""


def protect_with_backup(store: TableStore, table: str, columns, cipher: Cipher | None = None) -> DataFrame:
    """Add missing _bak columns, keep each protected cell's original there, write both in one pass."""
    cipher = cipher or MockCipher()
    df = require_key(store.require(table), columns, cipher)
    store.write(table, with_key_check(protect.backup_columns(df, columns, cipher, recognise_own=True), columns, cipher))
    return store.require(table)


def migrate_with_backup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user protected, with each original kept in its _bak column."""
    return protect_with_backup(store_for(spark, sf_dir, "backup"), "tb_user", USER_TARGETS)


def _backup_select(c: str) -> str:
    return f"CASE WHEN {q.is_eligible(c)} THEN {c} ELSE {c}_bak END AS {c}_bak"


MIGRATE_WITH_BACKUP_SQL = (
    f"SELECT user_id, {q.protect_mock('name')} AS name, {q.protect_mock('mobile_no')} AS mobile_no, "
    f"{_backup_select('name')}, {_backup_select('mobile_no')} FROM tb_user"
)


def restore_table(store: TableStore, table: str, columns) -> DataFrame:
    """Write the table with every backed-up original put back; backups are kept."""
    df = store.require(table)
    restored = protect.restore_from_backup(df, columns)
    for c in columns:
        # Cells without a backup may still be protected, so the key check stays.
        restored = restored.withMetadata(c, df.schema[c].metadata)
    store.write(table, restored)
    return store.require(table)


def restore_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user rolled back to its backed-up originals."""
    return restore_table(store_for(spark, sf_dir, "restore"), "tb_user", USER_TARGETS)


RESTORE_TABLES_SQL = (
    "SELECT user_id, coalesce(name_bak, name) AS name, coalesce(mobile_no_bak, mobile_no) AS mobile_no, "
    "name_bak, mobile_no_bak FROM tb_user"
)


def label_keys(store: TableStore, table: str, key_cols) -> DataFrame:
    """The table's rows with ``reason`` for unusable keys.

    The repeated keys (a small frame) are computed once and checkpointed, so
    the several writes that follow share one key shuffle.
    """
    df = store.require(table)
    shared_dir(store.spark)
    repeated = keyops.repeated_keys(df, key_cols).checkpoint()
    return keyops.label_key_problems(df, key_cols, repeated)


def quarantine_table(store: TableStore, table: str, key_cols) -> tuple[DataFrame, DataFrame]:
    """Write a table's usable-key rows as its new version and the rest to ``<table>_quarantine``.

    Returns (kept, quarantined) as written.
    """
    labelled = label_keys(store, table, key_cols)
    store.write(f"{table}_quarantine", labelled.where(F.col("reason").isNotNull()))
    store.write(table, labelled.where(F.col("reason").isNull()).drop("reason"))
    return store.require(table), store.require(f"{table}_quarantine")


def migrate_with_quarantine(
    store: TableStore, table: str, columns, cipher: Cipher | None = None, schema: str = "public"
) -> tuple[DataFrame, dict]:
    """Protect a table after setting aside rows whose key is NULL in part or repeated.

    The key comes from the catalog.  Quarantined rows (with their reason) and
    the protected kept rows are written as two tables; the counters are
    observed on the writing passes.  Returns the protected table and the
    report (rows read, written, filtered and set aside).
    """
    cipher = cipher or MockCipher()
    pk = control.primary_keys(store.require("table_constraints"), store.require("key_column_usage"), schema)
    row = pk.where(F.col("table_name") == F.lit(table)).first()
    if row is None or not row["key_columns"]:
        raise LookupError(f"{table} has no primary key")
    require_key(store.require(table), columns, cipher)
    labelled = label_keys(store, table, list(row["key_columns"]))

    bad = Observation(f"quarantine_{table}")
    quarantined = labelled.where(F.col("reason").isNotNull()).observe(bad, F.count(F.lit(1)).alias("n"))
    store.write(f"{table}_quarantine", quarantined)

    any_elig = F.lit(False)
    for mask in protect.eligible_mask(store.require(table), columns, cipher=cipher, recognise_own=True).values():
        any_elig = any_elig | mask
    good = Observation(f"kept_{table}")
    kept = labelled.where(F.col("reason").isNull()).drop("reason").observe(
        good, F.count(F.lit(1)).alias("read"), F.count_if(any_elig).alias("written")
    )
    store.write(table, with_key_check(protect.encrypt_columns(kept, columns, cipher, recognise_own=True), columns, cipher))
    report = {
        "rows_read": good.get["read"],
        "rows_written": good.get["written"],
        "rows_filtered": good.get["read"] - good.get["written"],
        "rows_set_aside": bad.get["n"],
    }
    return store.require(table), report


def migrate_composite_key_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """order_item keyed by (order_id, product_id): bad keys set aside, price protected."""
    out, _ = migrate_with_quarantine(store_for(spark, sf_dir, "composite"), "order_item", ITEM_TARGETS)
    return out.select("order_id", "product_id", "quantity", "price")


MIGRATE_COMPOSITE_KEY_TABLE_SQL = f"""
SELECT order_id, product_id, quantity, {q.protect_mock('price')} AS price
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS n FROM order_item)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND n = 1
"""


RANGE_ROWS = 100_000


def migrate_resume_in_key_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order protected in ranges of 100,000 rows by order_id, one row per range."""
    root = new_workspace(spark, "ranges")
    progress = protect_in_key_ranges(load(spark, sf_dir, "crm_order"), "order_id", ORDER_TARGETS, root, RANGE_ROWS)
    return progress.select("range_no", "low_key", "high_key", "rows_read", "rows_written", "cells_encrypted")


MIGRATE_RESUME_IN_KEY_RANGES_SQL = f"""
SELECT CAST(range_no AS INTEGER) AS range_no, min(order_id) AS low_key, max(order_id) AS high_key,
  count(*) AS rows_read,
  count(*) FILTER (WHERE {q.is_eligible('recipient_phone')} OR {q.is_eligible('recipient_name')}) AS rows_written,
  sum(CAST({q.is_eligible('recipient_phone')} AS BIGINT) + CAST({q.is_eligible('recipient_name')} AS BIGINT))
    AS cells_encrypted
FROM (SELECT *, (row_number() OVER (ORDER BY order_id) - 1) // {RANGE_ROWS} + 1 AS range_no FROM crm_order)
GROUP BY range_no
"""


def rekey_table(store: TableStore, table: str, columns, old: Cipher, new: Cipher) -> DataFrame:
    """Re-encrypt a table's protected cells from ``old`` to ``new`` and publish it.

    The plaintext exists only inside the projection; no plaintext column is
    ever written.  From then on runs under the new key are accepted and those
    under the old one refused.
    """
    df = require_key(store.require(table), columns, old)
    store.write(table, with_key_check(protect.rekey_columns(df, columns, old, new), columns, new))
    return store.require(table)


def composite_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counters of the order_item migration: rows read, written, filtered and set aside."""
    _, report = migrate_with_quarantine(store_for(spark, sf_dir, "composite-report"), "order_item", ITEM_TARGETS)
    return spark.createDataFrame(
        [("order_item", report["rows_read"], report["rows_written"], report["rows_filtered"], report["rows_set_aside"])],
        "table_name string, rows_read bigint, rows_written bigint, rows_filtered bigint, rows_set_aside bigint",
    )


COMPOSITE_KEY_REPORT_SQL = f"""
WITH t AS (
  SELECT *, order_id IS NOT NULL AND product_id IS NOT NULL
    AND count(*) OVER (PARTITION BY order_id, product_id) = 1 AS kept
  FROM order_item)
SELECT 'order_item' AS table_name, count(*) FILTER (WHERE kept) AS rows_read,
  count(*) FILTER (WHERE kept AND {q.is_eligible('price')}) AS rows_written,
  count(*) FILTER (WHERE kept AND NOT {q.is_eligible('price')}) AS rows_filtered,
  count(*) FILTER (WHERE NOT kept) AS rows_set_aside
FROM t
"""


def purge_backups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user with every backup cleared that its protected cell gives back, written as a new version."""
    store = store_for(spark, sf_dir, "purge")
    store.write("tb_user", protect.purge_backups(store.require("tb_user"), USER_TARGETS))
    return store.require("tb_user")


PURGE_BACKUPS_SQL = """
SELECT user_id, name, mobile_no,
  CASE WHEN name = '[ENCRYPTED]' || name_bak THEN NULL ELSE name_bak END AS name_bak,
  CASE WHEN mobile_no = '[ENCRYPTED]' || mobile_no_bak THEN NULL ELSE mobile_no_bak END AS mobile_no_bak
FROM tb_user
"""


def settle_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set the last run's finished tables to COMPLETE from the ledger; one row per step with its outcome."""
    return settle_run(store_for(spark, sf_dir, "settle"))


def settle_run(store: TableStore) -> DataFrame:
    """Make up for the status updates that the store's last run lost; one row per step with its outcome."""
    steps = ledger.settled_steps(store.ledger("job_runs"), store.ledger("step_runs"), store.require("migration_config"))
    mark_complete(store, steps.select("table_name", (F.col("outcome") != "not_completed").alias("succeeded")))
    return steps


SETTLE_RUN_STATUS_SQL = """
WITH c AS (SELECT target_table_name AS t, bool_and(coalesce(status = 'COMPLETE', false)) AS done FROM migration_config GROUP BY 1)
SELECT step_execution_id, substr(step_name, 16) AS table_name, status AS step_status,
  CASE WHEN status IS DISTINCT FROM 'COMPLETED' THEN 'not_completed' WHEN done IS NULL THEN 'no_control_row'
    WHEN done THEN 'already_complete' ELSE 'marked_complete' END AS outcome
FROM step_runs LEFT JOIN c ON t = substr(step_name, 16)
WHERE run_id = (SELECT max(run_id) FROM job_runs) AND starts_with(step_name, 'encryptionStep_')
"""

# The zone of the order tables' local times.
ORDER_ZONE = "+09:00"


def edits_during_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per migration step over crm_order: the order changes made while it ran, and of how many orders.

    The step and order of each change are written as ``orders_to_recheck``.
    """
    store = store_for(spark, sf_dir, "edits")
    steps = load(spark, sf_dir, "step_runs")
    changes = ledger.changes_during_steps(steps, load(spark, sf_dir, "order_feed"), "crm_order", ORDER_ZONE)
    store.write("orders_to_recheck", changes.select("step_execution_id", "order_id"))
    counts = store.require("orders_to_recheck").groupBy("step_execution_id").agg(
        F.count("*").alias("changes"), F.count_distinct("order_id").alias("orders")
    )
    ended = steps.where((F.col("step_name") == f"{ledger.STEP_PREFIX}crm_order") & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return ended.select("step_execution_id", "run_id").join(counts, "step_execution_id", "left").fillna(0, ["changes", "orders"])


EDITS_DURING_MIGRATION_SQL = """
WITH f AS (SELECT DISTINCT *, epoch_us(updated_at) - 9 * 3600000000 AS at FROM order_feed)
SELECT step_execution_id, run_id, count(f.order_id) AS changes, count(DISTINCT f.order_id) AS orders
FROM step_runs s LEFT JOIN f ON f.at BETWEEN epoch_us(s.start_time) AND epoch_us(s.end_time)
WHERE step_name = 'encryptionStep_crm_order' AND start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY ALL
"""
