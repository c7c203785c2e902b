"""Ready-made queries on target cells: classify, protect, decrypt, back up, audit.

Each function takes (spark, folder of the tables) and returns a DataFrame.
Where DuckDB can state the same result, the ``*_SQL`` constant beside the
function does so over views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import sql_text as q
from cellguard.functions.cells import is_shaped
from cellguard.functions.ciphers import MockCipher
from cellguard.operators import audit, detector, exposure, keys, protect
from cellguard.plans.common import (
    COLUMN_WIDTHS,
    CUSTOMER_TARGETS,
    ORDER_TARGETS,
    TABLE_KEYS,
    USER_TARGETS,
    ecb,
    gcm,
    load,
    pii_targets,
    target,
)
from cellguard.plans.jobs import quarantine_table, store_for
from cellguard.plans.migration import write_protected
from cellguard.sources.tables import scan_keyed as keyed_scan

PII = (
    ("crm_customer", "customer_id", CUSTOMER_TARGETS),
    ("crm_order", "order_id", ORDER_TARGETS),
    ("tb_user", "user_id", USER_TARGETS),
)


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# --- classify_cells -------------------------------------------------------

def classify_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State, eligibility and length of every phone and email cell of crm_customer."""
    df = load(spark, sf_dir, "crm_customer")
    return audit.classify_cells(df, ["customer_id"], CUSTOMER_TARGETS)


CLASSIFY_CELLS_SQL = _union_sql(
    [
        f"SELECT customer_id, '{c}' AS column_name, {q.cell_state(c)} AS state, {q.is_eligible(c)} AS eligible, "
        f"CAST(length({c}) AS INTEGER) AS length FROM crm_customer"
        for c in CUSTOMER_TARGETS
    ]
)


# --- protection -----------------------------------------------------------

def encrypt_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order with eligible recipient cells protected by the mock cipher."""
    return protect.encrypt_columns(load(spark, sf_dir, "crm_order"), ORDER_TARGETS, MockCipher())


ENCRYPT_COLUMNS_SQL = (
    f"SELECT order_id, customer_id, order_date, {q.protect_mock('recipient_name')} AS recipient_name, "
    f"{q.protect_mock('recipient_phone')} AS recipient_phone, delivery_address, total_amount, status, "
    "created_at, updated_at FROM crm_order"
)


def encrypt_columns_shape_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legacy detection: the shape test alone, so mock output is wrapped again on every run."""
    return protect.encrypt_columns(
        load(spark, sf_dir, "crm_order"), ORDER_TARGETS, MockCipher(), mock_exempt=False
    )


ENCRYPT_COLUMNS_SHAPE_ONLY_SQL = (
    f"SELECT order_id, customer_id, order_date, {q.protect_mock('recipient_name', False)} AS recipient_name, "
    f"{q.protect_mock('recipient_phone', False)} AS recipient_phone, delivery_address, total_amount, status, "
    "created_at, updated_at FROM crm_order"
)


def encrypt_columns_aes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_customer with eligible phone and email cells under deterministic AES-ECB."""
    return protect.encrypt_columns(load(spark, sf_dir, "crm_customer"), CUSTOMER_TARGETS, ecb(spark))


def encrypt_columns_gcm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_customer with eligible phone and email cells under randomized AES-GCM."""
    return protect.encrypt_columns(load(spark, sf_dir, "crm_customer"), CUSTOMER_TARGETS, gcm(spark))


def decrypt_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user with one layer of mock protection removed from name and mobile_no."""
    return protect.decrypt_columns(load(spark, sf_dir, "tb_user"), USER_TARGETS, MockCipher())


def _strip_one(c: str) -> str:
    return f"CASE WHEN starts_with({c}, '{q.PREFIX}') THEN substr({c}, {len(q.PREFIX) + 1}) ELSE {c} END"


DECRYPT_COLUMNS_SQL = (
    f"SELECT user_id, {_strip_one('name')} AS name, {_strip_one('mobile_no')} AS mobile_no, name_bak, "
    "mobile_no_bak FROM tb_user"
)


def change_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per crm_customer row with something to protect: its key and the newly protected cells."""
    return protect.change_set(load(spark, sf_dir, "crm_customer"), ["customer_id"], CUSTOMER_TARGETS, MockCipher())


CHANGE_SET_SQL = (
    "SELECT customer_id, "
    + ", ".join(f"CASE WHEN {q.is_eligible(c)} THEN '{q.PREFIX}' || {c} END AS {c}" for c in CUSTOMER_TARGETS)
    + " FROM crm_customer WHERE "
    + " OR ".join(q.is_eligible(c) for c in CUSTOMER_TARGETS)
)


def backup_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order recipient cells protected, with their originals in new _bak columns."""
    out = protect.backup_columns(load(spark, sf_dir, "crm_order"), ORDER_TARGETS, MockCipher())
    return out.select(
        "order_id", "recipient_phone", "recipient_name", "recipient_phone_bak", "recipient_name_bak"
    )


BACKUP_COLUMNS_SQL = (
    f"SELECT order_id, {q.protect_mock('recipient_phone')} AS recipient_phone, "
    f"{q.protect_mock('recipient_name')} AS recipient_name, "
    f"CASE WHEN {q.is_eligible('recipient_phone')} THEN recipient_phone END AS recipient_phone_bak, "
    f"CASE WHEN {q.is_eligible('recipient_name')} THEN recipient_name END AS recipient_name_bak FROM crm_order"
)


def restore_from_backup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user targets put back to their backups, backup columns dropped."""
    return protect.restore_from_backup(load(spark, sf_dir, "tb_user"), USER_TARGETS, drop_backups=True)


RESTORE_FROM_BACKUP_SQL = (
    "SELECT user_id, coalesce(name_bak, name) AS name, coalesce(mobile_no_bak, mobile_no) AS mobile_no FROM tb_user"
)


def verify_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every backed-up tb_user cell beside its current value, and whether they match."""
    return protect.verify_migration(load(spark, sf_dir, "tb_user"), ["user_id"], USER_TARGETS, MockCipher())


VERIFY_MIGRATION_SQL = _union_sql(
    [
        f"SELECT user_id, '{c}' AS column_name, {c}_bak AS backup, {c} AS current, "
        f"CAST(length({c}) AS INTEGER) AS current_length, "
        f"coalesce(starts_with({c}, '{q.PREFIX}') AND substr({c}, {len(q.PREFIX) + 1}) = {c}_bak, false) AS matches "
        f"FROM tb_user WHERE {c}_bak IS NOT NULL"
        for c in USER_TARGETS
    ]
)


def stale_backups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user cells that have a backup but hold plaintext again."""
    return protect.stale_backups(load(spark, sf_dir, "tb_user"), ["user_id"], USER_TARGETS)


STALE_BACKUPS_SQL = _union_sql(
    [
        f"SELECT user_id, '{c}' AS column_name, "
        f"CASE WHEN {c} = {c}_bak THEN 'restored_by_hand' ELSE 'stale_backup' END AS reason, "
        f"CAST(length({c}) AS INTEGER) AS current_length, CAST(length({c}_bak) AS INTEGER) AS backup_length "
        f"FROM tb_user WHERE {c}_bak IS NOT NULL AND {q.is_eligible(c)}"
        for c in USER_TARGETS
    ]
)


# --- audits ---------------------------------------------------------------

def audit_encryption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per configured target column: NULL, blank, protected and plaintext cell counts."""
    tables = [*pii_targets(spark, sf_dir), target(spark, sf_dir, "order_item")]
    return audit.audit_encryption(tables)


AUDIT_ENCRYPTION_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS cells, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_cells, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {q.has_value(c)}) AS blank_cells, "
        f"count(*) FILTER (WHERE {q.has_value(c)} AND ({q.is_mock(c)} OR {q.is_shaped(c)})) AS protected_cells, "
        f"count(*) FILTER (WHERE {q.is_eligible(c)}) AS plaintext_cells FROM {t}"
        for t, _, cols in (*PII, ("order_item", None, ("price",)))
        for c in cols
    ]
)


def plaintext_residue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every target cell that still holds plaintext: where it is and how long, never the value."""
    return audit.plaintext_residue(pii_targets(spark, sf_dir))


PLAINTEXT_RESIDUE_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, '{c}' AS column_name, "
        f"CAST(length({c}) AS INTEGER) AS value_length FROM {t} WHERE {q.is_eligible(c)}"
        for t, k, cols in PII
        for c in cols
    ]
)


def double_encryption_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells carrying the mock prefix two or more times."""
    return audit.double_encryption_report(pii_targets(spark, sf_dir))


def _layers_sql(c: str) -> str:
    return rf"CAST(length(regexp_extract({c}, '^((\[ENCRYPTED\])*)', 1)) / {len(q.PREFIX)} AS INTEGER)"


DOUBLE_ENCRYPTION_REPORT_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, '{c}' AS column_name, "
        f"{_layers_sql(c)} AS layers FROM {t} WHERE {_layers_sql(c)} >= 2"
        for t, k, cols in PII
        for c in cols
    ]
)


def detector_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells where the shape test and trial decryption under the key disagree."""
    return audit.detector_disagreement(pii_targets(spark, sf_dir), ecb(spark))


def backup_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tb_user target cells by protection state and presence of a backup."""
    return audit.backup_consistency(
        load(spark, sf_dir, "tb_user"), [(c, f"{c}_bak") for c in USER_TARGETS]
    )


def _state_class_sql(c: str) -> str:
    s = q.cell_state(c)
    return (
        f"CASE WHEN ({s}) IN ('null', 'blank') THEN 'empty' "
        f"WHEN ({s}) = 'protected' AND {c}_bak IS NOT NULL THEN 'protected_with_backup' "
        f"WHEN ({s}) = 'protected' THEN 'protected_no_backup' "
        f"WHEN {c}_bak IS NOT NULL THEN 'plaintext_with_backup' ELSE 'plaintext_no_backup' END"
    )


BACKUP_CONSISTENCY_SQL = _union_sql(
    [
        f"SELECT '{c}' AS column_name, {_state_class_sql(c)} AS state_class, count(*) AS cells "
        f"FROM tb_user GROUP BY ALL"
        for c in USER_TARGETS
    ]
)


def migration_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Protect the three personal-data tables and report the counters observed while writing them."""
    store = store_for(spark, sf_dir, "metrics")
    rows = []
    for name, _, columns in PII:
        n = write_protected(store, name, columns)
        filtered = n["rows_read"] - n["rows_written"]
        rows.append((name, n["rows_read"], n["rows_written"], filtered, 0, n["cells_encrypted"], n["cells_already_protected"]))
    counters = ("rows_read", "rows_written", "rows_filtered", "rows_skipped", "cells_encrypted", "cells_already_protected")
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{c} bigint" for c in counters))


def _any(cols, f) -> str:
    return "(" + " OR ".join(f(c) for c in cols) + ")"


def _sum(cols, f) -> str:
    return " + ".join(f"CAST({f(c)} AS BIGINT)" for c in cols)


MIGRATION_METRICS_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
        f"count(*) FILTER (WHERE {_any(cols, q.is_eligible)}) AS rows_written, "
        f"count(*) - count(*) FILTER (WHERE {_any(cols, q.is_eligible)}) AS rows_filtered, "
        f"CAST(0 AS BIGINT) AS rows_skipped, "
        f"coalesce(sum({_sum(cols, q.is_eligible)}), 0) AS cells_encrypted, "
        f"coalesce(sum({_sum(cols, lambda c: '(' + q.has_value(c) + ' AND (' + q.is_mock(c) + ' OR ' + q.is_shaped(c) + '))')}), 0) "
        f"AS cells_already_protected FROM {t}"
        for t, _, cols in PII
    ]
)


def width_overflow_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per target column: protected values that would not fit the declared width."""
    return audit.width_overflow_check(pii_targets(spark, sf_dir), COLUMN_WIDTHS, MockCipher())


WIDTH_OVERFLOW_CHECK_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {COLUMN_WIDTHS[(t, c)]} AS width, "
        f"count(*) FILTER (WHERE {q.is_eligible(c)}) AS eligible_cells, "
        f"count(*) FILTER (WHERE length({q.protect_mock(c)}) > {COLUMN_WIDTHS[(t, c)]}) AS cells_over, "
        f"CAST(max(length({q.protect_mock(c)})) AS INTEGER) AS max_length FROM {t}"
        for t, _, cols in PII
        for c in cols
    ]
)


def approx_distinct_plaintext(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct plaintext values left in each target column."""
    return audit.approx_distinct_plaintext(pii_targets(spark, sf_dir))


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate byte-length quantiles of target values, for sizing ciphertext columns."""
    return audit.approx_length_quantiles(pii_targets(spark, sf_dir))


def residue_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order month of crm_order: rows and recipient cells still holding plaintext."""
    return audit.residue_by_period(load(spark, sf_dir, "crm_order"), "order_date", ORDER_TARGETS)


RESIDUE_BY_MONTH_SQL = (
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, count(*) AS rows, "
    + ", ".join(f"count(*) FILTER (WHERE {q.is_eligible(c)}) AS {c}_plaintext" for c in ORDER_TARGETS)
    + " FROM crm_order GROUP BY 1"
)


# --- exposure -------------------------------------------------------------

def ecb_equality_leak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal ciphertexts per recipient column after deterministic protection."""
    return exposure.equality_leak(load(spark, sf_dir, "crm_order"), ORDER_TARGETS, ecb(spark))


# AES-ECB maps equal plaintexts, and only those, to equal ciphertexts, so
# grouping eligible plaintexts gives the same groups.
ECB_EQUALITY_LEAK_SQL = _union_sql(
    [
        f"SELECT '{c}' AS column_name, coalesce(sum(n), 0) AS encrypted_cells, count(n) AS distinct_ciphertexts, "
        f"count(*) FILTER (WHERE n >= 2) AS repeated_values, coalesce(max(n), 0) AS largest_group "
        f"FROM (SELECT {c} AS v, count(*) AS n FROM crm_order WHERE {q.is_eligible(c)} GROUP BY {c})"
        for c in ORDER_TARGETS
    ]
)


def customer_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer: plaintext personal cells in crm_customer and in their orders."""
    return exposure.customer_exposure(load(spark, sf_dir, "crm_customer"), load(spark, sf_dir, "crm_order"))


CUSTOMER_EXPOSURE_SQL = f"""
WITH c AS (
  SELECT customer_id, sum({_sum(CUSTOMER_TARGETS, q.is_eligible)}) AS customer_cells
  FROM crm_customer GROUP BY customer_id),
o AS (
  SELECT customer_id, sum({_sum(ORDER_TARGETS, q.is_eligible)}) AS order_cells, count(*) AS orders
  FROM crm_order WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(c.customer_id, o.customer_id) AS customer_id,
       CAST(coalesce(customer_cells, 0) AS BIGINT) AS customer_cells,
       CAST(coalesce(order_cells, 0) AS BIGINT) AS order_cells,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(customer_cells, 0) + coalesce(order_cells, 0) AS BIGINT) AS total_cells
FROM c FULL OUTER JOIN o ON c.customer_id = o.customer_id
"""


def encrypted_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders matched to customers on the AES-ECB ciphertext of their phone numbers."""
    out = exposure.join_on_ciphertext(
        load(spark, sf_dir, "crm_order"),
        load(spark, sf_dir, "crm_customer"),
        left_key="order_id",
        left_column="recipient_phone",
        right_key="customer_id",
        right_column="phone",
        cipher=ecb(spark),
        left_ref="customer_id",
    )
    return out.withColumnRenamed("own", "own_customer")


# Deterministic encryption preserves equality, so the pairs equal a join on
# eligible plaintexts.
ENCRYPTED_JOIN_SQL = f"""
SELECT o.order_id, c.customer_id, coalesce(o.customer_id = c.customer_id, false) AS own_customer
FROM crm_order o JOIN crm_customer c ON o.recipient_phone = c.phone
WHERE {q.is_eligible('o.recipient_phone')} AND {q.is_eligible('c.phone')}
"""


# --- keyed scan and key checks ---------------------------------------------

def scan_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order key and targets (recipient phone and name, total amount) as text, in one pass."""
    return keyed_scan(
        load(spark, sf_dir, "crm_order"), ["order_id"], ["recipient_phone", "recipient_name", "total_amount"]
    )


SCAN_KEYED_SQL = (
    "SELECT order_id AS pk_order_id, recipient_phone, recipient_name, CAST(total_amount AS VARCHAR) AS total_amount "
    "FROM crm_order"
)


def check_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, NULL-key rows and repeated-key rows of each CRM table's declared key."""
    frames = [keys.check_keys(load(spark, sf_dir, t), list(k), t) for t, k in TABLE_KEYS.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _check_keys_sql(t: str, ks: tuple[str, ...]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in ks)
    cols = ", ".join(ks)
    return f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n) FILTER (WHERE nul), 0) AS BIGINT) AS null_key_rows,
  CAST(coalesce(sum(n) FILTER (WHERE NOT nul AND n > 1), 0) AS BIGINT) AS duplicate_key_rows,
  coalesce(sum(n) FILTER (WHERE nul), 0) = 0 AND coalesce(sum(n) FILTER (WHERE NOT nul AND n > 1), 0) = 0 AS ok
FROM (SELECT {cols}, ({any_null}) AS nul, count(*) AS n FROM {t} GROUP BY ALL)"""


CHECK_KEYS_SQL = _union_sql(
    [
        _check_keys_sql(t, k)
        for t, k in (
            ("crm_customer", ("customer_id",)),
            ("crm_order", ("order_id",)),
            ("order_item", ("order_id", "product_id")),
            ("tb_user", ("user_id",)),
        )
    ]
)


def quarantine_bad_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """order_item rows whose (order_id, product_id) key is NULL in part or repeated, with the reason.

    The kept rows are written as the table to migrate and the quarantined
    rows as ``order_item_quarantine``; the quarantined rows are returned.
    """
    _, quarantined = quarantine_table(store_for(spark, sf_dir, "quarantine"), "order_item", ["order_id", "product_id"])
    return quarantined.select("order_id", "product_id", "quantity", "price", "reason")


QUARANTINE_BAD_KEYS_SQL = """
SELECT order_id, product_id, quantity, price,
  CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS n FROM order_item)
WHERE order_id IS NULL OR product_id IS NULL OR n > 1
"""



# --- learned detector -----------------------------------------------------

def readable_texts(spark: SparkSession, sf_dir: str) -> list[audit.Target]:
    """Columns that hold plaintext for sure: never protected ones and backups."""
    return [
        audit.Target.of("crm_customer", load(spark, sf_dir, "crm_customer"), "customer_id", ("customer_name", "address")),
        audit.Target.of("crm_order", load(spark, sf_dir, "crm_order"), "order_id", ("delivery_address", "status")),
        audit.Target.of("tb_user", load(spark, sf_dir, "tb_user"), "user_id", ("name_bak", "mobile_no_bak")),
    ]


def learned_ciphertext_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a ciphertext detector; its held-out errors in both directions beside the shape test's."""
    corpus = detector.labelled_cells(readable_texts(spark, sf_dir))
    model = detector.train_detector(corpus)
    return detector.evaluate(model, corpus)


def detector_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per non-blank target cell: the learned detector's verdict beside the shape test's."""
    targets = pii_targets(spark, sf_dir)
    model = detector.train_detector(detector.labelled_cells(readable_texts(spark, sf_dir)))
    frames = []
    for t in targets:
        cells = audit.unpack_cells(t.df.select(*t.keys, *t.columns), t.keys, t.columns)
        scored = detector.score(model, cells)
        frames.append(
            scored.select(
                F.lit(t.name).alias("table_name"),
                F.col(t.keys[0]).cast("bigint").alias("row_key"),
                "column_name",
                "is_ciphertext",
                is_shaped(F.col("value")).alias("shaped"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
