"""Ready-made queries that guard personal data beyond the migration itself."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import sql_text as q
from cellguard.functions.digits import DigitCipher
from cellguard.operators.copies import unregistered_copies
from cellguard.operators.formats import outcome, protect_digits
from cellguard.operators.proofs import compare_by_month
from cellguard.operators.retention import erase_cells, expired_customers
from cellguard.plans.common import TABLE_KEYS, load
from cellguard.plans.jobs import store_for
from cellguard.plans.migration import mark_complete
from cellguard.plans.store import TableStore

SEARCHED_TABLES = ("crm_customer", "crm_order", "order_item", "tb_user", "order_feed")


def find_unregistered_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text columns missing from the control table that repeat values of registered columns in readable form."""
    return unregistered_copies({t: load(spark, sf_dir, t) for t in SEARCHED_TABLES}, load(spark, sf_dir, "migration_config"))


def _values_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{table}' AS t, '{c}' AS c, {c} AS v, {q.is_eligible(c)} AS readable FROM {table}" for c in columns)


_TEXT_COLUMNS = {
    "crm_customer": ["customer_name", "phone", "email", "address"],
    "crm_order": ["recipient_name", "recipient_phone", "delivery_address", "status"],
    "order_item": ["price"],
    "tb_user": ["name", "mobile_no", "name_bak", "mobile_no_bak"],
    "order_feed": ["recipient_name", "recipient_phone", "delivery_address", "status", "op"],
}
_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
FIND_UNREGISTERED_COPIES_SQL = f"""
WITH cells AS ({' UNION ALL '.join(_values_sql(t, c) for t, c in _TEXT_COLUMNS.items())}),
listed AS (SELECT DISTINCT target_table_name AS t, unnest({q.trimmed_items('target_column_name')}) AS c FROM migration_config),
known AS (SELECT DISTINCT t, c, {_TRIM.format("replace(v, '[ENCRYPTED]', '')")} AS v FROM cells SEMI JOIN listed USING (t, c)),
others AS (SELECT t, c, {_TRIM.format('v')} AS v FROM cells ANTI JOIN listed USING (t, c) WHERE readable)
SELECT k.t AS registered_table, k.c AS registered_column, o.t AS table_name, o.c AS column_name, count(*) AS cells
FROM known k JOIN others o ON k.v = o.v WHERE regexp_matches(k.v, '[\\p{{L}}\\p{{Nd}}]') GROUP BY ALL
"""

# Where the key for format-preserving encryption comes from, in hexadecimal: the session's setting, else the environment.
DIGIT_KEY_CONF = "spark.cellguard.digits.key"
DIGIT_KEY_VARIABLE = "CELLGUARD_DIGIT_KEY"
PHONE_COLUMNS = {"crm_customer": "phone", "crm_order": "recipient_phone", "tb_user": "mobile_no"}


def digit_cipher(spark: SparkSession) -> DigitCipher:
    key = spark.conf.get(DIGIT_KEY_CONF, None) or os.environ.get(DIGIT_KEY_VARIABLE)
    if not key:
        raise LookupError(f"no key for digits: set {DIGIT_KEY_CONF} or {DIGIT_KEY_VARIABLE}")
    return DigitCipher(bytes.fromhex(key))


def protect_phone_tables(store: TableStore, cipher: DigitCipher) -> DataFrame:
    """Write every table's phone column protected in its format; one row per row with the phone and its outcome."""
    found = None
    for table, column in PHONE_COLUMNS.items():
        store.write(table, protect_digits(store.require(table), [column], cipher))
        df = store.require(table)
        key = TABLE_KEYS[table][0]
        rows = df.select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.col(column).alias("phone"), outcome(df, column, cipher).alias("outcome")
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def protect_phones_in_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phones of customers, orders and users, protected so that they keep their length and still look like phones."""
    return protect_phone_tables(store_for(spark, sf_dir, "phones"), digit_cipher(spark))


def complete_if_intact(store: TableStore, table: str, expected: DataFrame, date: str) -> DataFrame:
    """Compare the table as written with ``expected`` month by month; only an intact one is marked COMPLETE.

    The comparison is written as ``<table>_proof`` and returned.
    """
    proof = f"{table}_proof"
    store.write(proof, compare_by_month(expected, store.require(table), date))
    intact = store.require(proof).where("not intact").isEmpty()
    mark_complete(store, store.spark.createDataFrame([(table, intact)], "table_name string, succeeded boolean"))
    return store.require(proof)


RETENTION_CUTOFF = "2025-01-01"
ERASED_COLUMNS = ("recipient_name", "recipient_phone", "delivery_address")


def expire_customers(store: TableStore, cutoff: str) -> DataFrame:
    """Erase what the tables hold about customers without an order since ``cutoff``; one row for each of them.

    The list of customers is written first and then followed for every table.  A run
    that stopped is started again with the same store: it follows the same list, and
    erasing twice changes nothing.
    """
    tables = {"order": "crm_order", "feed": "order_feed"}
    name = f"expired_before_{cutoff}"
    if store.read(name) is None:
        orders = {n: store.require(t) for n, t in tables.items()}
        store.write(name, expired_customers(store.require("crm_customer"), orders, cutoff, ERASED_COLUMNS))
    expired = store.require(name)
    for table in tables.values():
        store.write(table, erase_cells(store.require(table), expired, ERASED_COLUMNS))
    store.write("crm_customer", store.require("crm_customer").join(expired, "customer_id", "left_anti"))
    return expired


def expire_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase customers who haven't ordered since the start of 2025 from the customer, order and feed tables."""
    return expire_customers(store_for(spark, sf_dir, "retention"), RETENTION_CUTOFF)


_FILLED = " + ".join(f"CAST({c} IS NOT NULL AS BIGINT)" for c in ERASED_COLUMNS)
EXPIRE_PERSONAL_DATA_SQL = f"""
SELECT r.customer_id, max(order_date) AS last_order_date, r.customer_id IN (SELECT customer_id FROM crm_customer) AS customer_deleted,
  CAST(sum(o) AS BIGINT) AS order_cells, CAST(sum(f) AS BIGINT) AS feed_cells
FROM (SELECT customer_id, order_date, {_FILLED} AS o, 0 AS f FROM crm_order
  UNION ALL SELECT customer_id, order_date, 0, {_FILLED} FROM order_feed) r
WHERE r.customer_id IS NOT NULL GROUP BY r.customer_id HAVING max(order_date) < DATE '{RETENTION_CUTOFF}'
"""
