"""Ready-made queries on keyed updates and the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellguard.functions import sql_text as q
from cellguard.functions.ciphers import Cipher, MockCipher
from cellguard.operators import feed, protect, updates
from cellguard.operators.key_checks import require_key, with_key_check
from cellguard.plans.common import CUSTOMER_TARGETS, ORDER_TARGETS, load
from cellguard.plans.store import TableStore
from cellguard.session import new_workspace
from cellguard.sources.buckets import update_bucketed, write_bucketed

FEED_CHANGE_COLUMNS = ("recipient_name", "recipient_phone")
ORDER_COLS = [
    "order_id", "customer_id", "order_date", "recipient_name", "recipient_phone", "delivery_address",
    "total_amount", "status", "created_at", "updated_at",
]
FEED_COLS = [*ORDER_COLS, "op", "ingested_at"]


def _feed_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.latest_change_per_key(load(spark, sf_dir, "order_feed"), FEED_CHANGE_COLUMNS)


def apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order updated sparsely from each order's latest feed row (NULL never overwrites)."""
    return updates.apply_changes(load(spark, sf_dir, "crm_order"), _feed_changes(spark, sf_dir), ["order_id"], FEED_CHANGE_COLUMNS)


def bulk_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order updated densely from each order's latest feed row (NULLs written too)."""
    return updates.bulk_update(load(spark, sf_dir, "crm_order"), _feed_changes(spark, sf_dir), ["order_id"], FEED_CHANGE_COLUMNS)


# Ties on ingested_at resolve to the greatest remaining values, NULL lowest.
_CHANGES_SQL = """
SELECT order_id, recipient_name, recipient_phone FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
    recipient_name DESC NULLS LAST, recipient_phone DESC NULLS LAST) AS rn FROM order_feed)
WHERE rn = 1
"""

APPLY_CHANGES_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date,
  coalesce(ch.recipient_name, o.recipient_name) AS recipient_name,
  coalesce(ch.recipient_phone, o.recipient_phone) AS recipient_phone,
  o.delivery_address, o.total_amount, o.status, o.created_at, o.updated_at
FROM crm_order o LEFT JOIN ({_CHANGES_SQL}) ch ON o.order_id = ch.order_id
"""

BULK_UPDATE_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date,
  CASE WHEN ch.order_id IS NOT NULL THEN ch.recipient_name ELSE o.recipient_name END AS recipient_name,
  CASE WHEN ch.order_id IS NOT NULL THEN ch.recipient_phone ELSE o.recipient_phone END AS recipient_phone,
  o.delivery_address, o.total_amount, o.status, o.created_at, o.updated_at
FROM crm_order o LEFT JOIN ({_CHANGES_SQL}) ch ON o.order_id = ch.order_id
"""


def write_back_table(store: TableStore, name: str, changes: DataFrame, keys, columns, cipher: Cipher) -> DataFrame:
    """Apply a change set that ``cipher`` protected and publish the result as the table's new version.

    The new version goes to a new folder and is published only after its
    write commits, so a failed write leaves the previous version current.
    Returns the published version, read back.
    """
    table = require_key(store.require(name), columns, cipher)
    store.write(name, with_key_check(updates.apply_changes(table, changes, keys, columns), columns, cipher))
    return store.require(name)


def write_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_customer with its change set (mock protection of phone and email) written as a new version."""
    store = TableStore(spark, sf_dir, new_workspace(spark, "write-back"))
    cipher = MockCipher()
    changes = protect.change_set(store.require("crm_customer"), ["customer_id"], CUSTOMER_TARGETS, cipher)
    return write_back_table(store, "crm_customer", changes, ["customer_id"], CUSTOMER_TARGETS, cipher)


WRITE_BACK_SQL = (
    f"SELECT customer_id, customer_name, {q.protect_mock('phone')} AS phone, {q.protect_mock('email')} AS email, "
    "address, created_at, updated_at FROM crm_customer"
)


def compact_order_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest version of each order in the feed."""
    return feed.compact_feed(load(spark, sf_dir, "order_feed"))


_TIE_COLUMNS = [c for c in FEED_COLS if c not in ("order_id", "updated_at", "ingested_at")]
_COMPACT_SQL = f"""
SELECT {', '.join(FEED_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
    ingested_at DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in _TIE_COLUMNS)}) AS rn
  FROM order_feed)
WHERE rn = 1
"""
COMPACT_ORDER_FEED_SQL = _COMPACT_SQL


# Buckets for about as many cores; on a large table, so many that each has about a gigabyte.
ORDER_BUCKETS = 64


def update_bucketed_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order kept in buckets by order_id and updated from each order's latest feed row without being shuffled again."""
    root = new_workspace(spark, "buckets")
    write_bucketed(load(spark, sf_dir, "crm_order").repartition(ORDER_BUCKETS, "order_id"), f"{root}/1", "order_id", ORDER_BUCKETS)
    return update_bucketed(spark, f"{root}/1", f"{root}/2", _feed_changes(spark, sf_dir), "order_id", FEED_CHANGE_COLUMNS)


UPDATE_BUCKETED_ORDERS_SQL = APPLY_CHANGES_SQL


def merge_feed_into(store: TableStore, table: str, feed_table: str, columns, cipher=None) -> DataFrame:
    """Upsert the feed into the table, protect ``columns``, and publish the result as a new version.

    Applying the same feed again gives the same table, so a retried merge is safe.
    """
    cipher = cipher or MockCipher()
    merged = feed.merge_feed(require_key(store.require(table), columns, cipher), store.require(feed_table))
    store.write(table, with_key_check(protect.encrypt_columns(merged, columns, cipher, recognise_own=True), columns, cipher))
    return store.require(table)


def merge_order_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """crm_order with the feed's newest versions upserted, deletes applied and recipients protected."""
    store = TableStore(spark, sf_dir, new_workspace(spark, "merge"))
    return merge_feed_into(store, "crm_order", "order_feed", ORDER_TARGETS)


def _protected_order_cols(prefix: str) -> str:
    cols = []
    for c in ORDER_COLS:
        if c in ORDER_TARGETS:
            cols.append(f"{q.protect_mock(prefix + c)} AS {c}")
        else:
            cols.append(f"{prefix}{c} AS {c}")
    return ", ".join(cols)


MERGE_ORDER_FEED_SQL = f"""
WITH n AS ({_COMPACT_SQL})
SELECT {_protected_order_cols('o.')} FROM crm_order o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.order_id = o.order_id)
UNION ALL
SELECT {_protected_order_cols('n.')} FROM n WHERE n.op <> 'D'
"""


def feed_lateness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival day: feed rows, late rows (over an hour) and the greatest lateness."""
    return feed.feed_lateness_report(load(spark, sf_dir, "order_feed"))


FEED_LATENESS_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('microsecond', updated_at, ingested_at) > 3600000000) AS late_rows,
  CAST(floor(max(date_diff('microsecond', updated_at, ingested_at)) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM order_feed GROUP BY 1
"""
