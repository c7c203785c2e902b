"""Shared pieces of the ready-made queries.

The ready-made queries run over a folder of the CRM tables (``crm_customer``,
``crm_order``, ``order_item``, ``tb_user``, ``order_feed``), the control table
``migration_config``, the key catalog and the run ledger.  The folder is
always an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellguard.functions.ciphers import AesCipher, aes_ecb, aes_gcm
from cellguard.operators.audit import Target
from cellguard.sources.tables import read_table

# Target columns of each CRM table, with the table's key.
CUSTOMER_TARGETS = ("phone", "email")
ORDER_TARGETS = ("recipient_phone", "recipient_name")
USER_TARGETS = ("name", "mobile_no")
ITEM_TARGETS = ("price",)
TABLE_KEYS = {
    "crm_customer": ("customer_id",),
    "crm_order": ("order_id",),
    "order_item": ("order_id", "product_id"),
    "tb_user": ("user_id",),
}
TABLE_TARGETS = {
    "crm_customer": CUSTOMER_TARGETS,
    "crm_order": ORDER_TARGETS,
    "tb_user": USER_TARGETS,
    "order_item": ITEM_TARGETS,
}
# Declared character widths of the protected columns in the source database.
COLUMN_WIDTHS = {
    ("crm_customer", "phone"): 20,
    ("crm_customer", "email"): 100,
    ("crm_order", "recipient_phone"): 20,
    ("crm_order", "recipient_name"): 100,
    ("tb_user", "name"): 100,
    ("tb_user", "mobile_no"): 20,
}
# The data tables a control row may name (the control table itself excluded).
DATA_TABLES = (
    "table_constraints",
    "key_column_usage",
    "crm_customer",
    "crm_order",
    "order_item",
    "tb_user",
    "order_feed",
    "job_runs",
    "step_runs",
)

# The public AES test key of the known-answer tests; never a default.
TEST_KEY = b"0123456789abcdef"
# The second test key, used as the new key of a key rotation.
TEST_NEW_KEY = b"fedcba9876543210"
# Where the ready-made queries find their AES key: the session's setting, else the environment.
KEY_CONF = "spark.cellguard.aes.key"
KEY_VARIABLE = "CELLGUARD_KEY"


def session_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(KEY_CONF, None) or os.environ.get(KEY_VARIABLE)
    if not key:
        raise LookupError(f"no AES key: set {KEY_CONF} or {KEY_VARIABLE}")
    return key.encode("utf-8")


def ecb(spark: SparkSession) -> AesCipher:
    return aes_ecb(session_key(spark))


def gcm(spark: SparkSession) -> AesCipher:
    return aes_gcm(session_key(spark))


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table of the folder."""
    return read_table(spark, sf_dir, name)


def target(spark: SparkSession, sf_dir: str, name: str) -> Target:
    return Target.of(name, load(spark, sf_dir, name), TABLE_KEYS[name], TABLE_TARGETS[name])


def pii_targets(spark: SparkSession, sf_dir: str) -> list[Target]:
    """The three tables with a single-column key and personal data."""
    return [target(spark, sf_dir, n) for n in ("crm_customer", "crm_order", "tb_user")]
