"""What protected and unprotected data still reveals.

* ``customer_exposure`` counts each customer's unprotected personal cells.
* ``equality_leak`` measures what deterministic encryption gives away: equal
  plaintexts give equal ciphertexts, so value frequencies survive.
* ``join_on_ciphertext`` shows the other side of that coin: two tables
  protected with the same deterministic cipher still join on the protected
  column, with the same pairs as a join on the plaintext.

Aggregations group with map-side partial aggregation, so a value or customer
holding a third of all rows reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.functions.cells import is_eligible
from cellguard.functions.ciphers import Cipher
from cellguard.operators.audit import unpack_cells


def _eligible_count(columns: Sequence[str]):
    total = F.lit(0)
    for c in columns:
        total = total + is_eligible(F.col(c)).cast("int")
    return total


def customer_exposure(
    customers: DataFrame,
    orders: DataFrame,
    customer_columns: Sequence[str] = ("phone", "email"),
    order_columns: Sequence[str] = ("recipient_phone", "recipient_name"),
    key: str = "customer_id",
) -> DataFrame:
    """Per customer id found in either table: eligible cells held about them in each table.

    Orders are first reduced to one row per customer (partial aggregation, so
    a customer owning a tenth of all orders is no hot spot); the join is then
    between two frames with one row per key.
    """
    own = customers.select(key, _eligible_count(customer_columns).alias("c_cells")).groupBy(key).agg(
        F.sum("c_cells").alias("customer_cells")
    )
    by_order = (
        orders.where(F.col(key).isNotNull())
        .select(key, _eligible_count(order_columns).alias("o_cells"))
        .groupBy(key)
        .agg(F.sum("o_cells").alias("order_cells"), F.count(F.lit(1)).alias("orders"))
    )
    joined = own.join(by_order, key, "full_outer")
    return joined.select(
        key,
        F.coalesce("customer_cells", F.lit(0)).cast("bigint").alias("customer_cells"),
        F.coalesce("order_cells", F.lit(0)).cast("bigint").alias("order_cells"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        (F.coalesce("customer_cells", F.lit(0)) + F.coalesce("order_cells", F.lit(0))).cast("bigint").alias("total_cells"),
    )


def equality_leak(df: DataFrame, columns: Sequence[str], cipher: Cipher) -> DataFrame:
    """Per column, after protecting eligible cells: groups of equal ciphertexts.

    Returns encrypted_cells, distinct_ciphertexts, repeated_values (ciphertexts
    held by two or more cells) and largest_group.
    """
    if not cipher.deterministic:
        raise ValueError("equality leakage is only defined for a deterministic cipher")
    cells = unpack_cells(df.select(*columns), [], columns)
    v = F.col("value")
    # Filter on eligibility before encrypting: a filter on the ciphertext
    # would be pushed below the projection and run the cipher twice.
    encrypted = cells.where(is_eligible(v)).select("column_name", cipher.encrypt(v).alias("ct"))
    groups = encrypted.groupBy("column_name", "ct").agg(F.count(F.lit(1)).alias("n"))
    per_column = groups.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("encrypted_cells"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ciphertexts"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated_values"),
        F.max("n").cast("bigint").alias("largest_group"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("encrypted_cells", "distinct_ciphertexts", "repeated_values", "largest_group")],
    )


def join_on_ciphertext(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    left_column: str,
    right_key: str,
    right_column: str,
    cipher: Cipher,
    left_ref: str | None = None,
) -> DataFrame:
    """Protect the eligible cells of both columns, then equi-join on the ciphertext.

    Only cells that were protected take part.  Returns ``left_key``,
    ``right_key`` and, when ``left_ref`` names the left column that should
    point at the right row, ``own`` (true when it equals the matched key).
    A ciphertext shared by very many rows makes a skewed join partition,
    which adaptive execution splits.
    """
    if not cipher.deterministic:
        raise ValueError("joining on ciphertext needs a deterministic cipher")
    lv = F.col(left_column)
    rv = F.col(right_column)
    extra = [F.col(left_ref).alias("_ref")] if left_ref else []
    # Eligibility is filtered first so the cipher runs once per cell.
    lp = left.where(is_eligible(lv)).select(left_key, *extra, cipher.encrypt(lv).alias("_ct"))
    rp = right.where(is_eligible(rv)).select(F.col(right_key).alias("_rkey"), cipher.encrypt(rv).alias("_ct"))
    joined = lp.join(rp, "_ct", "inner")
    cols = [F.col(left_key), F.col("_rkey").alias(right_key)]
    if left_ref:
        cols.append(F.coalesce(F.col("_ref") == F.col("_rkey"), F.lit(False)).alias("own"))
    return joined.select(*cols)
