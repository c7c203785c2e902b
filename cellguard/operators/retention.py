"""Erasing what tables hold about customers who stopped ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _filled(columns: Sequence[str]) -> Column:
    return sum((F.col(c).isNotNull().cast("long") for c in columns), F.lit(0))


def expired_customers(customers: DataFrame, orders: Mapping[str, DataFrame], cutoff: str, columns: Sequence[str]) -> DataFrame:
    """Customers whose orders are all dated before ``cutoff``, with what there is to erase about them.

    ``orders`` maps a name to each table of order rows.  One row a customer: customer_id,
    last_order_date, customer_deleted (whether the customer table has a row), and for
    each table ``<name>_cells``, its filled ``columns``.  Rows without customer are left out.
    """
    rows = None
    for name, df in orders.items():
        cells = [(_filled(columns) if n == name else F.lit(0).cast("long")).alias(f"{n}_cells") for n in orders]
        part = df.where("customer_id is not null").select("customer_id", "order_date", *cells)
        rows = part if rows is None else rows.unionByName(part)
    found = rows.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"), *[F.sum(f"{n}_cells").alias(f"{n}_cells") for n in orders])
    expired = found.where(F.col("last_order_date") < F.lit(cutoff).cast("date"))
    known = customers.select("customer_id", F.lit(True).alias("customer_deleted")).distinct()
    marked = expired.join(known, "customer_id", "left").fillna(False, ["customer_deleted"])
    return marked.select("customer_id", "last_order_date", "customer_deleted", *[f"{n}_cells" for n in orders])


def erase_cells(orders: DataFrame, expired: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``orders`` with ``columns`` set to NULL in the rows of expired customers; all else stays."""
    hit = expired.select("customer_id", F.lit(True).alias("_expired"))
    # Rows without customer match nothing; in the join they would all meet in one task.
    named = orders.where("customer_id is not null").join(hit, "customer_id", "left")
    erased = {c: F.when(F.col("_expired").isNull(), F.col(c)).alias(c, metadata=orders.schema[c].metadata) for c in columns}
    kept = named.select(*[erased.get(c, F.col(c)) for c in orders.columns])
    return kept.unionByName(orders.where("customer_id is null"))
