"""Search for people in a column that is stored as randomised ciphertext only.

Beside each ciphertext a short keyed tag is kept.  A name has several tags, of which
each of its rows takes one at random, and several names share each tag.  So neither
equal nor different tags tell whether names are equal, and a common name doesn't stand
out.  A search opens only the rows with a right tag, and compares the names themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellguard.functions.cells import is_eligible, trimmed
from cellguard.functions.ciphers import Cipher

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def comparable_name(c: Column | str) -> Column:
    """A name without outer white space, in composed Unicode, A-Z in lower case; NULL without any letter."""
    name = F.translate(_composed(trimmed(c)), UPPER, LOWER)
    return F.when(name.rlike(r"\p{L}"), name)


@dataclass(frozen=True)
class NameIndex:
    """How names are tagged: by ``key``, with so many different ``tags``, of which each name has ``own_tags``."""

    cipher: Cipher
    key: bytes
    tags: int
    own_tags: int = 8

    @staticmethod
    def sized_for(df: DataFrame, column: str, cipher: Cipher, key: bytes, *, names_per_tag: int = 8, own_tags: int = 8) -> "NameIndex":
        """An index in which about ``names_per_tag`` of the column's different names share each tag."""
        names = df.agg(F.approx_count_distinct(column)).first()[0]
        return NameIndex(cipher, key, max(1, names * own_tags // names_per_tag), own_tags)

    def _tag(self, name: Column, number: Column) -> Column:
        keyed = F.sha2(F.concat(F.lit(self.key), F.encode(F.concat_ws(":", number.cast("string"), name), "UTF-8")), 256)
        return (F.conv(F.substring(keyed, 1, 15), 16, 10).cast("long") % self.tags).cast("int")

    def protect(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with eligible names encrypted and their tags in ``<column>_tag`` (NULL for all other cells)."""
        number = F.floor(F.rand() * self.own_tags)
        named = df.withColumn("_name", F.when(is_eligible(column), comparable_name(column)))
        tag = F.when(is_eligible(column), F.coalesce(self._tag(F.col("_name"), number), F.floor(F.rand() * self.tags).cast("int")))
        cell = F.when(is_eligible(column), self.cipher.encrypt(column)).otherwise(F.col(column))
        return named.withColumns({f"{column}_tag": tag, column: cell}).drop("_name")

    def find(self, df: DataFrame, column: str, names: DataFrame) -> DataFrame:
        """The rows of ``df`` whose protected name is one of ``names`` (column ``name``, comparable, each once), with that name."""
        numbers = F.explode(F.array(*[F.lit(i) for i in range(self.own_tags)]))
        tags = names.select("name", numbers.alias("number")).select(self._tag(F.col("name"), F.col("number")).alias(f"{column}_tag")).distinct()
        opened = df.join(tags, f"{column}_tag", "left_semi").withColumn("name", comparable_name(self.cipher.decrypt(column)))
        return opened.join(names.select("name"), "name").select(*df.columns, "name")


def orders_naming(customers: DataFrame, orders: DataFrame, index: NameIndex, *, name: str = "customer_name", recipient: str = "recipient_name") -> DataFrame:
    """Per customer whom an order names as recipient: these orders, and those of them that others placed.

    Customers of the same name each get all its orders.  Orders are counted by name and
    buyer before they meet the customers, so a common name costs no more than others.
    """
    people = customers.select("customer_id", comparable_name(name).alias("name")).where("name is not null")
    found = index.find(orders.select("customer_id", recipient, f"{recipient}_tag"), recipient, people.select("name").distinct())
    counts = found.groupBy("name", "customer_id").agg(F.count("*").alias("own"))
    totals = counts.groupBy("name").agg(F.sum("own").alias("orders"))
    own = people.join(totals, "name").join(counts, ["name", "customer_id"], "left")
    return own.select("customer_id", "orders", (F.col("orders") - F.coalesce("own", F.lit(0))).alias("ordered_by_others"))
