"""Encryption that binds a ciphertext to its cell.

AES-GCM authenticates, besides the value, the place it was made for: table, column and
key.  The place travels with the ciphertext, so that a copy found elsewhere tells where
it comes from, while it opens only at home.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellguard.functions.cells import BASE64_RUN, as_column


def place(table: str, column: str, keys: Sequence[str]) -> Column:
    """A cell's place as JSON: table, column and the row's key values."""
    return F.to_json(F.array(F.lit(table), F.lit(column), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]))


@dataclass(frozen=True)
class BoundCipher:
    """AES-GCM with the cell's place as authenticated data; ``key`` has 16, 24 or 32 bytes."""

    key: bytes

    def encrypt(self, c: Column | str, at: Column) -> Column:
        """Base64 of ciphertext, place and the place's length in four bytes."""
        label = F.encode(at, "UTF-8")
        sealed = F.aes_encrypt(F.encode(as_column(c), "UTF-8"), F.lit(self.key), F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), label)
        size = F.unhex(F.lpad(F.hex(F.length(label)), 8, "0"))
        return F.translate(F.base64(F.concat(sealed, label, size)), "\r\n", "")

    def _open(self, c: Column | str) -> tuple[Column, Column]:
        """The place that a cell names and its value, NULL if it wasn't made for that place with this key."""
        raw = F.when(as_column(c).rlike(BASE64_RUN), F.try_to_binary(as_column(c), F.lit("base64")))
        size = F.conv(F.hex(F.substring(raw, -4, 4)), 16, 10).cast("long")
        fits = size < F.length(raw) - 4
        begin = (F.length(raw) - 3 - F.when(fits, size)).cast("int")
        label = F.substring(raw, begin, size.cast("int"))
        value = F.try_aes_decrypt(F.substring(raw, F.lit(1), begin - 1), F.lit(self.key), F.lit("GCM"), F.lit("DEFAULT"), label)
        return F.try_validate_utf8(label.cast("string")), F.try_validate_utf8(value.cast("string"))

    def decrypt(self, c: Column | str, at: Column) -> Column:
        """The value of a cell that was made for this place, else NULL."""
        label, value = self._open(c)
        return F.when(label == at, value)

    def origin(self, c: Column | str) -> Column:
        """The place that a ciphertext was made for; NULL for anything that this key didn't protect."""
        label, value = self._open(c)
        return F.when(value.isNotNull(), label)


def moved_cells(df, table: str, keys: Sequence[str], columns: Sequence[str], cipher: BoundCipher):
    """Every cell that holds a ciphertext made for another one: keys, column_name, origin_keys and origin_column.

    A ciphertext from another table has its column as ``table.column``.
    """
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), cipher.origin(c).alias("origin"), place(table, c, keys).alias("here")) for c in columns]
    )
    moved = df.select(*keys, F.inline(cells)).where("origin != here").withColumn("made", F.from_json("origin", "array<string>"))
    column = F.when(F.col("made")[0] == table, F.col("made")[1]).otherwise(F.concat_ws(".", F.col("made")[0], F.col("made")[1]))
    return moved.select(*keys, "column_name", F.slice("made", 3, len(keys)).alias("origin_keys"), column.alias("origin_column"))
