"""Key checks that travel with protected columns.

Under a wrong key all ciphertext looks like plaintext and would be encrypted again.
A protected column therefore carries, in its metadata, the cipher's encryption of a
fixed text.  Parquet files keep column metadata, so one write commits a table's cells
and their key check together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.functions.ciphers import Cipher

FIXED_TEXT = "cellguard key check"
FIELD = "cellguard.key_check"


class WrongKey(ValueError):
    """The table was protected with another cipher or key."""


def with_key_check(df: DataFrame, columns: Sequence[str], cipher: Cipher) -> DataFrame:
    """``df`` with a key check of ``cipher`` on each of ``columns``, in place of any earlier one."""
    token = df.sparkSession.range(1).select(cipher.encrypt(F.lit(FIXED_TEXT))).first()[0]
    for c in columns:
        df = df.withMetadata(c, {**df.schema[c].metadata, FIELD: token})
    return df


def key_fits(df: DataFrame, columns: Sequence[str], cipher: Cipher) -> bool:
    """Whether ``cipher`` opens the key checks of ``columns``; those without one fit any cipher."""
    tokens = {df.schema[c].metadata.get(FIELD) for c in columns if c in df.columns} - {None}
    if not tokens:
        return True
    opened = df.sparkSession.range(1).select(*[cipher.decrypt(F.lit(t)) for t in sorted(tokens)]).first()
    return all(text == FIXED_TEXT for text in opened)


def require_key(df: DataFrame, columns: Sequence[str], cipher: Cipher) -> DataFrame:
    """``df`` itself; raises ``WrongKey`` if ``cipher`` can't open its key checks."""
    if not key_fits(df, columns, cipher):
        raise WrongKey(f"{', '.join(columns)}: protected with another cipher or key")
    return df
