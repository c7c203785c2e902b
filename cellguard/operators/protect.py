"""Column protection: encrypt, change set, decrypt, backup, restore, verify, rekey.

Each operator is one projection over the table (``withColumns``), so a run is
a narrow plan: scan, project, write, with no shuffle.  Cell rules live in
``cellguard.functions.cells``; ciphers in ``cellguard.functions.ciphers``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.functions.cells import char_length, is_eligible
from cellguard.functions.ciphers import Cipher, MockCipher

BACKUP_SUFFIX = "_bak"


def _require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def _text(df: DataFrame, c: str) -> Column:
    """A target column as text (non-string targets are cast, NULL stays NULL)."""
    dtype = dict(df.dtypes)[c]
    return F.col(c) if dtype == "string" else F.col(c).cast("string")


def eligible_mask(
    df: DataFrame,
    columns: Sequence[str],
    *,
    mock_exempt: bool = True,
    cipher: Cipher | None = None,
    recognise_own: bool = False,
) -> dict[str, Column]:
    """Per column, whether a run would encrypt the cell.

    With ``recognise_own`` a cell that ``cipher`` can already open is never
    encrypted again.  The shape test alone misses real ciphertext without a
    digit or capital, so a rerun with a real cipher would otherwise wrap
    those cells twice.  The cheap shape test runs first; trial decryption
    only sees cells that passed it.
    """
    out = {}
    for c in columns:
        mask = is_eligible(_text(df, c), mock_exempt=mock_exempt)
        if recognise_own and cipher is not None:
            mask = mask & ~cipher.opens(_text(df, c))
        out[c] = mask
    return out


def encrypt_columns(
    df: DataFrame,
    columns: Sequence[str],
    cipher: Cipher | None = None,
    *,
    enabled: bool = True,
    mock_exempt: bool = True,
    recognise_own: bool = False,
) -> DataFrame:
    """Encrypt every eligible cell of ``columns``; everything else is unchanged.

    Eligible: has a value and is not already protected.  The untrimmed value
    is encrypted.  With ``enabled=False`` the table is returned as it is (a
    dry run reports what would change instead).  ``mock_exempt=False``
    is legacy detection by shape alone, which does not recognise the mock
    prefix and so wraps it again on every run.  ``recognise_own=True``
    also leaves alone cells this cipher can open (see ``eligible_mask``).
    """
    _require(df, columns)
    if not enabled or not columns:
        return df
    cipher = cipher or MockCipher()
    mask = eligible_mask(df, columns, mock_exempt=mock_exempt, cipher=cipher, recognise_own=recognise_own)
    return df.withColumns(
        {c: F.when(mask[c], cipher.encrypt(_text(df, c))).otherwise(_text(df, c)) for c in columns}
    )


def refuse_wide(df: DataFrame, widths: Mapping[str, int], message: str) -> DataFrame:
    """``df``, whose evaluation fails with ``message`` and the column at a cell over its width in characters."""
    checked = {
        c: F.when(F.length(c) > n, F.raise_error(F.lit(f"{message}{c}")).cast("string")).otherwise(F.col(c)).alias(c, metadata=df.schema[c].metadata)
        for c, n in widths.items()
    }
    return df.withColumns(checked) if checked else df


def change_set(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cipher: Cipher | None = None,
    *,
    mock_exempt: bool = True,
    recognise_own: bool = False,
) -> DataFrame:
    """Keys plus the newly protected cells of each row that has something to protect.

    A target holds its ciphertext where the cell was eligible and NULL where
    it should be left alone; rows with nothing eligible are dropped.
    """
    _require(df, [*keys, *columns])
    cipher = cipher or MockCipher()
    mask = eligible_mask(df, columns, mock_exempt=mock_exempt, cipher=cipher, recognise_own=recognise_own)
    any_eligible = F.lit(False)
    for c in columns:
        any_eligible = any_eligible | mask[c]
    return df.where(any_eligible).select(
        *keys, *[F.when(mask[c], cipher.encrypt(_text(df, c))).alias(c) for c in columns]
    )


def decrypt_columns(df: DataFrame, columns: Sequence[str], cipher: Cipher | None = None) -> DataFrame:
    """Remove one layer of protection; cells the cipher cannot open pass through."""
    _require(df, columns)
    cipher = cipher or MockCipher()
    return df.withColumns({c: cipher.reveal(F.col(c)) for c in columns})


def backup_name(df: DataFrame, column: str, suffix: str = BACKUP_SUFFIX) -> str:
    """Name of a target's backup column: lower(column + suffix), matched case-insensitively."""
    wanted = (column + suffix).lower()
    for existing in df.columns:
        if existing.lower() == wanted:
            return existing
    return wanted


def add_backup_columns(df: DataFrame, columns: Sequence[str], suffix: str = BACKUP_SUFFIX) -> DataFrame:
    """Add each missing ``<column>_bak`` as an all-NULL column of the original's type."""
    types = dict(df.dtypes)
    missing = {}
    for c in columns:
        bak = backup_name(df, c, suffix)
        if bak not in df.columns:
            missing[bak] = F.lit(None).cast(types[c])
    return df.withColumns(missing) if missing else df


def backup_columns(
    df: DataFrame,
    columns: Sequence[str],
    cipher: Cipher | None = None,
    *,
    suffix: str = BACKUP_SUFFIX,
    mock_exempt: bool = True,
    recognise_own: bool = False,
) -> DataFrame:
    """Encrypt eligible cells and keep their originals in ``<column>_bak``, in one pass.

    A cell that is not eligible keeps both its value and its backup, so a
    rerun never writes ciphertext into a backup.
    """
    _require(df, columns)
    cipher = cipher or MockCipher()
    df = add_backup_columns(df, columns, suffix)
    mask = eligible_mask(df, columns, mock_exempt=mock_exempt, cipher=cipher, recognise_own=recognise_own)
    updates: dict[str, Column] = {}
    for c in columns:
        bak = backup_name(df, c, suffix)
        updates[c] = F.when(mask[c], cipher.encrypt(_text(df, c))).otherwise(_text(df, c))
        updates[bak] = F.when(mask[c], F.col(c)).otherwise(F.col(bak))
    return df.withColumns(updates)


def restore_from_backup(
    df: DataFrame, columns: Sequence[str], *, drop_backups: bool = False, suffix: str = BACKUP_SUFFIX
) -> DataFrame:
    """Put each target back to its backup where the backup is not NULL."""
    _require(df, columns)
    baks = {c: backup_name(df, c, suffix) for c in columns}
    _require(df, list(baks.values()))
    out = df.withColumns({c: F.coalesce(F.col(b), F.col(c)) for c, b in baks.items()})
    return out.drop(*baks.values()) if drop_backups else out


def verify_migration(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cipher: Cipher | None = None,
    *,
    suffix: str = BACKUP_SUFFIX,
) -> DataFrame:
    """Every backed-up cell beside its current value, and whether the current value decrypts to it.

    One scan: the (target, backup) pairs of a row are unpacked with a
    generator instead of one scan per column.
    """
    cipher = cipher or MockCipher()
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(backup_name(df, c, suffix)).cast("string").alias("backup"),
                F.col(c).cast("string").alias("current"),
            )
            for c in columns
        ]
    )
    cells = df.select(*keys, F.inline(pairs)).where(F.col("backup").isNotNull())
    return cells.select(
        *keys,
        "column_name",
        "backup",
        "current",
        char_length("current").alias("current_length"),
        F.coalesce(cipher.decrypt(F.col("current")) == F.col("backup"), F.lit(False)).alias("matches"),
    )


def rekey_columns(df: DataFrame, columns: Sequence[str], old: Cipher, new: Cipher) -> DataFrame:
    """Re-encrypt cells that open under ``old`` with ``new``; other cells are unchanged.

    The plaintext only exists inside the expression; it is never a column of
    the output.
    """
    _require(df, columns)
    updates = {}
    for c in columns:
        plain = old.decrypt(F.col(c))
        updates[c] = F.when(plain.isNotNull(), new.encrypt(plain)).otherwise(F.col(c))
    return df.withColumns(updates)


def purge_backups(
    df: DataFrame, columns: Sequence[str], cipher: Cipher | None = None, *, suffix: str = BACKUP_SUFFIX
) -> DataFrame:
    """Clear each backup that its protected cell gives back exactly; all other backups and all targets stay."""
    cipher = cipher or MockCipher()
    backups = {c: backup_name(df, c, suffix) for c in columns}
    _require(df, [*columns, *backups.values()])
    safe = {b: F.coalesce(cipher.decrypt(F.col(c)) == F.col(b), F.lit(False)) for c, b in backups.items()}
    return df.withColumns({b: F.when(~gives_back, F.col(b)) for b, gives_back in safe.items()})


def stale_backups(df: DataFrame, keys: Sequence[str], columns: Sequence[str], *, suffix: str = BACKUP_SUFFIX) -> DataFrame:
    """Backed-up cells whose current value is plaintext again: the backup no longer guards anything.

    ``reason`` is 'restored_by_hand' when the current value equals the backup
    (the ciphertext was put back to plaintext and the backup left behind),
    else 'stale_backup'.  Lengths only; values are never returned.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("current"),
                F.col(backup_name(df, c, suffix)).cast("string").alias("backup"),
            )
            for c in columns
        ]
    )
    cells = df.select(*keys, F.inline(pairs))
    stale = cells.where(F.col("backup").isNotNull() & is_eligible(F.col("current")))
    return stale.select(
        *keys,
        "column_name",
        F.when(F.col("current") == F.col("backup"), F.lit("restored_by_hand"))
        .otherwise(F.lit("stale_backup"))
        .alias("reason"),
        char_length("current").alias("current_length"),
        char_length("backup").alias("backup_length"),
    )
