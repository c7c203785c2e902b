"""Column expressions that classify a text cell.

Every predicate here is a built-in Spark expression (regex, length, prefix
tests), so a projection made of them stays inside whole-stage codegen and
never calls into Python.

Vocabulary used across the library:

* **has a value** - not NULL and holds a character above U+0020.  This is the
  rule of Java's ``String.trim()``: tab, CR and LF are blank, while U+00A0 and
  U+3000 count as values.
* **mock-protected** - starts with the mock cipher's prefix ``[ENCRYPTED]``.
* **shaped** - looks like Base64 ciphertext: the whole value is 24 or more
  characters of ``[A-Za-z0-9+/=]``, its length is a multiple of 4 or it ends
  in ``=``, and it holds an ASCII capital and a digit.
* **protected** - has a value and is mock-protected or shaped.
* **eligible** - has a value and is not protected: a run would encrypt it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mock cipher marks protected text with this prefix.
MOCK_PREFIX = "[ENCRYPTED]"

# A character above U+0020 (Java's trim() removes everything up to U+0020).
VALUE_CHAR = r"[^\x00-\x20]"
# The whole value is a run of at least 24 Base64 characters.  \A and \z anchor
# the full string; `$` would also accept a trailing newline.
BASE64_RUN = r"\A[A-Za-z0-9+/=]{24,}\z"
# Leading repetitions of the mock prefix, without gaps.
MOCK_LAYERS = r"\A((?:\[ENCRYPTED\])*)"

# What Java's trim() removes at both ends.
BLANK_CHARS = "".join(map(chr, range(0x21)))

STATE_NULL = "null"
STATE_BLANK = "blank"
STATE_PROTECTED = "protected"
STATE_PLAINTEXT = "plaintext"
STATES = (STATE_NULL, STATE_BLANK, STATE_PROTECTED, STATE_PLAINTEXT)


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without characters up to U+0020 at its ends."""
    return F.btrim(as_column(c), F.lit(BLANK_CHARS))


def has_value(c: Column | str) -> Column:
    """True when the cell is not NULL and holds a character above U+0020."""
    c = as_column(c)
    return F.coalesce(c.rlike(VALUE_CHAR), F.lit(False))


def is_mock_protected(c: Column | str) -> Column:
    """True when the cell starts with the mock cipher's prefix."""
    c = as_column(c)
    return F.coalesce(c.startswith(MOCK_PREFIX), F.lit(False))


def is_base64_run(c: Column | str) -> Column:
    """True when the whole cell is 24 or more Base64 characters."""
    c = as_column(c)
    return F.coalesce(c.rlike(BASE64_RUN), F.lit(False))


def is_shaped(c: Column | str) -> Column:
    """The hand-written ciphertext test: Base64 run, padded length, a capital and a digit."""
    c = as_column(c)
    return F.coalesce(
        c.rlike(BASE64_RUN)
        & ((F.length(c) % 4 == 0) | c.endswith("="))
        & c.rlike("[A-Z]")
        & c.rlike("[0-9]"),
        F.lit(False),
    )


def is_protected(c: Column | str) -> Column:
    """Has a value that is mock-protected or shaped like ciphertext."""
    c = as_column(c)
    return has_value(c) & (is_mock_protected(c) | is_shaped(c))


def is_eligible(c: Column | str, *, mock_exempt: bool = True) -> Column:
    """True when a run would encrypt the cell.

    With ``mock_exempt=False`` the mock prefix does not exempt a cell, which is
    legacy detection by shape alone: it knows only the Base64 shape, so
    every rerun wrapped mock output once more.
    """
    c = as_column(c)
    cond = has_value(c) & ~is_shaped(c)
    if mock_exempt:
        cond = cond & ~is_mock_protected(c)
    return cond


def cell_state(c: Column | str) -> Column:
    """One of 'null', 'blank', 'protected', 'plaintext'."""
    c = as_column(c)
    return (
        F.when(c.isNull(), F.lit(STATE_NULL))
        .when(~has_value(c), F.lit(STATE_BLANK))
        .when(is_mock_protected(c) | is_shaped(c), F.lit(STATE_PROTECTED))
        .otherwise(F.lit(STATE_PLAINTEXT))
    )


def mock_layers(c: Column | str) -> Column:
    """How many times the mock prefix repeats at the very start (NULL stays NULL)."""
    c = as_column(c)
    return (F.length(F.regexp_extract(c, MOCK_LAYERS, 1)) / F.lit(len(MOCK_PREFIX))).cast("int")


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points; NULL for NULL."""
    return F.length(as_column(c)).cast("int")


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes; NULL for NULL."""
    return F.octet_length(as_column(c)).cast("int")
