"""The cell predicates of ``cells`` written as DuckDB SQL.

The library's reference SQL (the ``*_SQL`` constants beside each query) is
built from these snippets, so every check states the cell rules the same way
as the Spark expressions do.  DuckDB's RE2 ``regexp_full_match`` anchors the
whole string, like the ``\\A...\\z`` patterns used in Spark.
"""

from __future__ import annotations

PREFIX = "[ENCRYPTED]"


def has_value(c: str) -> str:
    return rf"coalesce(regexp_matches({c}, '[^\x00-\x20]'), false)"


def is_mock(c: str) -> str:
    return f"coalesce(starts_with({c}, '{PREFIX}'), false)"


def is_shaped(c: str) -> str:
    return (
        f"coalesce(regexp_full_match({c}, '[A-Za-z0-9+/=]{{24,}}')"
        f" AND (length({c}) % 4 = 0 OR suffix({c}, '='))"
        f" AND regexp_matches({c}, '[A-Z]') AND regexp_matches({c}, '[0-9]'), false)"
    )


def is_eligible(c: str, mock_exempt: bool = True) -> str:
    cond = f"({has_value(c)} AND NOT {is_shaped(c)}"
    if mock_exempt:
        cond += f" AND NOT {is_mock(c)}"
    return cond + ")"


def cell_state(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN NOT {has_value(c)} THEN 'blank' "
        f"WHEN {is_mock(c)} OR {is_shaped(c)} THEN 'protected' ELSE 'plaintext' END"
    )


def protect_mock(c: str, mock_exempt: bool = True) -> str:
    return f"CASE WHEN {is_eligible(c, mock_exempt)} THEN '{PREFIX}' || {c} ELSE {c} END"


def trimmed_items(text: str) -> str:
    """Comma-separated items, each trimmed of characters up to U+0020, empties dropped."""
    return (
        f"list_filter(list_transform(string_split({text}, ','), "
        rf"lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '')"
    )


def first_seen(items: str) -> str:
    """Drop repeats of a list column or alias, keeping first-seen order."""
    return f"list_filter({items}, lambda x, i: list_position({items}, x) = i)"
