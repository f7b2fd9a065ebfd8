"""SQL quoting and sanitisation for user-supplied or data-derived column names."""

from __future__ import annotations

import re
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it contains dots or spaces."""
    return "`{}`".format(name.replace("`", "``"))


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'{}'".format(
        text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    )


def safe_column_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Convert data-derived names to unique lower-case identifiers.

    Spark column names are case-insensitive and a dot denotes a nested field, but ``Billing``,
    ``billing`` and ``Add.Ons`` are all valid category values. On a collision, the later name gets
    a numeric suffix.
    """
    used_names = set(reserved)
    columns = []
    for name in names:
        base_name = column = re.sub(r"[^a-z0-9_]", "_", name.lower())
        suffix = 1
        while column in used_names:
            suffix += 1
            column = f"{base_name}_{suffix}"
        used_names.add(column)
        columns.append(column)
    return columns
