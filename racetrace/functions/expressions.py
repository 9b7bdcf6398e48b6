"""Helpers for building columns from SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def join_column_names(names: Iterable[str]) -> str:
    """Return the quoted column names as a comma-separated list."""
    return ", ".join(quoted(name) for name in names)


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, no matter how often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"
