"""Helpers for writing column expressions as Spark SQL text.

Large expressions (document rendering, time formatting) are composed as SQL
text and parsed once with ``F.expr``: building them call by call through the
Column API would cost one JVM round trip per sub-expression.
"""

from __future__ import annotations


def lit(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
               .replace("\r", "\\r").replace("\t", "\\t"))
    return f"'{escaped}'"


def ident(name: str) -> str:
    """A quoted column name (names may contain ':')."""
    return "`" + name.replace("`", "``") + "`"
