"""Spark SQL literals, for statements and for expressions too wide to build efficiently with the Column API."""

from __future__ import annotations


def string_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or a string-typed null for ``None``."""
    if text is None:
        return "string(NULL)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
