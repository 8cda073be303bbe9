"""Quoting and escaping for Spark SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    return ", ".join(map(literal, texts))
