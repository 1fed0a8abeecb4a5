"""Helpers for quoting identifiers and literals in SQL expressions.

A SQL string with hundreds of terms is sent to the JVM in one call, whereas the Column API makes
several calls per term.
"""

import math


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float) -> str:
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"
