"""Helpers for safely rendering identifiers and literals as Spark SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable


def name(column: str) -> str:
    """Quote a column name."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(name, columns))


def text(value: str) -> str:
    """Build a string literal, also escaping ``${`` to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def number(value: float) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    return f"({float(value)!r}D)"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def string_at(values: Iterable[str], position: str) -> str:
    """Return the element at ``position`` in an array of string literals."""
    return f"{array(map(text, values))}[{position}]"


def total(terms: Iterable[str]) -> str:
    """Sum the given expressions; 0 if there are none."""
    return f"({' + '.join(terms) or '0D'})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether a value is one of the string literals in ``choices``."""
    literals = ", ".join(map(text, choices))
    return f"({value} IN ({literals}))" if literals else "false"


def nested_literal(value: list | dict, data_type: str) -> str:
    """Build a nested constant, such as a matrix, that the optimizer folds into a single literal."""
    return f"from_json({text(json.dumps(value))}, {text(data_type)})"
