"""Splitting, truncation, padding and masking of id sequences.

There are two masking modes. By *length*, the first N positions are valid regardless of their values.
By *id*, any position is valid if its value is neither null nor the padding id 0.
"""

from __future__ import annotations

import re

from clickloom.functions import sql


def length(values: str) -> str:
    """Return the number of elements, or 0 for a null array."""
    return f"coalesce(array_size({values}), 0)"


def pieces(text: str, separator: str = "|") -> str:
    """Split a delimited string without trimming or dropping parts; null gives an empty array."""
    return f"coalesce(split({text}, {sql.text(re.escape(separator))}, -1), array())"


def effective_length(values: str, declared_length: str) -> str:
    """Clamp the declared length between 0 and the array size; 0 if either is null."""
    return f"least(greatest(coalesce({declared_length}, 0), 0), {length(values)})"


def valid_slots(values: str, declared_length: str) -> str:
    """Truncate an array to its declared length."""
    return f"coalesce(slice({values}, 1, {effective_length(values, declared_length)}), array())"


def last(values: str, count: int) -> str:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice(coalesce({values}, array()), greatest({length(values)} - {count} + 1, 1), {count})"


def padded(values: str, size: int, padding: str = "0") -> str:
    """Right-pad or left-truncate an array to exactly ``size`` elements."""
    return f"concat({last(values, size)}, array_repeat({padding}, {size} - {length(values)}))"


def length_mask(declared_length: str, size: int) -> str:
    """Build a boolean mask that is true for the first ``declared_length`` of ``size`` positions."""
    return sql.array(
        f"{index} < coalesce({declared_length}, 0)" for index in range(size)
    )


def id_mask(values: str) -> str:
    """Build a boolean mask that is true where the id is neither null nor 0."""
    return f"transform({values}, _id -> coalesce(_id != 0, false))"


def k_max(values: str, k: int) -> str:
    """Return the ``k`` largest elements in descending order, keeping duplicates."""
    return f"slice(sort_array({values}, false), 1, {k})"
