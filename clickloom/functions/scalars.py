"""Cleaning, hashing and scaling of scalar values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from clickloom.functions import sql

MISSING_TOKEN = "-1"
PADDING_TOKEN = "0"


def is_finite(value: str) -> str:
    """Check whether a value is finite; false for null, NaN and infinity."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def finite_or(value: str, default: float = 0.0) -> str:
    """Cast a value to double, falling back to ``default`` if it is null, NaN or infinite."""
    return f"if(abs(double({value})) < double('inf'), double({value}), {sql.number(default)})"


def token(value: str, missing: str | None = MISSING_TOKEN) -> str:
    """Cast a category to a string losslessly (integers in decimal), replacing null with ``missing`` if set."""
    as_string = f"string({value})"
    return (
        as_string if missing is None else f"coalesce({as_string}, {sql.text(missing)})"
    )


def hash_bucket(text: str, num_buckets: int, keep_padding: bool = False) -> str:
    """Hash a string into ``0..num_buckets-1``; the result depends only on the string and bucket count.

    With ``keep_padding``, bucket 0 is reserved for the padding token ``'0'``.
    """
    if num_buckets < 1 + keep_padding:
        raise ValueError(f"{num_buckets} buckets leave no room for hashed values")
    if not keep_padding:
        return f"pmod(xxhash64({text}), {num_buckets}L)"
    return f"if({text} = {sql.text(PADDING_TOKEN)}, 0L, 1 + {hash_bucket(text, num_buckets - 1)})"


def uniform(seed: int, *keys: str) -> str:
    """Return a deterministic pseudo-random number in [0, 1) that depends only on the seed and keys."""
    bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11)"
    return f"({bits} * {sql.number(2.0**-53)})"


def min_max_scale(
    value: str, low: float, high: float, target: tuple[float, float] = (0.0, 1.0)
) -> str:
    """Scale ``low..high`` to ``target``; a zero range is treated as 1, so a constant maps to the lower bound."""
    target_min, target_max = target
    # Halving is exact and keeps the range from overflowing even for the largest doubles.
    scaled = f"(({value} * 0.5D - {sql.number(low / 2)}) / {sql.number(high / 2 - low / 2 or 0.5)})"
    if target == (0.0, 1.0):
        return scaled
    return (
        f"({scaled} * {sql.number(target_max - target_min)} + {sql.number(target_min)})"
    )


def bucketize(value: str, boundaries: Sequence[float]) -> str:
    """Return the bucket index: the count of boundaries <= ``value``, so lower bounds are inclusive."""
    return f"int({sql.total(f'int({value} >= {sql.number(boundary)})' for boundary in boundaries)})"


def map_label(
    value: str, labels: Mapping[str, int], otherwise: int | None = None
) -> str:
    """Map a string to its integer label, using ``otherwise`` for null and unmapped values."""
    cases = " ".join(
        f"WHEN {sql.text(text)} THEN {label}" for text, label in labels.items()
    )
    return f"CASE {value} {cases} ELSE {'NULL' if otherwise is None else otherwise} END"


def extract_day(hour_code: str) -> str:
    """Extract DD from a YYMMDDHH code."""
    return f"substring({hour_code}, 5, 2)"


def extract_hour(hour_code: str) -> str:
    """Extract HH from a YYMMDDHH code, taking everything from the seventh character on."""
    return f"substring({hour_code}, 7)"


def auto_dim(vocabulary_size: str) -> str:
    """Compute the rule-of-thumb embedding dimension, ``6 * floor(vocabulary_size ** 0.25)``."""
    return f"int(6 * floor(sqrt(floor(sqrt({vocabulary_size})))))"


def sigmoid(logit: str) -> str:
    """Convert a logit to a probability."""
    return f"(1D / (1D + exp(-({logit}))))"
