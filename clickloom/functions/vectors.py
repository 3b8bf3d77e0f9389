"""Arithmetic on short vectors stored in array columns.

Vectors of a known length are unrolled component by component, which keeps the work inside
whole-stage code generation; higher-order functions would be interpreted.
"""

from __future__ import annotations

from clickloom.functions import scalars, sql


def components(vector: str, dim: int) -> list[str]:
    """Return the components of a vector, cast to double."""
    return [f"double({vector}[{index}])" for index in range(dim)]


def zeros(dim: int) -> str:
    """Return a zero vector."""
    return f"array_repeat(float(0), {dim})"


def coalesce_zeros(vector: str, dim: int) -> str:
    """Replace a null vector with a zero vector."""
    return f"coalesce({vector}, {zeros(dim)})"


def is_valid_vector(vector: str, dim: int) -> str:
    """Check whether an array contains exactly ``dim`` elements, all finite."""
    all_finite = f"forall({vector}, _x -> {scalars.is_finite('_x')})"
    return f"coalesce(array_size({vector}) = {dim} AND {all_finite}, false)"


def _elementwise_products(left: str, right: str, dim: int) -> list[str]:
    return [f"{a} * {b}" for a, b in zip(components(left, dim), components(right, dim))]


def product(left: str, right: str, dim: int) -> str:
    """Compute the element-wise product."""
    return sql.array(_elementwise_products(left, right, dim))


def dot(left: str, right: str, dim: int) -> str:
    """Compute the dot product."""
    return sql.total(_elementwise_products(left, right, dim))


def divide(vector: str, divisor: str, dim: int) -> str:
    """Divide a vector by a scalar."""
    return sql.array(f"{value} / ({divisor})" for value in components(vector, dim))


def squared_norm(vector: str) -> str:
    """Compute the squared L2 norm of a vector of any length."""
    return f"aggregate({vector}, 0D, (_sum, _x) -> _sum + double(_x) * _x)"


def softmax(scores: list[str]) -> list[str]:
    """Compute the softmax, subtracting the maximum score for numerical stability."""
    max_score = f"greatest({', '.join(scores)})" if len(scores) > 1 else scores[0]
    exp_scores = [f"exp({score} - {max_score})" for score in scores]
    return [f"({exp_score} / {sql.total(exp_scores)})" for exp_score in exp_scores]


def summed(vector: str, dim: int, weight: str | None = None) -> str:
    """Build an aggregate that sums a group's vectors, optionally weighted; missing components count as 0."""
    factor = f" * {weight}" if weight else ""
    return sql.array(
        f"coalesce(sum(double(get({vector}, {index})){factor}), 0D)"
        for index in range(dim)
    )
