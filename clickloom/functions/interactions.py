"""Feature interactions with a simple closed form.

The aggregates take one row per (example, field) and combine map-side. Interactions that need
matrix products over all fields run on Arrow batches; see ``clickloom.networks.interactions``.
"""

from __future__ import annotations

from clickloom.functions import scalars, sql, vectors


def _pairwise_component_sums(vector: str, dim: int) -> list[str]:
    # The sum over all pairs is half of (square of sum - sum of squares), so cost is linear in the field count.
    return [
        f"coalesce(0.5D * (sum({value}) * sum({value}) - sum({value} * {value})), 0D)"
        for value in vectors.components(vector, dim)
    ]


def linear_term(weight: str) -> str:
    """Build an aggregate that sums the field weights."""
    return f"coalesce(sum(double({weight})), 0D)"


def bi_interaction(vector: str, dim: int) -> str:
    """Build an aggregate that sums the element-wise products of all pairs of field vectors."""
    return sql.array(_pairwise_component_sums(vector, dim))


def pairwise_term(vector: str, dim: int) -> str:
    """Build an aggregate that sums all pairwise dot products, as in a factorization machine."""
    return sql.total(_pairwise_component_sums(vector, dim))


def region_mixture(logit_vector: str, num_regions: int) -> tuple[str, str]:
    """Return region weights and learner probabilities, given region logits followed by learner logits."""
    logits = vectors.components(logit_vector, 2 * num_regions)
    return (
        sql.array(vectors.softmax(logits[:num_regions])),
        sql.array(map(scalars.sigmoid, logits[num_regions:])),
    )
