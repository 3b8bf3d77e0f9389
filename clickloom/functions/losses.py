"""Per-example loss expressions."""

from __future__ import annotations

from clickloom.functions import sql

MIN_PROBABILITY = 1e-15


def log_loss(label: str, pred: str) -> str:
    """Compute binary cross-entropy, clipped to stay finite for predictions of 0 and 1."""
    likelihood = f"if({label} = 1, {pred}, 1D - {pred})"
    return f"(0D - ln(greatest({likelihood}, {sql.number(MIN_PROBABILITY)})))"


def log_loss_from_logit(label: str, logit: str) -> str:
    """Compute log loss from a logit; numerically stable for logits of any magnitude."""
    return f"(greatest({logit}, 0D) + log1p(exp(-abs({logit}))) - {label} * {logit})"


def squared_error(label: str, pred: str) -> str:
    """Compute the squared difference between prediction and label."""
    return f"(({pred} - {label}) * ({pred} - {label}))"


def loss_for_task(kind: str, label: str, pred: str) -> str:
    """Return the training loss for a ``binary`` or ``regression`` task."""
    return {"binary": log_loss, "regression": squared_error}[kind](label, pred)
