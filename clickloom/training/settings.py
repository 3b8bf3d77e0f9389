"""Hyperparameters for minibatch training."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters.

    The objective is the mean training loss, plus ``l2`` times the sum of squared per-value weights and
    embeddings, plus ``layer_l2`` times the sum of squared layer weights. Each batch takes one Adagrad
    step on its portion of that objective, summed over its rows. The defaults suit click models with a
    linear term.

    Attributes:
        epochs: The maximum number of passes over the training data.
        batch_size: The target maximum rows per step. Rows are assigned by hash, so actual sizes vary.
            Each step waits for all its tasks, so use a few thousand rows per core on a large cluster.
        linear_rate: The learning rate for the linear term.
        embedding_rate: The learning rate for embeddings.
        layer_rate: The learning rate for all other layers, divided by the square root of a layer's fan-in.
        initial_squares: The initial value of each parameter's Adagrad accumulator. The higher it is,
            the more observations a rare feature value needs before its weights change appreciably.
        initial_spread: The standard deviation used to initialize embeddings.
        patience: Stop early after this many consecutive epochs without improvement in validation loss.
            If ``None``, all epochs run and validation labels do not affect the model.
        tolerance: The minimum relative decrease from the best validation loss that counts as improvement.
        keep_best: If ``patience`` is set, return the model with the lowest validation loss, not the last.
        remeasure: Recompute the training loss after each epoch instead of reporting the running loss.
    """

    epochs: int = 10
    batch_size: int = 65_536
    linear_rate: float = 0.2
    embedding_rate: float = 0.03
    layer_rate: float = 0.05
    initial_squares: float = 400.0
    l2: float = 1e-5
    layer_l2: float = 0.0
    initial_spread: float = 0.01
    seed: int = 1024
    patience: int | None = 2
    tolerance: float = 0.01
    keep_best: bool = True
    remeasure: bool = False

    def __post_init__(self):
        values_to_check = (
            self.epochs,
            self.batch_size,
            self.initial_squares,
            self.patience,
        )
        if any(value is not None and value <= 0 for value in values_to_check):
            raise ValueError(
                "epochs, batch_size, initial_squares and patience must be positive"
            )

    def at_rate(self, linear_rate: float) -> Settings:
        """Return a copy with the given ``linear_rate`` and the other learning rates scaled proportionally."""
        rate_fields = ("linear_rate", "embedding_rate", "layer_rate")
        return replace(
            self,
            **{
                name: getattr(self, name) / self.linear_rate * linear_rate
                for name in rate_fields
            },
        )


# Without a linear term, a feature value affects the output only through its embedding,
# so the loss improves slowly during the first steps.
DEEP_ONLY = Settings(
    embedding_rate=0.1, layer_rate=0.1, initial_squares=4.0, patience=3, tolerance=0.002
)
