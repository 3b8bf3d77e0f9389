"""Model specification: family, features, tasks and options, excluding weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, asdict, dataclass, field, replace
from typing import Any

import numpy as np

from clickloom import features as declarations
from clickloom.features import Feature
from clickloom.networks import gradients, multitask, sequential, tabular
from clickloom.networks.arrays import Array, sigmoid
from clickloom.networks.inputs import Inputs
from clickloom.networks.layers import ACTIVATIONS, Net

BINARY, REGRESSION = "binary", "regression"

_LINEAR_TERM_FAMILIES = {
    "linear": tabular.linear,
    "fm": tabular.fm,
    "wdl": tabular.wide_deep,
    "fnn": tabular.wide_deep,
    "deepfm": tabular.deepfm,
    "nfm": tabular.nfm,
    "afm": tabular.afm,
    "dcn": tabular.dcn,
    "dcnmix": tabular.dcn_mix,
    "xdeepfm": tabular.xdeepfm,
    "autoint": tabular.autoint,
    "fibinet": tabular.fibinet,
    "fwfm": tabular.fwfm,
    "deepfefm": tabular.deepfefm,
    "ifm": tabular.ifm,
    "difm": tabular.difm,
    "edcn": tabular.edcn,
    "ccpm": tabular.ccpm,
    "fgcnn": tabular.fgcnn,
    "flen": tabular.flen,
    "onn": tabular.onn,
}
_MULTITASK_FAMILIES = {
    "shared_bottom": multitask.shared_bottom,
    "esmm": multitask.esmm,
    "mmoe": multitask.mmoe,
    "ple": multitask.ple,
}
FAMILIES = {
    **_LINEAR_TERM_FAMILIES,
    **_MULTITASK_FAMILIES,
    "mlp": tabular.wide_deep,
    "pnn": tabular.pnn,
    "region_mixture": tabular.region_mixture,
    "din": sequential.din,
    "bst": sequential.bst,
    "dien": sequential.dien,
    "dsin": sequential.dsin,
    # Components of the models above, exposed so their outputs can be computed as columns.
    "pairs": tabular.pair_features,
    "attention_pooling": sequential.attention_pooling,
    "transformer": sequential.transformer,
    "interest_evolution": sequential.interest_evolution,
    "session_interests": sequential.session_interests,
    "generated_fields": tabular.generated_fields,
}

# Avoids log(0) when computing log loss from a probability.
_PROBABILITY_EPSILON = 1e-15


@dataclass(frozen=True)
class Task:
    """A prediction task whose target is the ``label`` column.

    In a multi-task model, ``name`` is the suffix of the task's output names and ``loss_weight`` scales
    its loss. ``offset`` is a constant added to the logit, which training sets so that a new model
    initially predicts the mean label.
    """

    label: str = "label"
    kind: str = BINARY
    name: str = ""
    loss_weight: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        if self.kind not in (BINARY, REGRESSION):
            raise ValueError(f"a task is {BINARY} or {REGRESSION}, not {self.kind!r}")

    def output(self, kind: str) -> str:
        """Return the name of the task's ``logit`` or ``pred`` output."""
        return f"{kind}_{self.name}" if self.name else kind


@dataclass(frozen=True)
class Model:
    """A model specification that defines the outputs computed for each row.

    Attributes:
        family: A key of ``FAMILIES``.
        options: Keyword arguments for the family's forward function, such as ``hidden``.
        scope: The prefix of the model's layer names. Defaults to the family name.
        activation: The activation function for hidden layers.
        linear_layer: The layer that weights dense features in the linear term.
        scale_layer: A saved layer applied to dense features before all other layers.
    """

    family: str
    features: Sequence[Feature]
    tasks: Sequence[Task] = (Task(),)
    _: KW_ONLY
    options: Mapping[str, Any] = field(default_factory=dict)
    scope: str = ""
    activation: str = "relu"
    linear_layer: str = "wide/linear"
    scale_layer: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "features", declarations.declare(self.features))
        object.__setattr__(self, "tasks", tuple(self.tasks))
        object.__setattr__(self, "scope", self.scope or self.family)
        if self.family not in FAMILIES:
            raise ValueError(
                f"unknown model family {self.family!r}; choose from {sorted(FAMILIES)}"
            )
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"activation must be one of {sorted(ACTIVATIONS)}")
        if not self.features:
            raise ValueError("a model needs features")
        task_names = {task.name for task in self.tasks}
        if self.family not in _MULTITASK_FAMILIES and (len(self.tasks), task_names) != (
            1,
            {""},
        ):
            raise ValueError(f"{self.family} predicts a single, unnamed task")
        if self.family in _MULTITASK_FAMILIES and not 2 <= len(
            task_names - {""}
        ) == len(self.tasks):
            raise ValueError(
                f"{self.family} needs at least two tasks, each with a name of its own"
            )
        if self.family == "esmm" and [task.kind for task in self.tasks] != [
            BINARY,
            BINARY,
        ]:
            raise ValueError("esmm needs exactly two binary tasks")

    @property
    def has_linear_term(self) -> bool:
        """Whether the logit includes per-category weights and a linear layer over the dense features."""
        return self.family in _LINEAR_TERM_FAMILIES

    def with_offset(self, offset: float) -> Model:
        """Return a copy of this model with the first task's offset replaced."""
        return replace(
            self, tasks=[replace(self.tasks[0], offset=offset), *self.tasks[1:]]
        )

    def net(self, layers: dict, create=None) -> Net:
        """Build a ``Net`` from ``layers`` using this model's scope and activation."""
        return Net(layers, self.scope, self.activation, create)

    def forward(self, net: Net, x: Inputs) -> dict[str, Any]:
        """Run the forward pass on a batch and return all outputs."""
        if self.scale_layer:
            x.numbers = net.dense(self.scale_layer, x.numbers, x.numbers.shape[1])
        outputs = FAMILIES[self.family](net, x, **self._task_options(), **self.options)

        if self.has_linear_term:
            wide_logit = x.linear_sum(outputs.get("factors"))
            if x.linear_numbers.shape[1]:
                wide_logit = wide_logit + net.score(
                    self.linear_layer, x.linear_numbers, start=0.0
                )
            outputs.update(wide_logit=wide_logit, logit=wide_logit + outputs["logit"])
        for task in self.tasks:
            if task.output("logit") in outputs:
                logit = outputs[task.output("logit")] = (
                    outputs[task.output("logit")] + task.offset
                )
                outputs[task.output("pred")] = (
                    sigmoid(logit) if task.kind == BINARY else logit
                )
        return outputs

    def _task_options(self) -> dict[str, Any]:
        """Return the task-related keyword arguments for the family's forward function."""
        if self.family in _MULTITASK_FAMILIES:
            return {"tasks": [task.name for task in self.tasks]}
        return (
            {"binary": self.tasks[0].kind == BINARY}
            if self.family == "region_mixture"
            else {}
        )

    def gradient(
        self, net: Net, x: Inputs, labels: Sequence[Array], weights: Array
    ) -> tuple[float, gradients.Gradients]:
        """Return a batch's weighted log loss or squared error, summed over examples and tasks, and its gradients."""
        outputs = self.forward(net, x)
        total_loss = 0.0
        output_grads = []
        for task, label in zip(self.tasks, labels):
            loss, output_grad = _loss_and_gradient(task, outputs, label)
            total_loss += task.loss_weight * weights @ loss
            output_grads.append(task.loss_weight * weights * output_grad)
        grads = gradients.Gradients(net, x, outputs)
        gradients.BACKWARD_FUNCTIONS[self.family](
            grads, *output_grads, **self._task_options(), **self.options
        )
        if self.has_linear_term:
            gradients.linear_term_backward(grads, *output_grads, self.linear_layer)
        for field_idx, feature in enumerate(x.declared):
            if feature.name in x.lists:
                grads.lists[feature.name] += (
                    x.lists[feature.name].shares(feature)
                    * grads.rows[:, field_idx, None]
                )
        return total_loss, grads

    def to_json(self) -> dict[str, Any]:
        """Serialise the specification to a JSON-compatible dict, to be saved with the weights."""
        return {
            **asdict(self),
            "features": [declarations.to_json(feature) for feature in self.features],
        }

    @classmethod
    def from_json(cls, spec: Mapping[str, Any]) -> Model:
        """Deserialise a model from the output of ``to_json``."""
        features = [declarations.from_json(feature) for feature in spec["features"]]
        return cls(
            **{
                **spec,
                "features": features,
                "tasks": [Task(**task) for task in spec["tasks"]],
            }
        )


def _loss_and_gradient(
    task: Task, outputs: Mapping[str, Any], label: Array
) -> tuple[Array, Array]:
    """Return the per-example loss and its gradient with respect to the logit, or the prediction if there is none."""
    logit = outputs.get(task.output("logit"))
    pred = outputs[task.output("pred")]
    if task.kind == REGRESSION:
        return (pred - label) ** 2, 2 * (pred - label)
    if logit is not None:
        return np.logaddexp(logit, 0) - logit * label, pred - label
    likelihood = pred * (2 * label - 1) + (1 - label) + _PROBABILITY_EPSILON
    return -np.log(likelihood), (1 - 2 * label) / likelihood
