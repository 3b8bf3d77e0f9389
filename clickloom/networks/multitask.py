"""Multi-task model families. Output names are suffixed with the task name."""

from __future__ import annotations

from collections.abc import Iterator

from clickloom.networks.arrays import Array, sigmoid, softmax
from clickloom.networks.inputs import Inputs
from clickloom.networks.interactions import mix_experts
from clickloom.networks.layers import Net
from clickloom.networks.tabular import DEFAULT_HIDDEN_UNITS, Outputs


def _tower(net: Net, task: str, h: Array, units) -> Array:
    return net.score(f"head_{task}", net.stack(f"tower_{task}", h, units))


def _gate(net: Net, name: str, h: Array, units, experts: int) -> Array:
    return softmax(net.dense(name, net.stack(f"{name}_hidden", h, units), experts))


def shared_bottom(
    net: Net, x: Inputs, tasks, bottom=(256, 128), tower=(64,)
) -> Outputs:
    """Shared-bottom model: apply a shared network followed by one tower per task."""
    h = net.stack("bottom", x.joined, bottom)
    return {f"logit_{task}": _tower(net, task, h, tower) for task in tasks}


def esmm(net: Net, x: Inputs, tasks, tower=DEFAULT_HIDDEN_UNITS) -> Outputs:
    """Entire space multi-task model: predict the second task (CTCVR) as the first (CTR) times the conditional CVR."""
    ctr_task, ctcvr_task = tasks
    ctr, cvr = (
        sigmoid(_tower(net, name, x.joined, tower)) for name in (ctr_task, "cvr")
    )
    return {f"pred_{ctr_task}": ctr, "pred_cvr": cvr, f"pred_{ctcvr_task}": ctr * cvr}


def mmoe(
    net: Net, x: Inputs, tasks, experts=3, expert=(256, 128), tower=(64,), gate=()
) -> Outputs:
    """Multi-gate mixture of experts: combine shared experts with one gate per task."""
    if experts < 2:
        raise ValueError("a mixture needs at least two experts")
    expert_outputs = [
        net.stack(f"expert{index}", x.joined, expert) for index in range(experts)
    ]
    outputs = {}
    for task in tasks:
        gate_weights = outputs[f"gate_{task}"] = _gate(
            net, f"gate_{task}", x.joined, gate, experts
        )
        outputs[f"logit_{task}"] = _tower(
            net, task, mix_experts(expert_outputs, gate_weights), tower
        )
    return outputs


def iter_expert_levels(
    tasks, levels: int, own: int, common: int
) -> Iterator[tuple[dict, dict]]:
    """Yield two mappings per level, keyed by branch (a task or ``common``): its own experts, and those its gate mixes."""
    for level in range(levels):
        branch_experts = {
            branch: [f"expert{level}_{branch}{index or ''}" for index in range(count)]
            for branch, count in {**dict.fromkeys(tasks, own), "common": common}.items()
        }
        gate_experts = {
            task: branch_experts[task] + branch_experts["common"] for task in tasks
        }
        yield branch_experts, gate_experts | (
            {"common": sum(branch_experts.values(), [])} if level < levels - 1 else {}
        )


def ple(
    net: Net,
    x: Inputs,
    tasks,
    levels=2,
    own=1,
    common=1,
    expert=(256,),
    tower=(64,),
    gate=(),
) -> Outputs:
    """Progressive layered extraction: at each level, a task mixes only its own experts and the shared experts."""
    states = dict.fromkeys([*tasks, "common"], x.joined)
    for level, (branch_experts, gate_experts) in enumerate(
        iter_expert_levels(tasks, levels, own, common)
    ):
        expert_outputs = {
            name: net.stack(name, states[branch], expert)
            for branch in branch_experts
            for name in branch_experts[branch]
        }
        gates = {
            branch: _gate(
                net,
                f"gate{level}_{branch}",
                states[branch],
                gate,
                len(gate_experts[branch]),
            )
            for branch in gate_experts
        }
        states = {
            branch: mix_experts(
                [expert_outputs[name] for name in gate_experts[branch]], gates[branch]
            )
            for branch in gate_experts
        }
    return {f"logit_{task}": _tower(net, task, states[task], tower) for task in tasks}
