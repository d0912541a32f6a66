"""A bidirectional GRU with attention pooling (Cho et al., 2014; Yang et al., 2016).

Inputs have shape (step, feature, window), and ``mask`` (step, window) is false at padded positions.
Both directions are computed in a single loop, stacked along the axis after the time step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfmate.llm.kernels.arrays import sigmoid

Weights = dict[str, np.ndarray]


class ForwardTrace(NamedTuple):
    """The ``logits`` for a batch of windows, plus the activations cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights, with one unit per direction passing feature 0 to the attention and output layers."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "query": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    weights["input"][:, 0, 0] = 1
    weights["query"][::hidden_size] = 4
    weights["output"][::hidden_size] = 2
    return {name: value.astype(np.float32) for name, value in weights.items()}


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardTrace:
    hidden_size = weights["recurrent"].shape[2]
    inputs, step_mask = _stack_bidirectional(inputs, inputs), _stack_bidirectional(
        mask, mask
    )[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, hidden_size, mask.shape[1]), inputs.dtype)
    step_cache = []
    states = np.empty((len(mask), 2 * hidden_size, mask.shape[1]), inputs.dtype)
    for step in range(len(mask)):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * step_mask[step]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        step_cache.append(
            (state, hidden_proj[:, :hidden_size], reset, update, candidate)
        )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    attention_scores = np.where(mask, weights["query"] @ states, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,shw->hw", attention, states)
    return ForwardTrace(
        weights["output"] @ pooled + weights["output_bias"],
        inputs,
        step_cache,
        states,
        attention,
        pooled,
    )


def backward(
    weights: Weights, trace: ForwardTrace, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients by backpropagation through time."""
    hidden_size = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention_scores = trace.attention * np.einsum(
        "hw,shw->sw", d_pooled, trace.states - trace.pooled
    )
    d_states = (
        trace.attention[:, None] * d_pooled
        + weights["query"][:, None] * d_attention_scores[:, None]
    )
    d_states = _stack_bidirectional(
        d_states[:, :hidden_size], d_states[:, hidden_size:]
    )

    d_input_proj = np.empty(
        (len(trace.steps), 2, 3 * hidden_size, len(d_logits)), d_states.dtype
    )
    d_state, d_recurrent = 0, 0
    for step in reversed(range(len(trace.steps))):
        prev_state, hidden_proj, reset, update, candidate = trace.steps[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_input_proj[step] = np.concatenate([d_candidate, d_reset, d_update], axis=1)
        d_hidden_proj = np.concatenate([d_candidate * reset, d_reset, d_update], axis=1)
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj

    gradients = {
        "input": (d_input_proj @ trace.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "query": np.einsum("sw,shw->h", d_attention_scores, trace.states),
        "output": trace.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(
    forward_seq: np.ndarray, backward_seq: np.ndarray
) -> np.ndarray:
    return np.stack([forward_seq, backward_seq[::-1]], axis=1)


class Adam:
    """Adam optimiser that updates weights in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
