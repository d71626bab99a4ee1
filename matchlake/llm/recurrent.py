"""Forward and backward passes of a bidirectional GRU with attention pooling.

The GRU cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014), and the pooling
follows Yang et al., "Hierarchical attention networks for document classification" (2016).

Sequences of equal length are processed in batches. Time is the first axis and batch the last, so that each step
works on contiguous memory. Both directions are computed together, stacked on an axis of length two.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class BiGRUWeights(NamedTuple):
    """Network weights. Each direction's rows form three equal blocks: reset gate, update gate and candidate state."""

    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _StepCache(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def init_network(
    input_size: int, hidden_size: int, log_odds: float, rng: np.random.Generator
) -> BiGRUWeights:
    """Return random initial weights that predict the same ``log_odds`` for every sequence."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return BiGRUWeights(
        input=init_weights(2, 3 * hidden_size, input_size),
        recurrent=init_weights(2, 3 * hidden_size, hidden_size),
        gate_bias=np.zeros((2, 3 * hidden_size, 1), np.float32),
        attention=init_weights(hidden_size, 2 * hidden_size),
        query=init_weights(hidden_size),
        output=np.zeros(2 * hidden_size, np.float32),
        output_bias=np.full(1, log_odds, np.float32),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid using ``tanh`` to avoid overflow."""
    result = 0.5 * values
    np.tanh(result, out=result)
    result += 1
    result *= 0.5
    return result


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two arrays' feature vectors over the time and batch axes."""
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)


def _gru_forward(
    network: BiGRUWeights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, list[_StepCache]]:
    """Return each direction's hidden states and cached activations per step. Masked steps leave the state unchanged."""
    hidden_size = network.recurrent.shape[-1]
    states = np.empty((len(inputs), 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    state, caches = np.zeros_like(states[0]), []
    for t, step_input in enumerate(inputs):
        input_proj = network.input @ step_input + network.gate_bias
        hidden_proj = network.recurrent @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * mask[t]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        caches.append(
            _StepCache(state, reset, update, hidden_proj[:, -hidden_size:], candidate)
        )
        state = np.add(state, update * (candidate - state), out=states[t])
    return states, caches


def _gru_backward(
    network: BiGRUWeights, caches: list[_StepCache], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning the gradients of each step's input and hidden-state projections."""
    grad_hidden = np.zeros_like(grad_states[0])
    grad_input_proj = []
    grad_hidden_proj = []
    for cache, grad_output in zip(caches[::-1], grad_states[::-1]):
        grad_hidden = grad_hidden + grad_output
        grad_candidate = grad_hidden * cache.update * (1 - cache.candidate**2)
        grad_update = (
            grad_hidden
            * (cache.candidate - cache.before)
            * cache.update
            * (1 - cache.update)
        )
        grad_reset = grad_candidate * cache.recalled * cache.reset * (1 - cache.reset)
        grad_input_proj.append(
            np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
        )
        grad_hidden_proj.append(
            np.concatenate(
                [grad_reset, grad_update, grad_candidate * cache.reset], axis=1
            )
        )
        grad_hidden = (
            grad_hidden * (1 - cache.update)
            + network.recurrent.swapaxes(1, 2) @ grad_hidden_proj[-1]
        )
    return np.stack(grad_input_proj[::-1]), np.stack(grad_hidden_proj[::-1])


BackwardFn = Callable[[np.ndarray], tuple[BiGRUWeights, np.ndarray]]


def forward(
    network: BiGRUWeights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return each sequence's logit and a backward function that maps logit gradients to weight and input gradients.

    ``inputs`` has shape (time, features, batch). ``mask`` has shape (time, batch) and is false for padding. Every
    sequence must have at least one non-padding step.
    """
    stacked_inputs = _stack_directions(inputs, inputs)
    stacked_states, caches = _gru_forward(
        network,
        stacked_inputs,
        _stack_directions(mask, mask)[:, :, None].astype(inputs.dtype),
    )
    states = np.concatenate([stacked_states[:, 0], stacked_states[::-1, 1]], axis=1)
    keys = np.tanh(network.attention @ states)
    attn_scores = np.where(mask, network.query @ keys, -np.inf)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    pooled = np.einsum("ts,tfs->fs", attn_weights, states)

    def backward(grad_logits: np.ndarray) -> tuple[BiGRUWeights, np.ndarray]:
        grad_pooled = np.outer(network.output, grad_logits)
        grad_attn_weights = np.einsum("fs,tfs->ts", grad_pooled, states)
        grad_attn_scores = attn_weights * (
            grad_attn_weights - (attn_weights * grad_attn_weights).sum(axis=0)
        )
        grad_keys = network.query[:, None] * grad_attn_scores[:, None] * (1 - keys**2)
        grad_states = (
            attn_weights[:, None] * grad_pooled + network.attention.T @ grad_keys
        )
        grad_input_proj, grad_hidden_proj = _gru_backward(
            network, caches, _stack_directions(*np.split(grad_states, 2, axis=1))
        )
        grad_stacked_inputs = network.input.swapaxes(1, 2) @ grad_input_proj
        gradients = BiGRUWeights(
            input=_sum_outer_products(grad_input_proj, stacked_inputs),
            recurrent=_sum_outer_products(
                grad_hidden_proj, np.stack([cache.before for cache in caches])
            ),
            gate_bias=grad_input_proj.sum(axis=(0, 3))[:, :, None],
            attention=_sum_outer_products(grad_keys, states),
            query=np.einsum("ts,tfs->f", grad_attn_scores, keys),
            output=pooled @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )
        return gradients, grad_stacked_inputs[:, 0] + grad_stacked_inputs[::-1, 1]

    return network.output @ pooled + network.output_bias, backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the network's weights in place."""

    def __init__(self, network: BiGRUWeights):
        self._moments = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in network
        ]
        self._steps = 0

    def step(self, gradients: BiGRUWeights, learning_rate: float) -> None:
        self._steps += 1
        for (weights, first_moment, second_moment), gradient in zip(
            self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
