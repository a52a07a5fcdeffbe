"""A bidirectional gated recurrent unit (GRU) network that predicts per-byte class probabilities.

Equal-length segments are batched as an array of symbols indexed by [position, segment]. Each time
step computes the forward and backward directions together.

The gates use hard sigmoid and the candidate state uses softsign, x / (1 + |x|). Both need only
basic arithmetic, whereas numpy's tanh takes nearly half of each step's time on some processors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from moundline.llm.adam import minimise

# Right-pads a segment. Its update gate is always 0, so it leaves the hidden state unchanged.
PADDING = 256

_NUM_SYMBOLS = 257
_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_CLOSED = -1000.0
# Gates rise linearly for inputs from 0 to this value, matching a sigmoid's slope at its midpoint.
_GATE_OPEN = 4.0


class Network(NamedTuple):
    """Network weights, or the gradients of a loss with respect to them."""

    inputs: np.ndarray  # [gate, direction and symbol, unit]
    recurrent: np.ndarray  # [gate, direction, unit, unit]
    outputs: np.ndarray  # [direction, class, unit]
    bias: np.ndarray  # [class, 1]


class _Step(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_network(num_classes: int, units: int, rng: np.random.Generator) -> Network:
    """Initialise a network with small random weights, biased towards slow hidden state updates."""
    inputs = rng.normal(0, 0.1, (3, 2 * _NUM_SYMBOLS, units))
    inputs[_UPDATE] += np.linspace(0.5, 0.1, units) * _GATE_OPEN
    inputs[_RESET] += _GATE_OPEN / 2
    inputs[_UPDATE, PADDING::_NUM_SYMBOLS] = _GATE_CLOSED
    recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
    outputs = rng.normal(0, 1 / units**0.5, (2, num_classes, units))
    weights = inputs, recurrent, outputs, np.zeros((num_classes, 1))
    return Network(*(weight.astype(np.float32) for weight in weights))


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
) -> Network:
    """Train a network to predict each segment's label at every position."""
    rng = np.random.default_rng(0)
    network = init_network(labels.max() + 1, units, rng)

    def compute_batch_gradients() -> Network:
        batch_indices = rng.integers(len(labels), size=batch_size)
        return compute_gradients(
            network, symbols[:, batch_indices], labels[batch_indices]
        )

    minimise(network, compute_batch_gradients, steps, rate=0.03)
    return network


def predict_positions(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by [position, class, segment], with 0 at padded positions."""
    states = (
        step.state for step in _forward_pass(network, _stack_bidirectional(symbols))
    )
    direction_logits = np.stack(
        [network.outputs @ state.swapaxes(1, 2) for state in states]
    )
    return _compute_probabilities(network, direction_logits, symbols)


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    input_ids = _stack_bidirectional(symbols)
    gates, hidden_proj, states = map(
        np.stack, zip(*_forward_pass(network, input_ids), strict=True)
    )
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    update, reset, candidate = gates.swapaxes(0, 1)

    valid_mask = symbols != PADDING
    d_logits = _compute_probabilities(
        network, network.outputs @ states.swapaxes(2, 3), symbols
    )
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= valid_mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ network.outputs

    # These start as local derivatives of each new state; the loop turns them into loss gradients.
    d_gates = np.empty_like(gates)
    d_gates[:, _UPDATE] = (candidate - prev_states) * _gate_derivative(update)
    d_gates[:, _CANDIDATE] = update * (1 - np.abs(candidate)) ** 2
    d_gates[:, _RESET] = d_gates[:, _CANDIDATE] * hidden_proj * _gate_derivative(reset)
    d_hidden_proj = d_gates.copy()
    d_hidden_proj[:, _CANDIDATE] *= reset
    recurrent_t = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    d_carry = 0
    for position in reversed(range(len(symbols))):
        d_state = d_states[position] + d_carry
        d_gates[position] *= d_state
        d_hidden_proj[position] *= d_state
        d_carry = d_state * (1 - update[position]) + (
            d_hidden_proj[position] @ recurrent_t
        ).sum(0)

    flat_indices = (
        np.arange(network.inputs.size)
        .reshape(network.inputs.shape)[:, input_ids]
        .swapaxes(0, 1)
    )
    d_inputs = np.bincount(flat_indices.ravel(), d_gates.ravel(), network.inputs.size)
    return Network(
        d_inputs.reshape(network.inputs.shape),
        (prev_states[:, None].swapaxes(3, 4) @ d_hidden_proj).sum(0),
        (d_direction_logits @ states).sum(0),
        d_logits.sum((0, 2))[:, None],
    )


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1).astype(np.intp)


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return ((gate > 0) & (gate < 1)).astype(gate.dtype) / _GATE_OPEN


def _forward_pass(network: Network, input_ids: np.ndarray) -> Iterator[_Step]:
    """Yield the activations at each time step.

    The hard sigmoid's slope is folded into the weights, so each gate needs only a clip.
    """
    slopes = np.array([1 / _GATE_OPEN, 1 / _GATE_OPEN, 1], network.inputs.dtype)[
        :, None, None
    ]
    inputs = network.inputs * slopes
    recurrent = network.recurrent * slopes[:, None]
    state = np.zeros((*input_ids.shape[1:], inputs.shape[2]), inputs.dtype)
    for symbols in input_ids:
        gates = inputs.take(symbols, axis=1)
        hidden_proj = state @ recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        scratch = gates[_RESET] * hidden_proj[_CANDIDATE]
        candidate += scratch
        np.abs(candidate, out=scratch)
        scratch += 1
        candidate /= scratch
        np.subtract(candidate, state, out=scratch)
        scratch *= gates[_UPDATE]
        state = np.add(state, scratch, out=scratch)
        yield _Step(gates, hidden_proj[_CANDIDATE], state)


def _compute_probabilities(
    network: Network, direction_logits: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (symbols != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs
