"""A NumPy bidirectional LSTM that predicts a probability for each item of a sequence.

Sequences are concatenated in one matrix, delimited by ``offsets``, and processed as a packed batch,
longest first, without padding or truncation. Axis 0 of the recurrent weights is the direction.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from creditloom.llm.words import offsets_from_sizes, segment_ids_from_offsets

Weights = dict[str, np.ndarray]

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.999
_EPSILON = 1e-8


def probabilities(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the predicted probability for each item, given its whole sequence."""
    return _ForwardPass(weights, inputs, offsets).probabilities


def fit(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    seed: int,
    units: int = 24,
    epochs: int = 10,
    batch_size: int = 32,
    learning_rate: float = 0.015,
    weight_decay: float = 0.1,
) -> Weights:
    """Minimise the log loss over all items with Adam, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    weights = init_weights(sequences[0].shape[1], units, rng)
    moments = {
        name: np.zeros((2, *value.shape), value.dtype)
        for name, value in weights.items()
    }
    batches_per_epoch = -(-len(sequences) // batch_size)
    permutations = (rng.permutation(len(sequences)) for _ in range(epochs))
    batches = [
        batch
        for order in permutations
        for batch in np.array_split(order, batches_per_epoch)
    ]
    for step, batch in enumerate(batches, 1):
        inputs = np.concatenate([sequences[i] for i in batch])
        targets = np.concatenate([labels[i] for i in batch])
        offsets = offsets_from_sizes([len(labels[i]) for i in batch])
        current_lr = learning_rate * (1 - (step - 1) / len(batches))
        for name, grad in compute_gradient(weights, inputs, offsets, targets).items():
            first_moment, second_moment = moments[name]
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + _EPSILON
            update = first_moment / (1 - _MOMENTUM**step) / scale
            weights[name] -= current_lr * (update + weight_decay * weights[name])
    return weights


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights for ``input_size`` features, with a forget gate bias of 1."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * units), np.float32)
    gate_bias[..., units : 2 * units] = 1
    return {
        "embedding": sample_normal(input_size, 2 * units),
        "embedding_bias": np.zeros(2 * units, np.float32),
        "from_input": sample_normal(2, 2 * units, 4 * units),
        "from_state": sample_normal(2, units, 4 * units),
        "gate_bias": gate_bias,
        "output": sample_normal(4 * units, 1),
        "output_bias": np.zeros(1, np.float32),
    }


def compute_gradient(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss by backpropagation through time."""
    cache = _ForwardPass(weights, inputs, offsets)
    units = weights["from_state"].shape[1]
    d_logits = ((cache.probabilities - labels) / len(labels))[:, None].astype(
        inputs.dtype
    )
    d_summary = d_logits @ weights["output"].T
    d_forward, d_backward, d_embedded = np.split(d_summary, [units, 2 * units], axis=1)
    d_states = np.stack([d_forward[cache.items[0]], d_backward[cache.items[1]]])

    input_gate, forget_gate, output_gate, candidate = np.split(cache.gates, 4, axis=2)
    tanh_cells = np.tanh(cache.cells)
    dstate_dcell = output_gate * (1 - tanh_cells**2)
    d_gates = np.stack(
        [
            candidate * input_gate * (1 - input_gate),
            cache.before(cache.cells) * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    d_cells = np.zeros_like(cache.cells)
    recurrent_weights_t = weights["from_state"].swapaxes(1, 2).copy()
    d_gates_flat = d_gates.reshape(cache.gates.shape)
    for step, prev_step in reversed(cache.steps):
        d_cells[:, step] += d_states[:, step] * dstate_dcell[:, step]
        d_gates[:, step, :2] *= d_cells[:, step, None]
        d_gates[:, step, 2] *= d_states[:, step]
        d_gates[:, step, 3] *= d_cells[:, step]
        if prev_step:
            d_cells[:, prev_step] = d_cells[:, step] * forget_gate[:, step]
            d_states[:, prev_step] += d_gates_flat[:, step] @ recurrent_weights_t

    for indices, grads in zip(
        cache.items, d_gates_flat @ weights["from_input"].swapaxes(1, 2), strict=True
    ):
        d_embedded[indices] += grads
    d_embedded *= cache.embedded > 0
    return {
        "embedding": inputs.T @ d_embedded,
        "embedding_bias": d_embedded.sum(axis=0),
        "from_input": cache.embedded[cache.items].swapaxes(1, 2) @ d_gates_flat,
        "from_state": cache.before(cache.states).swapaxes(1, 2) @ d_gates_flat,
        "gate_bias": d_gates_flat.sum(axis=1, keepdims=True),
        "output": cache.summary.T @ d_logits,
        "output_bias": d_logits.sum(axis=0),
    }


class _ForwardPass:
    """A forward pass. Gates, cells and states are time-major; ``items`` maps them to input rows."""

    def __init__(self, weights: Weights, inputs: np.ndarray, offsets: np.ndarray):
        self._schedule(offsets)
        units = weights["from_state"].shape[1]
        self.embedded = np.maximum(
            inputs @ weights["embedding"] + weights["embedding_bias"], 0
        )
        self.gates = (
            self.embedded[self.items] @ weights["from_input"] + weights["gate_bias"]
        )
        self.cells, self.states = np.zeros((2, 2, len(inputs), units), self.gates.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(
            self.gates, 4, axis=2
        )
        for step, prev_step in self.steps:
            if prev_step:
                self.gates[:, step] += self.states[:, prev_step] @ weights["from_state"]
            self.gates[:, step, : 3 * units] = _sigmoid(
                self.gates[:, step, : 3 * units]
            )
            candidate[:, step] = np.tanh(candidate[:, step])
            self.cells[:, step] = input_gate[:, step] * candidate[:, step]
            if prev_step:
                self.cells[:, step] += forget_gate[:, step] * self.cells[:, prev_step]
            self.states[:, step] = output_gate[:, step] * np.tanh(self.cells[:, step])
        forward, backward = np.empty_like(self.states)
        forward[self.items[0]], backward[self.items[1]] = self.states
        self.summary = np.hstack([forward, backward, self.embedded])
        logits = self.summary @ weights["output"] + weights["output_bias"]
        self.probabilities = _sigmoid(logits[:, 0])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one time step within each sequence, filling the first with zeros."""
        shifted = np.zeros_like(values)
        for step, prev_step in self.steps[1:]:
            shifted[:, step] = values[:, prev_step]
        return shifted

    def _schedule(self, offsets: np.ndarray) -> None:
        seq_ids = segment_ids_from_offsets(offsets)
        positions = np.arange(len(seq_ids)) - offsets[seq_ids]
        forward_order = np.lexsort([seq_ids, -np.diff(offsets)[seq_ids], positions])
        self.items = np.stack(
            [forward_order, (offsets[seq_ids + 1] - 1 - positions)[forward_order]]
        )
        self.steps: list[tuple[slice, slice | None]] = []
        prev_start = None
        for start, end in pairwise(offsets_from_sizes(np.bincount(positions)).tolist()):
            prev_step = (
                None
                if prev_start is None
                else slice(prev_start, prev_start + end - start)
            )
            self.steps.append((slice(start, end), prev_step))
            prev_start = start


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
