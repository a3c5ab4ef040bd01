"""The arithmetic of the dense network that runs inside a task, on one partition's rows."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Adam's decay rates for the mean and the square of the gradient, and its guard against zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# A moment below this can no longer move a weight.
_MOMENT_FLUSH_THRESHOLD = 1e-200


def as_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), width)


def packed(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of ``inputs`` and ``label`` as one row that holds the bytes of both."""
    for chunk in chunks:
        columns = {"inputs": chunk["inputs"].flatten(), "labels": chunk["label"]}
        yield pa.record_batch(
            {name: [each.to_numpy().tobytes()] for name, each in columns.items()}
        )


def unpack_blocks(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The matrix and the labels of each chunk that was :func:`packed`."""
    for batch in blocks:
        for block in zip(batch["inputs"], batch["labels"], strict=True):
            inputs, labels = (np.frombuffer(part.as_py()) for part in block)
            yield inputs.reshape(len(labels), -1), labels


def initialize_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Glorot-uniform weights and zero biases for layers of ``widths``, as one vector."""
    random = np.random.default_rng(seed)
    weights = np.zeros(sum((inputs + 1) * units for inputs, units in pairwise(widths)))
    for layer in _layer_views(weights, widths):
        limit = np.sqrt(6 / sum(layer[:-1].shape))
        layer[:-1] = random.uniform(-limit, limit, layer[:-1].shape)
    return weights


def probabilities(
    weights: np.ndarray, widths: Sequence[int], rows: np.ndarray
) -> np.ndarray:
    """The network's output. ``einsum`` gives equal rows equal results wherever they stand."""
    *hidden, output = _layer_views(weights, widths)
    for layer in hidden:
        rows = np.maximum(np.einsum("ij,jk->ik", rows, layer[:-1]) + layer[-1], 0)
    return _sigmoid((rows * output[:-1, 0]).sum(axis=1) + output[-1])


def predict_proba_by_epoch(
    snapshots: Sequence[np.ndarray], widths: Sequence[int], rows: np.ndarray
) -> np.ndarray:
    """A column of outputs per snapshot, by matrix products: fast, but the last bits may vary."""
    found = np.empty((len(rows), len(snapshots)))
    for column, weights in zip(found.T, snapshots, strict=True):
        *hidden, output = _layer_views(weights, widths)
        active = rows
        for layer in hidden:
            active = active @ layer[:-1]
            active += layer[-1]
            np.maximum(active, 0, out=active)
        column[:] = _sigmoid(active @ output[:-1, 0] + output[-1])
    return found


def compute_gradient(
    weights: np.ndarray,
    widths: Sequence[int],
    rows: np.ndarray,
    labels: np.ndarray,
    dropout: Sequence[float],
    random: np.random.Generator,
) -> np.ndarray:
    """The gradient of a batch's mean log loss, with hidden units dropped at the given rates."""
    layers = _layer_views(weights, widths)
    inputs, gates = [rows], []
    for layer, rate in zip(layers[:-1], dropout, strict=True):
        sums = inputs[-1] @ layer[:-1] + layer[-1]
        gates.append(((sums > 0) & (random.random(sums.shape) >= rate)) / (1 - rate))
        inputs.append(sums * gates[-1])

    slopes = np.empty_like(weights)
    error = (
        _sigmoid(inputs[-1] @ layers[-1][:-1] + layers[-1][-1]) - labels[:, None]
    ) / len(rows)
    for depth, slope in reversed(list(enumerate(_layer_views(slopes, widths)))):
        slope[:-1], slope[-1] = inputs[depth].T @ error, error.sum(axis=0)
        if depth:
            error = error @ layers[depth][:-1].T * gates[depth - 1]
    return slopes


def adam_step(
    state: np.ndarray, slopes: np.ndarray, step: int, learning_rate: float
) -> None:
    """Update in place ``state``: the weights, and the running mean and square of their slopes."""
    weights, mean, square = state
    mean += (1 - _MEAN_DECAY) * (slopes - mean)
    square += (1 - _SQUARE_DECAY) * (slopes * slopes - square)
    unbiased_rate = (
        learning_rate * np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
    )
    weights -= unbiased_rate * mean / (np.sqrt(square) + _EPSILON)


def flush_small_moments(state: np.ndarray) -> None:
    """Zero the moments of idle weights before they decay into slow subnormal numbers."""
    moments = state[1:]
    moments[np.abs(moments) < _MOMENT_FLUSH_THRESHOLD] = 0


def _layer_views(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Views of ``weights``, one matrix per layer with the biases as its last row."""
    layers, start = [], 0
    for inputs, units in pairwise(widths):
        end = start + (inputs + 1) * units
        layers.append(weights[start:end].reshape(inputs + 1, units))
        start = end
    return layers


def _sigmoid(sums: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -sums))
