"""Tests for the dense neural network."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from creditloom.models import dense_layers
from creditloom.models.network import DenseNetwork

WIDTHS = [3, 5, 4, 1]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(0, 2, 20).astype(float)
    weights = dense_layers.initialize_weights(WIDTHS, seed=1)
    weights += rng.normal(scale=0.1, size=weights.shape)

    def compute_log_loss(params):
        probability = dense_layers.probabilities(params, WIDTHS, features)
        return -np.mean(np.log(np.where(labels == 1, probability, 1 - probability)))

    deltas = np.eye(len(weights)) * 1e-6
    numerical_grad = [
        (compute_log_loss(weights + delta) - compute_log_loss(weights - delta)) / 2e-6
        for delta in deltas
    ]
    analytic_grad = dense_layers.compute_gradient(
        weights, WIDTHS, features, labels, [0, 0], rng
    )
    np.testing.assert_allclose(analytic_grad, numerical_grad, atol=1e-7)


def test_first_adam_step_updates_each_weight_by_learning_rate():
    state = np.zeros((3, 2))
    dense_layers.adam_step(state, np.array([40.0, -0.5]), step=1, learning_rate=0.01)
    assert state[0] == pytest.approx([-0.01, 0.01], rel=1e-4)


def test_probabilities_are_independent_of_batch_size():
    widths = [99, 64, 32, 16, 1]
    weights = dense_layers.initialize_weights(widths, seed=1)
    row = np.random.default_rng(0).normal(size=99)
    batches = [np.tile(row, (size, 1)) for size in (1, 2, 7, 333)]
    results = [dense_layers.probabilities(weights, widths, batch) for batch in batches]
    assert len(set(np.concatenate(results))) == 1


def test_distributed_training_learns_xor(spark):
    def create_xor_df(start_id):
        ids_df = spark.range(start_id, start_id + 4_000, numPartitions=4)
        x, y = (F.hash("id", lit(axis)) / 2**31 for axis in "xy")
        return ids_df.select(
            array_to_vector(array(x, y)).alias("features"),
            (x * y > 0).cast("int").alias("label"),
        )

    network = DenseNetwork(
        hiddenUnits=[32, 8],
        dropout=[0.1, 0.0],
        stepSize=0.01,
        maxIter=6,
        batchSize=32,
        seed=1,
    )
    predictions_df = network.fit(create_xor_df(0)).transform(create_xor_df(10_000))
    is_correct = (vector_to_array("probability")[1] > 0.5) == (col("label") == 1)
    assert predictions_df.filter(is_correct).count() > 0.95 * 4_000


def test_pack_unpack_round_trip():
    batch = pa.record_batch(
        {"inputs": [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]], "label": [0.0, 1, 0]}
    )
    actual = dense_layers.unpack_blocks(dense_layers.packed([batch[:1], batch[1:]]))
    expected = [([[1, 2]], [0]), ([[3, 4], [5, 6]], [1, 0])]
    assert [
        (features.tolist(), labels.tolist()) for features, labels in actual
    ] == expected


def test_predict_proba_by_epoch_matches_per_snapshot_predictions():
    rng = np.random.default_rng(0)
    num_weights = len(dense_layers.initialize_weights(WIDTHS, seed=1))
    features = rng.normal(size=(9, WIDTHS[0]))
    snapshots = list(rng.normal(size=(3, num_weights)))
    expected = np.column_stack(
        [dense_layers.probabilities(weights, WIDTHS, features) for weights in snapshots]
    )
    assert dense_layers.predict_proba_by_epoch(
        snapshots, WIDTHS, features
    ) == pytest.approx(expected)
