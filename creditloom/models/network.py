"""A dense neural network with ReLU activations and dropout, trained data-parallel on Spark.

Spark's multilayer perceptron supports neither and uses full-batch updates. Here each epoch is one
job: every partition runs mini-batch Adam on its own rows, starting from the shared weights, and
Spark averages the results weighted by partition size (local SGD). Only weights leave the
executors, and a failed task is simply retried.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasProbabilityCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, octet_length

from creditloom.models import dense_layers

# Pickle dense_layers by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(dense_layers)

# Average the state in this many chunks so that no single task receives every partition's full copy.
_STATE_CHUNKS = 32


class DenseNetworkModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A fitted network that adds a vector column with the probabilities of both classes."""

    widths = Param(
        Params._dummy(), "widths", "the number of units in each layer, input first"
    )
    weights = Param(Params._dummy(), "weights", "the weights and biases of all layers")

    # Weights after each training epoch. These are not saved, so a loaded model has none.
    snapshots: Sequence[np.ndarray] = ()

    def probability_by_pass(self) -> Column:
        """Return an array of each row's positive-class probability after each epoch."""
        widths = self.getOrDefault("widths")
        snapshots = self.snapshots

        @arrow_udf("array<double>")
        def predict_by_epoch(features: pa.Array) -> pa.Array:
            matrix = dense_layers.as_matrix(features, widths[0])
            probabilities = dense_layers.predict_proba_by_epoch(
                snapshots, widths, matrix
            )
            offsets = np.arange(len(probabilities) + 1, dtype=np.int32) * len(snapshots)
            return pa.ListArray.from_arrays(offsets, probabilities.ravel())

        return predict_by_epoch(vector_to_array(self.getFeaturesCol()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        widths = self.getOrDefault("widths")
        weights = np.array(self.getOrDefault("weights"))

        @arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            matrix = dense_layers.as_matrix(features, widths[0])
            return pa.array(dense_layers.probabilities(weights, widths, matrix))

        output_col = self.getProbabilityCol()
        scored_df = dataset.withColumn(
            output_col, predict_proba(vector_to_array(self.getFeaturesCol()))
        )
        return scored_df.withColumn(
            output_col, array_to_vector(array(1 - col(output_col), output_col))
        )


class DenseNetwork(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
):
    """Fits a :class:`DenseNetworkModel` to a 0/1 label using log loss, for ``maxIter`` epochs."""

    hiddenUnits = Param(Params._dummy(), "hiddenUnits", "the size of each hidden layer")
    dropout = Param(
        Params._dummy(), "dropout", "the share of each hidden layer that is dropped"
    )
    batchSize = Param(Params._dummy(), "batchSize", "the rows in each step")

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> DenseNetworkModel:
        train_df = dataset.select(
            vector_to_array(self.getFeaturesCol()).alias("inputs"),
            col(self.getLabelCol()).cast("double").alias("label"),
        )
        # Convert the data for Python once, so each epoch only has to copy binary blocks.
        packed_df = train_df.mapInArrow(
            dense_layers.packed, "inputs binary, labels binary"
        ).persist()
        try:
            size_exprs = (F.sum(octet_length(name)) for name in packed_df.columns)
            input_bytes, label_bytes = packed_df.agg(*size_exprs).first()
            row_count = label_bytes // np.dtype(float).itemsize
            input_dim = input_bytes // label_bytes
            widths = [input_dim, *self.getOrDefault("hiddenUnits"), 1]
            rows_per_step = (
                self.getOrDefault("batchSize") * packed_df.rdd.getNumPartitions()
            )
            steps_per_epoch = math.ceil(row_count / rows_per_step)
            weights = dense_layers.initialize_weights(widths, self.getSeed())
            state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
            snapshots = []
            for epoch in range(self.getMaxIter()):
                state = self._one_pass(
                    packed_df, widths, state, epoch * steps_per_epoch
                )
                snapshots.append(state[0].copy())
        finally:
            packed_df.unpersist()
        model = self._copyValues(DenseNetworkModel())._set(
            widths=widths, weights=state[0].tolist()
        )
        model.snapshots = snapshots
        return model

    def _one_pass(
        self,
        packed_df: DataFrame,
        widths: list[int],
        global_state: np.ndarray,
        global_step: int,
    ) -> np.ndarray:
        """Train one epoch on every partition and return the averaged weights and Adam moments."""
        seed = self.getSeed()
        dropout = self.getOrDefault("dropout")
        learning_rate = self.getStepSize()
        batch_size = self.getOrDefault("batchSize")

        def train_partition(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(
                [seed, global_step, TaskContext.get().partitionId()]
            )
            state = global_state.copy()
            step = global_step
            row_count = 0
            for features, labels in dense_layers.unpack_blocks(blocks):
                dense_layers.flush_small_moments(state)
                shuffled_indices = rng.permutation(len(features))
                for start in range(0, len(features), batch_size):
                    batch = shuffled_indices[start : start + batch_size]
                    step = step + 1
                    gradient = dense_layers.compute_gradient(
                        state[0], widths, features[batch], labels[batch], dropout, rng
                    )
                    dense_layers.adam_step(state, gradient, step, learning_rate)
                row_count += len(features)
            if row_count:
                chunks = np.array_split(state.ravel(), _STATE_CHUNKS)
                yield pa.record_batch(
                    {
                        "piece": range(len(chunks)),
                        "numbers": chunks,
                        "seen": [row_count] * len(chunks),
                    }
                )

        averaged_df = (
            packed_df.mapInArrow(
                train_partition, "piece long, numbers array<double>, seen long"
            )
            .groupBy("piece")
            .agg(
                Summarizer.mean(array_to_vector("numbers"), col("seen").cast("double"))
            )
        )
        chunks = [mean.toArray() for _, mean in sorted(averaged_df.collect())]
        return np.concatenate(chunks).reshape(global_state.shape)
