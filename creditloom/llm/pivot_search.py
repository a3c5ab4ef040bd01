"""Exact top-k inner product search, using a pivot table to prune candidates.

The distances from each vector to a set of pivots are computed once. By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances is a lower bound on the
distance between them. Combined with their norms, this gives an upper bound on their inner product.
Candidates are scored in descending order of that bound until it falls below the k-th best score.

Rows and queries are both partitioned into blocks of bounded size. Each query block is cogrouped
with each row block, so nothing is broadcast and a task holds only two blocks at a time. A vector is
shuffled once per block on the other side, so blocks are as large as possible while keeping all
tasks busy. The pruning rate depends on the data's intrinsic dimension; results are always exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from creditloom.llm.sampling import bounded_sample
from creditloom.llm.tasks import to_list_array
from creditloom.storage.scratch import materialize

# Distances are stored as float32, so bounds are relaxed by this fraction of the largest distance.
_ROUNDING_TOLERANCE = 1e-6

# Below this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62

# Candidates are scored in batches that start at this size and double each iteration.
_INITIAL_BATCH_SIZE = 32

# Minimum block size to aim for when adding blocks only to increase parallelism.
_MIN_ROWS_PER_TASK = 4_096


class PivotTable(NamedTuple):
    """Vectors with their squared norms (``lengths``) and ``distances`` (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> "PivotTable":
        """Build a table using the ``distances`` returned by :func:`compute_pivot_distances`."""
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        cast_vectors = vectors.astype(_choose_exact_dtype(squared_norms.max(initial=0)))
        return cls(ids, cast_vectors, squared_norms, np.ascontiguousarray(distances.T))

    def search(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, excluding ``query_id``, and the scored row count."""
        diffs = self.distances - query_distances[:, None]
        min_dist = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        min_dist = np.maximum(
            min_dist - _ROUNDING_TOLERANCE * (min_dist + query_distances.max()), 0
        )
        squared_norm_sums = self.lengths + np.square(query, dtype=float).sum()
        upper_bounds = (squared_norm_sums * (1 + _ROUNDING_TOLERANCE) - min_dist**2) / 2
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]
        query = query.astype(_choose_exact_dtype(squared_norm_sums.max(initial=0)))

        ids = scores = np.empty(0, np.int64)
        num_scored, threshold = 0, np.iinfo(np.int64).min
        while num_scored < len(order) and upper_bounds[order[num_scored]] >= threshold:
            batch = order[num_scored : 2 * num_scored + _INITIAL_BATCH_SIZE]
            num_scored += len(batch)
            candidates = self.vectors.take(batch, axis=0).astype(
                query.dtype, copy=False
            )
            batch_scores = (candidates @ query).astype(np.int64)
            (qualifying,) = (batch_scores >= threshold).nonzero()
            if len(qualifying):
                ids = np.concatenate([ids, self.ids[batch[qualifying]]])
                scores = np.concatenate([scores, batch_scores[qualifying]])
                top_k = np.lexsort([ids, -scores])[:k]
                ids, scores = ids[top_k], scores[top_k]
                threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores, num_scored


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise floor of ``embedding`` times ``scale``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda component: F.abs(component) < math.inf)
    vector = transform(components, lambda component: floor(component * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    num_pivots: int = 32,
    max_fit_rows: int = 2_048,
    rows_per_block: int = 16_384,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, a
    query with fewer than ``k`` candidates returns all of them, and rows with the query's own id are
    excluded. Rows with a null id, vector or component are dropped, duplicates are removed, and
    shorter vectors are zero-padded. The job fails if a norm is large enough to overflow a score.

    Pivots are selected from at most ``max_fit_rows`` rows, which affects only performance. A task
    holds at most roughly ``rows_per_block`` rows and ``queries_per_block`` queries.
    """
    rows = materialize(_clean_vectors(rows))
    queries = materialize(_clean_vectors(queries))
    sample = bounded_sample(rows, max_fit_rows).toArrow()["vector"].combine_chunks()
    pivots = select_pivots_farthest_first(_to_padded_matrix(sample), num_pivots)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = choose_block_count(queries.count(), queries_per_block)
    row_blocks = choose_block_count(
        rows.count(), rows_per_block, wanted=num_partitions / query_blocks
    )

    @arrow_udf("array<float>")
    def pivot_distances_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            distances = compute_pivot_distances(pivots, _to_padded_matrix(vectors))
            yield to_list_array(
                distances.ravel(), np.arange(len(vectors) + 1) * len(pivots)
            )

    def assign_blocks(
        df: DataFrame, block_col: str, blocks: int, other_col: str, other_blocks: int
    ) -> DataFrame:
        blocked_df = df.withColumns(
            {"distances": pivot_distances_udf("vector"), block_col: _block_id(blocks)}
        )
        return blocked_df.withColumn(
            other_col, explode(sequence(lit(0), lit(other_blocks - 1)))
        )

    group_keys = ["query_block", "row_block"]
    grouped_queries = assign_blocks(
        queries, "query_block", query_blocks, "row_block", row_blocks
    ).groupBy(*group_keys)
    grouped_rows = assign_blocks(
        rows, "row_block", row_blocks, "query_block", query_blocks
    ).groupBy(*group_keys)
    search = partial(_search_cell, k)
    local_top_k_df = grouped_queries.cogroup(grouped_rows).applyInArrow(
        lambda left, right: search(left, right),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = local_top_k_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def choose_block_count(size: int, per_block: int, wanted: float = 1) -> int:
    """Return the block count for ``size`` vectors, raised toward ``wanted`` if size permits."""
    return math.ceil(max(1, size / per_block, min(wanted, size / _MIN_ROWS_PER_TASK)))


def select_pivots_farthest_first(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots from ``sample`` by farthest-first traversal, starting with the origin."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_dist = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_dist = np.minimum(
            min_dist, compute_pivot_distances(pivots[-1:], sample)[:, 0]
        )
        pivots = np.vstack([pivots, sample[min_dist.argmax()]])
    return pivots


def compute_pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean distances, with one row per vector and one column per pivot."""
    if (
        np.square(vectors, dtype=float).sum(axis=1).max(initial=0)
        >= _MAX_SQUARED_LENGTH
    ):
        raise ValueError(
            "A vector is too long for its inner products to fit into 64 bits."
        )
    pivots, vectors = _pad_to_same_width(pivots, vectors)
    squared_distances = [
        np.square(vectors - pivot, dtype=float).sum(axis=1) for pivot in pivots
    ]
    return np.sqrt(np.column_stack(squared_distances)).astype(np.float32)


def _choose_exact_dtype(squared_norm: float) -> type:
    """Return the fastest dtype that keeps integer inner products exact up to ``squared_norm``.

    No partial sum of an inner product exceeds the product of the two norms.
    """
    if squared_norm < 2**24:
        return np.float32
    return np.float64 if squared_norm < 2**52 else np.int64


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.dropna().filter(forall("vector", isnotnull)).distinct()


def _block_id(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "vector"), lit(num_blocks))


def _search_cell(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(rows):
        query_vectors, row_vectors = _pad_to_same_width(
            _to_padded_matrix(queries["vector"]), _to_padded_matrix(rows["vector"])
        )
        table = PivotTable.of(
            rows["vec_id"].to_numpy(), row_vectors, _to_padded_matrix(rows["distances"])
        )
        query_ids = queries["vec_id"].to_numpy()
        distances = _to_padded_matrix(queries["distances"])
        for query_id, query, query_distances in zip(
            query_ids, query_vectors, distances, strict=True
        ):
            ids, scores, _ = table.search(query_id, query, query_distances, k)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array column to a matrix, zero-padding shorter rows."""
    lengths = np.asarray(pc.list_value_length(lists))
    values = np.asarray(pc.list_flatten(lists))
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]
