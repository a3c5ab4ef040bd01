"""Connected components of an undirected graph, using skew-tolerant aggregations and joins."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.storage.scratch import IterationState

# Approximate number of edges that a task contracts at a time.
LINKS_AT_ONCE = 250_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two bigint columns. Tasks first contract bounded chunks of edges into star
    graphs, and iterative joins then merge the stars across chunks.

    Each edge points from the larger node to the smaller. In each iteration, every node is repointed
    from its minimum parent to that parent's minimum parent, and its other parents are attached to
    its minimum parent. This halves path lengths and never increases the number of edges.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    endpoint_cols = input_edges.columns
    chunk_size = LINKS_AT_ONCE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _contract_to_stars(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _contract_to_stars(pa.Table.from_batches(chunk))

    state = IterationState()
    directed_edges = input_edges.select(
        *alias_columns(node=greatest(*endpoint_cols), parent=least(*endpoint_cols))
    )
    edges = state.advance(directed_edges.filter(node != parent))
    num_chunks = max(1, math.ceil(edges.count() / chunk_size))
    stars = edges.coalesce(num_chunks).mapInArrow(
        contract_partition, "node long, parent long"
    )
    edges = state.advance(stars.withColumn("moved", lit(num_chunks > 1)))
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy(node.alias("via")).agg(
            F.min(parent).alias("lowest")
        )
        reversed_edges = edges.select(*alias_columns(node=parent, via=node))
        min_edges = min_parents.select(*alias_columns(node=col("via"), via=min_parent))
        next_edges = lookup_join(
            union_by_name([reversed_edges, min_edges]), min_parents, "via"
        ).select(
            node,
            *alias_columns(
                parent=coalesce(min_parent, "via"), moved=min_parent.isNotNull()
            ),
        )
        edges = state.advance(next_edges.filter(node != parent))
    return edges.select(node, parent.alias("root"))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each non-root node directly to the smallest node in its component."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    pairs = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})
