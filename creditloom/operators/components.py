"""Strongly connected components of a directed graph, using only joins and aggregations.

Label propagation finds each vertex's minimum rank among its ancestors and among its descendants.
If the two are equal, the vertex is on a cycle through the vertex with that rank (the pivot), which
identifies its component. An edge whose endpoints have different minimum ranks is not on any cycle
and is dropped. This repeats on the remaining edges until none are left.

Ranks are hashes, so their order is independent of the graph's topology. Combined with the pointer
jumping in :func:`_propagate_min_ranks`, this makes the number of iterations roughly logarithmic
in the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.storage.scratch import IterationState, materialize


def strongly_connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the vertices in components of size two or more, given bigint ``src`` and ``dst``.

    Returns ``vertex``, ``component`` (its smallest vertex) and ``size``. Duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    distinct_edges_df = materialize(
        edges_df.filter(col("src") != col("dst")).select("src", "dst").distinct()
    )
    # xxhash64 is a bijection on 64-bit integers, so a rank uniquely identifies its vertex.
    remaining_df = distinct_edges_df.select(
        *alias_columns(src=xxhash64("src"), dst=xxhash64("dst"))
    )
    resolved_dfs = [
        remaining_df.select(*alias_columns(rank=col("src"), pivot=col("dst"))).limit(0)
    ]
    iteration_state = IterationState()
    while True:
        remaining_df = iteration_state.advance(_trim_dangling_edges(remaining_df))
        if remaining_df.isEmpty():
            break
        min_ranks_df = _propagate_min_ranks(remaining_df)
        is_resolved = col("upstream") == col("downstream")
        resolved_dfs.append(
            min_ranks_df.filter(is_resolved).select(
                "rank", col("upstream").alias("pivot")
            )
        )
        remaining_df = _filter_edges_with_matching_ranks(
            remaining_df, min_ranks_df.filter(~is_resolved)
        )

    vertices_df = distinct_edges_df.select(col("src").alias("vertex")).distinct()
    assigned_df = vertices_df.withColumn("rank", xxhash64("vertex")).join(
        union_by_name(resolved_dfs), "rank"
    )
    assigned_df = materialize(assigned_df.select("vertex", "pivot"))
    components_df = assigned_df.groupBy("pivot").agg(
        *alias_columns(component=F.min("vertex"), size=count("*"))
    )
    return lookup_join(
        assigned_df, components_df.filter(col("size") > 1), "pivot", how="inner"
    ).drop("pivot")


def _trim_dangling_edges(edges_df: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose destination has no outgoing edge."""
    has_incoming_df = edges_df.select(col("dst").alias("src")).distinct()
    has_outgoing_df = edges_df.select(col("src").alias("dst")).distinct()
    return lookup_join(
        lookup_join(edges_df, has_incoming_df, "src", how="semi"),
        has_outgoing_df,
        "dst",
        how="semi",
    )


def _propagate_min_ranks(edges_df: DataFrame) -> DataFrame:
    """Return the minimum rank ``upstream`` and ``downstream`` of each ``rank``, including itself.

    Both directions are propagated in one DataFrame. In each iteration a vertex receives messages
    from its neighbours and through two shortcut pointers. The first points to the vertex with the
    lowest rank seen so far, which stops helping once that is a hub outside its component. The
    second, ``skip``, ignores ranks: it starts at the lowest-degree neighbour to avoid hubs, and
    doubles its distance in every iteration (pointer jumping).
    """
    src, dst, rank, min_rank = (col(name) for name in ("src", "dst", "rank", "lowest"))
    bidirectional_df = edges_df.select(
        inline(
            array(
                struct(*alias_columns(forward=lit(True), sender=src, rank=dst)),
                struct(*alias_columns(forward=lit(False), sender=dst, rank=src)),
            )
        )
    )
    sender, skip = col("sender"), col("skip")
    degrees_df = bidirectional_df.groupBy("forward", "sender").agg(
        count("*").alias("audience")
    )
    senders_df = degrees_df.select("forward", sender.alias("rank"))
    min_degree_sender = F.min(when(sender.isNotNull(), struct("audience", "sender")))[
        "sender"
    ]
    iteration_state = IterationState()
    state_df = iteration_state.advance(
        union_by_name(
            [lookup_join(bidirectional_df, degrees_df, "forward", "sender"), senders_df]
        )
        .groupBy("forward", "rank")
        .agg(*alias_columns(lowest=F.min(least(sender, rank)), skip=min_degree_sender))
    )
    has_changed = True
    while has_changed:
        min_rank_edges_df = state_df.filter(min_rank != rank).select(
            "forward", min_rank.alias("sender"), "rank"
        )
        skip_edges_df = state_df.select(
            "forward", "rank", *alias_columns(sender=skip, skips=lit(True))
        )
        messages_df = state_df.select("forward", rank.alias("sender"), "lowest", "skip")
        received_df = lookup_join(
            union_by_name([bidirectional_df, min_rank_edges_df, skip_edges_df]),
            messages_df,
            "forward",
            "sender",
            how="inner",
        )
        next_skip = F.min(when(col("skips"), skip))
        state_df = iteration_state.advance(
            union_by_name([received_df, state_df.withColumn("previous", min_rank)])
            .groupBy("forward", "rank")
            .agg(
                *alias_columns(
                    lowest=F.min(min_rank), previous=F.min("previous"), skip=next_skip
                )
            )
        )
        has_changed = not state_df.filter(min_rank < col("previous")).isEmpty()
    return state_df.groupBy("rank").agg(
        *alias_columns(
            upstream=F.min(when(col("forward"), min_rank)),
            downstream=F.min(when(~col("forward"), min_rank)),
        )
    )


def _filter_edges_with_matching_ranks(
    edges_df: DataFrame, min_ranks_df: DataFrame
) -> DataFrame:
    """Keep edges whose endpoints are both in ``min_ranks_df`` and match in both directions."""
    with_src_ranks_df = lookup_join(
        edges_df, min_ranks_df.withColumnRenamed("rank", "src"), "src", how="inner"
    )
    dst_ranks_df = min_ranks_df.withColumnRenamed("rank", "dst")
    matched_df = lookup_join(
        with_src_ranks_df, dst_ranks_df, "dst", "upstream", "downstream", how="semi"
    )
    return matched_df.select("src", "dst")
