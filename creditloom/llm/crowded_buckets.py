"""Exact linking of duplicate classes in oversized buckets, without a row per candidate pair.

Texts from all buckets with the same majority class are hash-partitioned into blocks. A pair of
blocks forms a tile, in which two texts are compared once regardless of how many of those buckets
they share. A tile emits only the links that merge classes, so it outputs fewer rows than texts.

Each word of the longer text that is missing from the other costs one edit. A word overlap filter
therefore prunes most pairs before alignment, with no false negatives. Texts just below the
similarity threshold still need pairwise overlap counts, which takes more tiles, not larger ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from creditloom.llm.order_minhash import OrderMinHash, labelled, is_within_edit_distance
from creditloom.llm.tasks import SLICE_BYTES
from creditloom.llm.words import offsets_from_sizes, split_words
from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.storage.scratch import materialize

# Target block size, in bytes of text or number of texts, whichever is reached first.
BLOCK_BYTES = SLICE_BYTES // 2
BLOCK_TEXTS = 512


def find_links_tiled(
    members: DataFrame,
    is_pivot: Column,
    texts: DataFrame,
    sketch: OrderMinHash,
    num_partitions: int,
) -> DataFrame:
    """Return ``(pivot_root, root)`` links connecting pivots to all similar texts in their buckets.

    Each ``members`` row has a ``bucket``, its ``majority`` class, a ``node`` and its ``root``.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, sketch)

    block_members = _assign_blocks(members.withColumn("is_pivot", is_pivot), texts)
    tiles = _assign_tiles(materialize(block_members.repartition(num_partitions)))
    return (
        lookup_join(
            tiles, texts.select("node", col("text").cast("string")), "node", how="inner"
        )
        .groupBy("majority", "low", "high")
        .applyInArrow(link_tile, "pivot_root long, root long")
    )


def _assign_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each node's ``block``, which is the same in all buckets that share a majority class."""
    block_fraction = greatest(octet_length("text") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS))
    nodes = members.select("majority", "node").distinct()
    node_fractions = lookup_join(
        nodes, texts.select("node", block_fraction.alias("share")), "node", how="inner"
    )
    block_counts = node_fractions.groupBy("majority").agg(
        ceil(F.sum("share")).alias("blocks")
    )
    block = pmod(xxhash64("majority", "node"), "blocks")
    return (
        lookup_join(members, block_counts, "majority")
        .withColumn("block", block)
        .drop("blocks")
    )


def _assign_tiles(block_members: DataFrame) -> DataFrame:
    """Return one row per node and tile (blocks ``low``, ``high``) where it may have candidates."""
    is_pivot = col("is_pivot")
    bucket_blocks = block_members.groupBy("bucket").agg(
        collect_set("block").alias("blocks"),
        collect_set(when(is_pivot, col("block"))).alias("pivot_blocks"),
    )
    candidate_blocks = when(is_pivot, col("blocks")).otherwise(col("pivot_blocks"))
    return (
        lookup_join(block_members, bucket_blocks, "bucket")
        .groupBy("majority", "node", "root", "block")
        .agg(
            collect_list("bucket").alias("buckets"),
            collect_list(when(is_pivot, col("bucket"))).alias("pivot_in"),
            array_distinct(flatten(collect_list(candidate_blocks))).alias("others"),
        )
        .withColumn("other", explode("others"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "others")
    )


def _find_tile_links(tile: pa.Table, sketch: OrderMinHash) -> pa.Table:
    """Link each pivot to similar candidates, likeliest first, skipping any already in its class."""
    words = split_words(tile["text"].combine_chunks().fill_null(""))
    sequences = np.split(words.hashes(), words.bounds[1:-1])
    lengths = words.counts()
    allowed_edits = np.array(
        [sketch.allowed_edits(length) for length in lengths.tolist()]
    )
    vocabulary, word_ids = np.unique(
        np.concatenate([*map(labelled, sequences)]), return_inverse=True
    )
    roots = tile["root"].to_numpy().copy()
    pair_mask = _candidate_pair_mask(tile)

    links = []
    for pivot in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(pair_mask[pivot] & (roots != roots[pivot]))
        if not len(candidates):
            continue
        pair_mask[candidates, pivot] = False
        is_pivot_word = np.zeros(len(vocabulary), bool)
        is_pivot_word[word_ids[words.bounds[pivot] : words.bounds[pivot + 1]]] = True
        overlap = _count_per_segment(is_pivot_word[word_ids], words.bounds)
        edit_limits = np.maximum(allowed_edits, allowed_edits[pivot])
        slack = edit_limits - (np.maximum(lengths, lengths[pivot]) - overlap)
        candidates = candidates[slack[candidates] >= 0]
        for candidate in candidates[np.argsort(-slack[candidates])]:
            roots_differ = roots[candidate] != roots[pivot]
            if roots_differ and is_within_edit_distance(
                sequences[pivot], sequences[candidate], int(edit_limits[candidate])
            ):
                links.append((roots[pivot], roots[candidate]))
                roots[roots == roots[candidate]] = roots[pivot]
    pivot_roots, matched_roots = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"pivot_root": pivot_roots, "root": matched_roots})


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if row i is a pivot in one of row j's buckets.

    Pairs within the same block are included only in that block's diagonal tile.
    """
    bucket_lists = tile["buckets"].combine_chunks()
    blocks = tile["block"].to_numpy()
    buckets = bucket_lists.flatten().to_numpy()
    offsets = offsets_from_sizes(bucket_lists.value_lengths().to_numpy())
    mask = np.zeros((len(tile), len(tile)), bool)
    for row, pivot_buckets in enumerate(tile["pivot_in"].to_pylist()):
        if pivot_buckets:
            mask[row] = _count_per_segment(np.isin(buckets, pivot_buckets), offsets) > 0
    return (
        mask
        if tile["low"][0] == tile["high"][0]
        else mask & (blocks[:, None] != blocks)
    )


def _count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true ``flags`` between each pair of consecutive ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
