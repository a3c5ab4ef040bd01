"""Exact counts of the k-mers that each class of texts shares with any other class.

A class's shared count is its distinct k-mers minus its exclusive k-mers. Both are counts of keys
with a single owner: k-mers hashed with their class, and plain k-mers, respectively. Keys are
deduplicated map-side and shuffled as arrays, so a common passage cannot create a hot key.

Each slice of texts computes partial counts for its own classes, and the key shards emit only
cross-slice corrections. A k-mer unique to one text needs no correction, nor does a passage shared
by several classes within the slice. This avoids emitting a row per class from every shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from creditloom.llm.order_minhash import OrderMinHash
from creditloom.llm.tasks import (
    SLICE_BYTES,
    byte_lengths,
    to_list_array,
    release_buffers,
    spans,
)
from creditloom.llm.words import combine_hashes

# Sentinel owner for a key that occurs in several classes. Roots are never negative.
_MULTIPLE_OWNERS = -1

# Shard payload types: plain k-mers, k-mers hashed with their class, per-class counts of k-mers
# shared within a slice, and per-class counts of shared k-mers required.
_PLAIN, _CLASSED, _SHARED, _NEEDED = range(4)


def find_overlapping_classes(
    texts_df: DataFrame, text_bytes: int, sketch: OrderMinHash
) -> DataFrame:
    """Return each ``root`` whose class shares enough k-mers for one of its texts to have a match.

    ``texts_df`` needs ``root`` and ``text`` columns. The shard count scales with ``text_bytes``, an
    upper bound on the total text size, so shard size stays bounded as the input grows.
    """
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, math.ceil(text_bytes / SLICE_BYTES))

    def emit_shard_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in spans(byte_lengths(batch["text"])):
                kmer_lists = sketch.kmers(batch["text"][span].fill_null(""))
                roots = batch["root"][span].to_numpy()
                yield from _process_slice(
                    roots, kmer_lists, sketch.similarity, num_shards
                )
        release_buffers()

    return (
        texts_df.select("root", col("text").cast("string"))
        .repartitionByRange("root", xxhash64("text"))
        .sortWithinPartitions("root")
        .mapInArrow(
            emit_shard_records,
            "kind long, shard int, keys array<long>, holders array<long>",
        )
        .repartitionById(num_partitions, "shard")
        .groupBy("kind", "shard")
        .applyInArrow(_counted, "root long, shared long, needed long")
        .groupBy("root")
        .agg((F.sum("shared") - F.min("needed")).alias("spare"))
        .filter("spare >= 0")
        .select("root")
    )


def _process_slice(
    roots: np.ndarray, kmer_lists: pa.ListArray, similarity: float, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's sharded keys and partial counts, given each text's root and k-mers.

    Texts are sorted by root, so only the first and last class can span other slices.
    """
    sizes = kmer_lists.value_lengths().to_numpy()
    kmers = kmer_lists.flatten().to_numpy()
    holders = np.repeat(roots, sizes)
    class_keys = combine_hashes(kmers.view(np.uint64), holders.view(np.uint64)).view(
        np.int64
    )
    (kmers, kmer_owners), (class_keys, key_owners) = _deduplicate_keys(
        kmers, holders
    ), _deduplicate_keys(class_keys, holders)
    yield _partition_into_shards(_PLAIN, kmers, kmer_owners, kmers, num_shards)
    is_boundary = (key_owners == roots[0]) | (key_owners == roots[-1])
    yield _partition_into_shards(
        _CLASSED,
        class_keys[is_boundary],
        key_owners[is_boundary],
        class_keys[is_boundary],
        num_shards,
    )

    classes, starts = np.unique(roots, return_index=True)
    shared = _count_exclusive_keys(classes, key_owners) - _count_exclusive_keys(
        classes, kmer_owners
    )
    needed = np.floor(np.minimum.reduceat(sizes, starts) * similarity).astype(np.int64)
    for kind, counts in ((_SHARED, shared), (_NEEDED, needed)):
        yield _partition_into_shards(
            kind, counts, classes, np.full_like(classes, class_keys.sum()), num_shards
        )


def _count_exclusive_keys(classes: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Count the occurrences of each class in ``holders``. ``classes`` must be sorted ascending."""
    class_indices = np.searchsorted(classes, holders[holders != _MULTIPLE_OWNERS])
    return np.bincount(class_indices, minlength=len(classes))


def _deduplicate_keys(
    keys: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and each key's sole owner, or ``_MULTIPLE_OWNERS``."""
    distinct_keys, first_indices, inverse = np.unique(
        keys, return_index=True, return_inverse=True
    )
    owners = holders[first_indices]
    owners[inverse[holders != owners[inverse]]] = _MULTIPLE_OWNERS
    return distinct_keys, owners


def _partition_into_shards(
    kind: int,
    keys: np.ndarray,
    holders: np.ndarray,
    hashes: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Partition ``keys`` and ``holders`` by ``hashes``, returning one row per non-empty shard."""
    order = np.argsort(hashes % num_shards)
    shard_ids, starts = np.unique(
        (hashes[order] % num_shards).astype(np.int32), return_index=True
    )
    offsets = np.append(starts, len(keys))
    list_columns = {
        "keys": to_list_array(keys[order], offsets),
        "holders": to_list_array(holders[order], offsets),
    }
    return pa.record_batch(
        {"kind": np.full(len(shard_ids), kind), "shard": shard_ids, **list_columns}
    )


def _counted(shard: pa.Table) -> pa.Table:
    """Return one shard's contribution to ``shared`` for each ``root``, or its ``needed`` counts."""
    kind = shard["kind"][0].as_py()
    keys, holders = (
        shard[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "holders")
    )
    if kind == _NEEDED:
        return pa.table(
            {"root": holders, "shared": np.zeros_like(keys), "needed": keys}
        )
    roots, shared = holders, keys
    if kind != _SHARED:
        roots = np.unique(holders[holders != _MULTIPLE_OWNERS])
        overcount = _count_exclusive_keys(roots, holders) - _count_exclusive_keys(
            roots, _deduplicate_keys(keys, holders)[1]
        )
        shared = overcount if kind == _PLAIN else -overcount
    counts = pa.table(
        {"root": roots, "shared": shared, "needed": pa.nulls(len(roots), pa.int64())}
    )
    return counts.filter(shared != 0)
