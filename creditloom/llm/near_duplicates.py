"""Near-duplicate detection: Order MinHash finds candidate pairs and banded alignment verifies them.

Two texts are linked if their word-level edit similarity is at least 0.8, and a class is a connected
component of those links. Every link is verified. Conversely, a similar pair that also shares 0.8 of
its five-word shingles ends up in one class whenever it shares a bucket, regardless of bucket size.

Buckets are never capped, and large ones are never collected in one task or expanded into all pairs:

1. Exact duplicates are first collapsed into one node.
2. Each bucket member is aligned with the bucket's first member. This resolves a group of near
   duplicates in linear time, since a bucket whose members are all in one class needs no more work.
3. Unrelated texts that share a passage cause bucket skew. Shingle counts are used to prune those
   that overlap too little with all other classes combined.
4. The rest are compared exhaustively, but only across classes, which are merged after each pass.
   Only small buckets are expanded into pairs. Larger ones are compared in blocks within tasks.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from creditloom.llm.bloom import BlockedBloomFilter
from creditloom.llm.components import connected_components
from creditloom.llm.crowded_buckets import find_links_tiled
from creditloom.llm.order_minhash import OrderMinHash
from creditloom.llm.shared_kmers import find_overlapping_classes
from creditloom.llm.tasks import byte_lengths, map_text_slices, release_buffers, spans
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.storage.scratch import materialize, materialize_with_cleanup

DEFAULT_SKETCH = OrderMinHash()

# Approximate number of pivots per bucket in the first exhaustive pass, and the factor by which
# that number grows in each later pass.
PIVOT_GROWTH = 32

# Buckets up to this size are expanded into one row per candidate pair.
MAX_SMALL_BUCKET_SIZE = 32

# Node id tables are read many times and are usually small. Write one file per this many rows of
# their maximum possible size, rather than one file per shuffle partition.
_ROWS_PER_FILE = 250_000


def find_near_duplicate_classes(
    docs: DataFrame, sketch: OrderMinHash = DEFAULT_SKETCH
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its class) and ``class_size``.

    ``class_size`` counts rows. Texts with no words, including nulls, form one class. A text shorter
    than a shingle matches only the same words. Classes depend only on the text, so a repeated row
    is an exact duplicate, and ``class_id`` is null only if no row in the class has an id.
    """
    doc_digests = docs.select("doc_id", _text_digest().alias("digest"))
    return lookup_join(
        doc_digests, _find_non_singleton_classes(docs, sketch), "digest"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash = DEFAULT_SKETCH
) -> DataFrame:
    """Keep exactly one row per class: the one with the smallest ``doc_id``, nulls last.

    A Bloom filter lets documents in singleton classes bypass the shuffle.
    """
    classes = _find_non_singleton_classes(docs, sketch)
    bloom = BlockedBloomFilter.of(classes, col("digest"))
    min_id_row = min_by(struct("*"), struct(isnull("doc_id"), "doc_id"))
    deduplicated = (
        bloom.possible_hits(docs, _text_digest())
        .groupBy(_text_digest().alias("digest"))
        .agg(min_id_row.alias("row"))
        .join(classes.filter("NOT is_root"), "digest", "anti")
    )
    return bloom.certain_misses(docs, _text_digest()).union(
        deduplicated.select("row.*")
    )


def _text_digest() -> Column:
    """Return a 128-bit digest of the ``text`` column."""
    text = coalesce(col("text").cast("string"), lit(""))
    return struct(*alias_columns(high=xxhash64(text), low=xxhash64(lit(1), text)))


def _find_non_singleton_classes(docs: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``is_root`` for classes of 2+ rows."""

    def build_classes() -> DataFrame:
        nodes = materialize(_build_nodes(docs, sketch))
        node_count = nodes.count()
        node_roots = lookup_join(
            nodes.drop("buckets"), _find_roots(docs, nodes, node_count, sketch), "node"
        )
        node_roots = node_roots.withColumn("root", coalesce("root", "node"))
        class_stats = node_roots.groupBy("root").agg(
            *alias_columns(class_id=F.min("first_id"), class_size=F.sum("copies"))
        )
        duplicates = lookup_join(
            node_roots, class_stats.filter(col("class_size") > 1), "root", how="inner"
        )
        is_root = col("node") == col("root")
        duplicates = duplicates.select(
            "digest", "class_id", "class_size", is_root.alias("is_root")
        )
        return duplicates.repartition(_target_file_count(node_count))

    return materialize_with_cleanup(docs.sparkSession, build_classes)


def _build_nodes(docs: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Build one node per distinct text, with its buckets. Node ids increase with ``first_id``."""
    buckets = map_text_slices(sketch.buckets, "array<long>", "text")
    return (
        docs.select("doc_id", *alias_columns(digest=_text_digest(), buckets=buckets))
        .groupBy("digest")
        .agg(
            *alias_columns(
                first_id=F.min("doc_id"), copies=count("*"), buckets=first("buckets")
            )
        )
        .orderBy(asc_nulls_last("first_id"), "digest")
        .withColumn("node", monotonically_increasing_id())
    )


def _target_file_count(row_count: int) -> int:
    return max(1, math.ceil(row_count / _ROWS_PER_FILE))


def _find_roots(
    docs: DataFrame, nodes: DataFrame, node_count: int, sketch: OrderMinHash
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is not the first in its class."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_pivots = members.groupBy("bucket").agg(
        *alias_columns(pivot=F.min("node"), size=count("*"))
    )
    bucket_pivots = bucket_pivots.filter(col("size") > 1).drop("size")
    members = lookup_join(members, bucket_pivots, "bucket", how="inner")
    members = materialize(
        members.repartition(_target_file_count(node_count * sketch.functions))
    )
    num_files = _target_file_count(members.count())
    candidates = nodes.join(members.select("node").distinct(), "node", "semi")
    texts = _fetch_node_texts(candidates.repartition(num_files), docs)
    roots = connected_components(
        _aligned(members, texts, sketch).repartition(num_files)
    )

    pending = _find_unresolved_members(
        _with_roots(members.select("bucket", "node"), roots, "node"), num_files
    )
    if not pending.isEmpty():
        pending = _find_unresolved_members(
            _filter_by_kmer_overlap(pending, texts, sketch, num_files), num_files
        )
    target_pivots = PIVOT_GROWTH
    while not pending.isEmpty():
        is_sampled = pmod(xxhash64("node"), "outsiders") < target_pivots
        is_pivot = (col("root") != col("majority")) & is_sampled
        links = _find_class_links(pending, is_pivot, texts, sketch, num_files)
        merges = connected_components(links.repartition(num_files))
        roots = materialize(union_by_name([_with_roots(roots, merges, "root"), merges]))
        remaining = pending.filter(~is_pivot & (col("outsiders") > target_pivots))
        pending = _find_unresolved_members(
            _with_roots(remaining, merges, "root"), num_files
        )
        target_pivots *= PIVOT_GROWTH
    return roots


def _fetch_node_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` for ``wanted`` nodes. A Bloom filter limits the shuffle."""
    wanted = materialize(wanted.select("node", "digest"))
    bloom = BlockedBloomFilter.of(wanted, col("digest"))
    candidates = bloom.possible_hits(
        docs.select("text", _text_digest().alias("digest")), col("digest")
    )
    return materialize(
        candidates.dropDuplicates(["digest"]).join(wanted, "digest").drop("digest")
    )


def _aligned(pairs: DataFrame, texts: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return distinct ``pairs`` with similar ``pivot`` and ``node`` texts, dropping ``bucket``."""

    @arrow_udf("boolean")
    def are_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            for span in spans(byte_lengths(left) + byte_lengths(right)):
                yield sketch.are_similar(
                    left[span].fill_null(""), right[span].fill_null("")
                )
        release_buffers()

    pairs = pairs.filter(col("pivot") != col("node")).drop("bucket").distinct()
    pivot_texts = texts.withColumnsRenamed({"node": "pivot", "text": "pivot_text"})
    text_pairs = lookup_join(
        lookup_join(pairs, pivot_texts, "pivot", how="inner"),
        texts,
        "node",
        how="inner",
    )
    return text_pairs.filter(are_similar("pivot_text", "text")).select(*pairs.columns)


def _with_roots(rows: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Set ``root`` to the root of the node in ``node_col``."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("found"))
    joined = lookup_join(rows, root_lookup, node_col)
    return joined.withColumn("root", coalesce("found", node_col)).drop("found")


def _find_unresolved_members(members: DataFrame, num_files: int) -> DataFrame:
    """Return the members of buckets that span multiple classes, with per-bucket statistics.

    ``majority`` is the largest class. ``size`` counts all members, ``outsiders`` those not in it.
    """
    members = members.select("bucket", "node", "root")
    counts_by_bucket = members.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = counts_by_bucket.agg(
        F.max(struct("count", "root"))["root"].alias("majority"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.sum("count").alias("size"),
    )
    unresolved = lookup_join(
        members, bucket_stats.filter("outsiders > 0"), "bucket", how="inner"
    )
    return materialize(unresolved.repartition(num_files))


def _filter_by_kmer_overlap(
    pending: DataFrame, texts: DataFrame, sketch: OrderMinHash, num_files: int
) -> DataFrame:
    """Keep members of classes that share enough k-mers with other classes for a text to match."""
    class_texts = texts.join(
        pending.groupBy("node").agg(F.min("root").alias("root")), "node"
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    overlapping = materialize(
        find_overlapping_classes(class_texts, text_bytes, sketch).repartition(num_files)
    )
    return lookup_join(pending, overlapping, "root", how="semi")


def _find_class_links(
    pending: DataFrame,
    is_pivot: Column,
    texts: DataFrame,
    sketch: OrderMinHash,
    num_files: int,
) -> DataFrame:
    """Return root pairs that connect each pivot to all similar members of its bucket."""
    is_small = col("size") <= MAX_SMALL_BUCKET_SIZE
    links = _find_links_pairwise(pending.filter(is_small), is_pivot, texts, sketch)
    large_buckets = pending.filter(~is_small)
    if large_buckets.isEmpty():
        return links
    return union_by_name(
        [links, find_links_tiled(large_buckets, is_pivot, texts, sketch, num_files)]
    )


def _find_links_pairwise(
    pending: DataFrame, is_pivot: Column, texts: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Return root pairs where a pivot is similar to a member of its bucket in another class."""
    node, root = col("node"), col("root")
    pivots = pending.filter(is_pivot).select(
        "bucket", *alias_columns(pivot=node, pivot_root=root)
    )
    pairs = pending.join(pivots, "bucket").filter(root != col("pivot_root"))
    unique_pairs = pairs.filter(~is_pivot | (col("pivot") < node))
    links = _aligned(
        unique_pairs.select("pivot", "node", "pivot_root", "root"), texts, sketch
    )
    return links.select("pivot_root", "root")
