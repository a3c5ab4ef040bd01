"""Exact, deterministic stratified sampling on a 0/1 label, without a full sort of either class."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when, xxhash64

CLASSES = (0, 1)

# Hashes are counted in 2**12 equal-width buckets per class, so at most 8,192 counts are collected.
_RANGE_BITS = 12

Quotas = Callable[[Mapping[int, int]], Mapping[int, int]]


def draw_per_class(
    rows: DataFrame, label: str, row_id: str, quotas: Quotas, seed: int, purpose: str
) -> Column:
    """Return a predicate that selects exactly the requested number of rows from each class.

    ``quotas`` maps class sizes to sample sizes. Each row's unique ``row_id`` is hashed, and the
    rows with the lowest hashes are selected. Samples with a different ``purpose`` or ``seed`` are
    independent, and the result does not depend on row order or partitioning.

    A histogram of the hashes locates the bucket containing each class's threshold. Only that
    bucket is sorted; the predicate compares against the threshold and needs no shuffle.
    """
    row_hash = xxhash64(lit(purpose), lit(seed), row_id)
    hashed_df = rows.select(
        col(label).alias("label"),
        col(row_id).alias("row_id"),
        row_hash.alias("number"),
        shiftright(row_hash, 64 - _RANGE_BITS).alias("range"),
    )
    is_sampled = lit(False)
    for threshold in _compute_sampling_thresholds(hashed_df, quotas).collect():
        wins_tiebreak = (row_hash == threshold.number) & (
            col(row_id) <= threshold.row_id
        )
        is_sampled |= (col(label) == threshold.label) & (
            (row_hash < threshold.number) | wins_tiebreak
        )
    return is_sampled


def _compute_sampling_thresholds(hashed_df: DataFrame, quotas: Quotas) -> DataFrame:
    """Return the sampled row with the highest hash for each class with a non-empty sample."""
    counts_df = (
        hashed_df.filter(col("label").isin(*CLASSES)).groupBy("label", "range").count()
    )
    histogram = sorted(counts_df.collect())
    class_sizes = dict.fromkeys(CLASSES, 0)
    for label, _, count in histogram:
        class_sizes[label] += count

    remaining_quota = dict(quotas(class_sizes))
    threshold_rank = lit(None).cast("long")
    for label, bucket, count in histogram:
        if 0 < remaining_quota[label] <= count:
            in_bucket = (col("label") == label) & (col("range") == bucket)
            threshold_rank = when(in_bucket, remaining_quota[label]).otherwise(
                threshold_rank
            )
        remaining_quota[label] -= count

    bucket_window = Window.partitionBy("label", "range").orderBy("number", "row_id")
    return (
        hashed_df.filter(threshold_rank.isNotNull())
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place") == threshold_rank)
    )
