"""Reproducible samples and splits of labelled rows, with exact per-class counts."""

from collections.abc import Mapping
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from creditloom.functions.amounts import flag
from creditloom.functions.instants import timestamp_literal
from creditloom.operators.sampling import draw_per_class
from creditloom.settings import SEED

HOLDOUT_FRACTION = Fraction(1, 5)


def holdout_condition(
    labelled: DataFrame,
    purpose: str,
    share: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return a predicate that selects ``share`` of each class, rounded to the nearest row."""

    def get_sample_sizes(class_counts: Mapping[int, int]) -> dict[int, int]:
        return {label: round(count * share) for label, count in class_counts.items()}

    return draw_per_class(
        labelled, "fpd", "installment_id", get_sample_sizes, seed, purpose
    )


def with_fold(
    labelled: DataFrame, share: Fraction = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``fold``: 'test' for ``share`` of each class and 'train' for the rest."""
    is_test = holdout_condition(labelled, "test", share, seed)
    return labelled.withColumn("fold", when(is_test, "test").otherwise("train"))


def with_fold_by_date(labelled: DataFrame, test_from: datetime) -> DataFrame:
    """Add ``fold``: 'test' for loans disbursed at or after ``test_from`` and 'train' otherwise.

    Earlier loans are dropped if their ``fpd_deadline`` had not passed by the cutoff, since their
    labels were not yet known.
    """
    cutoff = timestamp_literal(test_from)
    is_test = col("disbursed_at") >= cutoff
    is_label_known = col("fpd_deadline") < cutoff
    split_df = labelled.withColumn("fold", when(is_test, "test").otherwise("train"))
    return split_df.filter(is_test | is_label_known)


def stratified_limit_condition(
    labelled: DataFrame, max_rows: int, seed: int = SEED
) -> Column:
    """Return a predicate for a stratified sample of ``max_rows`` rows, or all rows if fewer."""

    def get_sample_sizes(class_counts: Mapping[int, int]) -> Mapping[int, int]:
        if sum(class_counts.values()) <= max_rows:
            return class_counts
        num_positives = round(
            Fraction(class_counts[1] * max_rows, sum(class_counts.values()))
        )
        return {0: max_rows - num_positives, 1: num_positives}

    return draw_per_class(
        labelled, "fpd", "installment_id", get_sample_sizes, seed, "fit"
    )


def stratified_fold_index(
    labelled: DataFrame, num_folds: int, seed: int = SEED
) -> Column:
    """Return each row's zero-based fold index, splitting both classes as evenly as possible."""

    def get_cumulative_sizes(k: int, class_counts: Mapping[int, int]) -> dict[int, int]:
        return {label: count * k // num_folds for label, count in class_counts.items()}

    sample = partial(
        draw_per_class, labelled, "fpd", "installment_id", seed=seed, purpose="parts"
    )
    return sum(
        flag(~sample(partial(get_cumulative_sizes, k))) for k in range(1, num_folds)
    )


def filter_fold(df: DataFrame, fold: str) -> DataFrame:
    """Return the rows in the given fold, 'train' or 'test'."""
    return df.filter(col("fold") == fold)


def with_balanced_sample(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``sampled``: true for the minority class and an equal-sized sample of the majority."""

    def get_sample_sizes(class_counts: Mapping[int, int]) -> dict[int, int]:
        return dict.fromkeys(class_counts, min(class_counts.values()))

    is_sampled = draw_per_class(
        labelled, "fpd", "installment_id", get_sample_sizes, seed, "balance"
    )
    return labelled.withColumn("sampled", is_sampled)
