"""First-payment default rates: overall, by grace period and by segment."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from creditloom.functions.amounts import safe_divide
from creditloom.labels.first_payment import (
    payment_deadline,
    get_first_installments,
    fpd_label,
)
from creditloom.operators.frames import alias_columns
from creditloom.settings import GRACE_DAYS


def compute_class_balance(
    installments: DataFrame, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return one row of first-installment counts (total, labelled, per class) and class shares."""
    fpd = fpd_label(as_of, grace_days)
    counts = get_first_installments(installments).agg(
        *alias_columns(
            first_installments=count("*"),
            labelled=count(fpd),
            defaults=count_if(fpd == 1),
            non_defaults=count_if(fpd == 0),
        )
    )
    return counts.withColumns(
        {
            "default_pct": safe_divide(100 * col("defaults"), "labelled", 2),
            "non_default_pct": safe_divide(100 * col("non_defaults"), "labelled", 2),
        }
    )


def compute_default_rates_by_grace_period(
    installments: DataFrame, as_of: datetime, grace_periods: Sequence[int]
) -> DataFrame:
    """Compute the default rate for each grace period in a single scan.

    ``cured`` counts the installments that meet the period's deadline but miss the shortest one.
    """
    missed_earliest_deadline = col("paid_at") > payment_deadline(min(grace_periods))

    def build_summary(grace_days: int) -> Column:
        fpd = fpd_label(as_of, grace_days)
        return struct(
            *alias_columns(
                grace_days=lit(grace_days),
                labelled=count(fpd),
                defaults=count_if(fpd == 1),
                default_rate=avg(fpd),
                cured=count_if((fpd == 0) & missed_earliest_deadline),
            )
        )

    summaries = array(*map(build_summary, grace_periods)).alias("lines")
    return get_first_installments(installments).agg(summaries).select(inline("lines"))


def count_defaults(labels: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ``labelled`` rows and the ``defaults`` in each group."""
    return labels.groupBy(*group_cols).agg(
        *alias_columns(labelled=count("*"), defaults=F.sum("fpd"))
    )


def with_default_rate(counts: DataFrame) -> DataFrame:
    """Add ``default_rate`` to the result of :func:`count_defaults`."""
    return counts.withColumn("default_rate", safe_divide("defaults", "labelled"))


def by_segment(labels: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the default rate per level, including null, of the string columns ``dimensions``."""
    unpivoted = labels.unpivot("fpd", list(dimensions), "dimension", "level")
    return with_default_rate(count_defaults(unpivoted, "dimension", "level"))
