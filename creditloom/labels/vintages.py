"""Vintage curves: monthly performance of loans with and without a first-payment default."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from creditloom.functions.amounts import or_zero, safe_divide
from creditloom.functions.codes import is_non_performing
from creditloom.functions.instants import timestamp_literal, quarter_start
from creditloom.functions.month_sets import month_number
from creditloom.operators.frames import alias_columns


def compute_vintage_curves(
    labels: DataFrame, loans: DataFrame, ageing: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute cumulative non-performing rates by disbursal quarter, ``fpd`` and months on book.

    Loans are observed through the last calendar month that began before ``as_of``, and still count
    as non-performing after they recover. They are pre-aggregated by disbursal month and first
    non-performing month, so the explode multiplies cohort rows rather than individual loans.
    """
    loan_labels = labels.groupBy("loan_id").agg(F.max("fpd").alias("fpd"))
    first_npa_month = F.min(month_number(col("snapshot_date"))).alias("npa_month")
    npa_loans = (
        ageing.filter(is_non_performing()).groupBy("loan_id").agg(first_npa_month)
    )
    disbursed_at = col("disbursed_at")
    payout_month = col("payout_month")
    months_observed = (
        month_number(timestamp_literal(as_of - timedelta.resolution)) - payout_month
    )
    cohorts = (
        loans.select(
            "loan_id",
            *alias_columns(
                vintage_start=quarter_start(disbursed_at),
                payout_month=month_number(disbursed_at),
            ),
        )
        .filter(months_observed >= 0)
        .join(loan_labels, "loan_id")
        .join(npa_loans, "loan_id", "left")
        .groupBy("vintage_start", "fpd", "payout_month", "npa_month")
        .count()
    )
    npa_count = when(
        col("npa_month") <= payout_month + col("months_on_book"), col("count")
    )
    return (
        cohorts.withColumn("months_on_book", explode(sequence(lit(0), months_observed)))
        .groupBy("vintage_start", "fpd", "months_on_book")
        .agg(*alias_columns(loans=F.sum("count"), npa_loans=or_zero(F.sum(npa_count))))
        .withColumn("npa_rate", safe_divide("npa_loans", "loans"))
    )
