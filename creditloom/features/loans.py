"""Features derived from loan terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from creditloom.functions.amounts import money_ratio, or_zero, safe_divide
from creditloom.operators.frames import alias_columns


def select_disbursed_loans(loans: DataFrame, *columns: str) -> DataFrame:
    """Select ``loan_id``, ``disbursed_at`` and ``columns`` from disbursed loans."""
    disbursed_loans = loans.filter(col("disbursed_at").isNotNull())
    return disbursed_loans.select("loan_id", "disbursed_at", *columns)


def loan_size_features() -> dict[str, Column]:
    """Return expressions relating the loan amount to product limit, interest rate and collateral."""
    amount = col("sanctioned_amount")
    return {
        "loan_to_max_ratio": money_ratio("sanctioned_amount", "max_loan_amount"),
        "sanctioned_vs_max_diff": bround(col("max_loan_amount") - amount, 2),
        "interest_burden": bround(col("roi_tier_1_rate") * amount, 2),
        "collateral_coverage_ratio": or_zero(
            money_ratio("collateral_value", "sanctioned_amount")
        ),
    }


def count_by_collateral_bucket(loans: DataFrame) -> DataFrame:
    """Count loans with collateral coverage above, equal to and below 1, as one row per bucket."""
    coverage = col("collateral_coverage_ratio")
    buckets = {
        "above_1": coverage > 1,
        "equal_1": coverage == 1,
        "below_1": coverage < 1,
    }
    bucket_structs = [
        struct(
            *alias_columns(
                bucket=lit(bucket),
                row_count=count_if(condition),
                share_pct=safe_divide(100 * count_if(condition), count("*")),
            )
        )
        for bucket, condition in buckets.items()
    ]
    return (
        loans.withColumns(loan_size_features())
        .agg(array(*bucket_structs).alias("lines"))
        .select(inline("lines"))
    )
