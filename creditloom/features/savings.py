"""Member savings features: amounts, regularity, recency and penalties."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    nullif,
    when,
)

from creditloom.functions.amounts import (
    Amounts,
    to_cents,
    flag,
    from_cents,
    money_ratio,
    sum_money,
    clip_at_zero,
    or_zero,
    safe_divide,
)
from creditloom.functions.instants import (
    day_interval,
    elapsed_days,
    elapsed_months,
    timestamp_literal,
    month_start,
)
from creditloom.functions.month_sets import (
    month_bitmask,
    month_number,
    month_word_index,
)
from creditloom.operators.frames import alias_columns
from creditloom.operators.measures import (
    Measure,
    Measures,
    merge_exprs,
    aggregate_exprs,
    max_measure,
    count_measure,
    total,
)

# Trailing window lengths, in days.
AVERAGE_DEPOSIT_DAYS = 180
DEPOSIT_TREND_DAYS = 90
RECENT_PENALTY_DAYS = 90

# A HyperLogLog sketch with 2**14 registers gives distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def summarise_accounts(accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each member's account count, total balance and savings tenure.

    Tenure is the number of 30-day periods since the first account was opened.
    """
    return (
        accounts.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            *alias_columns(
                savings_account_count=count("*"),
                savings_balance=sum_money(col("balance")),
                savings_tenure_months=elapsed_months(
                    F.min("opening_date"), timestamp_literal(as_of)
                ),
            )
        )
    )


def loan_coverage_features() -> dict[str, Column]:
    """Return the savings-to-loan ratio, using the balance from :func:`summarise_accounts`."""
    return {
        "savings_to_loan_ratio": money_ratio("savings_balance", "sanctioned_amount")
    }


def limit_utilisation_features() -> dict[str, Column]:
    """Return features comparing the sanctioned amount with the loan limit.

    The limit is the savings balance times the product's multiplier, capped at the product maximum.
    """
    amount = col("sanctioned_amount")
    savings_based_limit = col("thrift_eligibility_multiplier") * clip_at_zero(
        or_zero("savings_balance")
    )
    limit = least("max_loan_amount", savings_based_limit)
    return {
        "loan_limit": limit,
        "loan_limit_utilization_pct": safe_divide(100 * amount, limit),
        "over_limit": flag(amount > limit),
    }


def penalties(penalty_records: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the penalty count and recent-penalty flag for each member with a penalty."""
    is_recent = col("cycle_month") >= timestamp_literal(as_of) - day_interval(
        RECENT_PENALTY_DAYS
    )
    return (
        penalty_records.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            *alias_columns(
                penalty_count=count("*"), recent_penalty_flag=F.max(flag(is_recent))
            )
        )
    )


def owners(accounts: DataFrame) -> DataFrame:
    """Return the account-to-member mapping, excluding accounts with no member."""
    return accounts.select("savings_account_id", "member_id").filter(
        col("member_id").isNotNull()
    )


def is_deposit() -> Column:
    """Check whether a transaction is a deposit. Reversals (negative credits) are excluded."""
    return col("sav_cr") > 0


def prepare_transactions(transactions: DataFrame) -> DataFrame:
    """Add the amounts in cents and the month bitmap columns required by the measures below."""
    month = col("month")
    return transactions.withColumn("month", month_number(col("fin_st_dt"))).withColumns(
        {
            "cents_in": to_cents(col("sav_cr")),
            "cents_out": to_cents(col("sav_dr")),
            "word": month_word_index(month),
            "month_bit": month_bitmask(month),
        }
    )


def turnover_measures() -> dict[str, Measure]:
    """Return measures for total credits and debits in cents, and the latest transaction date."""
    return {
        "cents_in": total(col("cents_in")),
        "cents_out": total(col("cents_out")),
        "last_savings_txn_date": max_measure(col("fin_st_dt")),
    }


def credit_measures(prefix: str, condition: Column) -> dict[str, Measure]:
    """Return ``<prefix>_cents`` and ``<prefix>_count`` for the credits matching ``condition``."""
    credit = when(condition, col("cents_in"))
    return {
        f"{prefix}_cents": total(credit),
        f"{prefix}_count": count_measure(credit.isNotNull()),
    }


def month_bitmap_measure(condition: Column) -> Measure:
    """Return a bitmap measure of months with a transaction matching ``condition``, per ``word``."""
    return Measure(when(condition, col("month_bit")), bit_or)


def aggregate_by_account_and_word(
    transactions: DataFrame, accounts: DataFrame, measures: Measures
) -> DataFrame:
    """Pre-aggregate ``measures`` by account and month bitmap ``word``, and add ``member_id``.

    Accounts with no member are dropped. Aggregating before the join means that even a heavily
    skewed account shuffles only a row or two per task.
    """
    return (
        prepare_transactions(transactions)
        .groupBy("savings_account_id", "word")
        .agg(*alias_columns(**aggregate_exprs(measures)))
        .join(owners(accounts), "savings_account_id")
    )


def compute_transaction_features(
    transactions: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute cash flow, regularity and trend for each member with transactions, in one scan.

    Spark prunes any columns the caller does not use. Despite its name,
    ``avg_monthly_deposit`` is a mean per transaction.
    """
    as_of_ts = timestamp_literal(as_of)
    posted_at = col("fin_st_dt")
    is_recent = posted_at >= as_of_ts - day_interval(DEPOSIT_TREND_DAYS)
    transaction_measures = {
        **turnover_measures(),
        **credit_measures(
            "trailing", posted_at >= as_of_ts - day_interval(AVERAGE_DEPOSIT_DAYS)
        ),
        **credit_measures("recent", is_deposit() & is_recent),
        **credit_measures("older", is_deposit() & ~is_recent),
    }
    bitmap_measures = {
        "active_months": month_bitmap_measure(lit(True)),
        "deposit_consistency_months": month_bitmap_measure(is_deposit()),
    }
    month_counts = {name: or_zero(F.sum(bit_count(name))) for name in bitmap_measures}
    totals = (
        aggregate_by_account_and_word(
            transactions, accounts, transaction_measures | bitmap_measures
        )
        .groupBy("member_id", "word")
        .agg(*alias_columns(**merge_exprs(transaction_measures | bitmap_measures)))
        .groupBy("member_id")
        .agg(*alias_columns(**merge_exprs(transaction_measures), **month_counts))
    )
    recent, older, trailing = (
        Amounts(col(f"{prefix}_cents"), col(f"{prefix}_count"))
        for prefix in ("recent", "older", "trailing")
    )
    return totals.select(
        "member_id",
        *bitmap_measures,
        "last_savings_txn_date",
        *alias_columns(
            days_since_last_savings_txn=elapsed_days(
                col("last_savings_txn_date"), as_of_ts
            ),
            total_deposits=from_cents(or_zero("cents_in")),
            total_withdrawals=from_cents(or_zero("cents_out")),
            deposit_to_withdrawal_ratio=safe_divide(
                or_zero("cents_in"), "cents_out", 4
            ),
            avg_monthly_deposit=trailing.mean(),
            avg_recent_deposit=recent.mean(),
            avg_older_deposit=older.mean(),
            deposit_growth_trend=recent.mean_above(older),
        ),
    )


def per_member(
    transactions: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the savings features of each member with an account.

    Joins :func:`summarise_accounts` with :func:`compute_transaction_features` and adds the number
    of inactive months.
    """
    inactive_months = col("savings_tenure_months") - nullif(
        col("active_months"), lit(0)
    )
    return (
        summarise_accounts(accounts, as_of)
        .join(
            compute_transaction_features(transactions, accounts, as_of),
            "member_id",
            "left",
        )
        .withColumn("inactive_savings_months", clip_at_zero(inactive_months))
    )


def count_monthly_depositors(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the deposit count and approximate distinct depositor count for each month."""
    account_month_counts = (
        transactions.filter(is_deposit() & col("fin_st_dt").isNotNull())
        .groupBy(
            "savings_account_id", month_start(col("fin_st_dt")).alias("month_start")
        )
        .count()
    )
    approx_depositors = hll_sketch_estimate(hll_sketch_agg("member_id", _SKETCH_BITS))
    return (
        account_month_counts.join(owners(accounts), "savings_account_id")
        .groupBy("month_start")
        .agg(*alias_columns(deposits=F.sum("count"), depositors=approx_depositors))
    )
