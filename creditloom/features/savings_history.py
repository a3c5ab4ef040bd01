"""Point-in-time features of a borrower's savings behaviour as of each loan's disbursal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bitwise_not, broadcast, col, when

from creditloom.features import savings
from creditloom.features.savings import AVERAGE_DEPOSIT_DAYS, DEPOSIT_TREND_DAYS
from creditloom.features.timeline import (
    EventHistory,
    build_cutoffs,
    measure_at_lookback,
)
from creditloom.functions.amounts import Amounts, or_zero, safe_divide
from creditloom.functions.instants import elapsed_days
from creditloom.operators.concurrent import run_concurrently
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import (
    Measure,
    Measures,
    partial_result_measures,
    aggregate_exprs,
    count_measure,
    total,
)
from creditloom.operators.point_in_time import (
    build_cutoff_schedules,
    snap_to_next_cutoff,
    snap_to_next_cutoff_by_hour,
)
from creditloom.operators.skew import find_heavy_keys, isin_keys
from creditloom.storage.scratch import materialize

_ACCOUNT_KEY = "savings_account_id"

_LOOKBACK_DAYS = (DEPOSIT_TREND_DAYS, AVERAGE_DEPOSIT_DAYS)

# Running totals that get subtracted use decimals, so a large amount outside a window cannot cause
# precision loss within it. Amounts that would overflow the decimal type are summed separately.
_EXACT_CENTS = "decimal(30, 12)"
_LARGEST_EXACT = 1e18


def history(
    loans: DataFrame, transactions: DataFrame, accounts: DataFrame
) -> EventHistory:
    """Build the event history for savings regularity, recency, amount and trend features.

    A trailing window is the difference of two running totals, so each loan looks up the totals at
    three cutoffs and is never joined to its borrower's individual transactions.
    """
    transaction_measures = {
        **savings.turnover_measures(),
        **savings.credit_measures("deposit", savings.is_deposit()),
        "credit_count": count_measure(col("sav_cr").isNotNull()),
    }
    interval_totals = materialize(
        _aggregate_between_cutoffs(
            transactions,
            accounts,
            build_cutoffs(loans, _LOOKBACK_DAYS),
            transaction_measures,
        )
    )
    measures = {
        **partial_result_measures(transaction_measures),
        **_exact_sum_measures("cents_in"),
        **_exact_sum_measures("deposit_cents"),
        "deposit_months": total(col("new_months")),
    }
    events = union_by_name(
        [interval_totals, materialize(_count_new_deposit_months(interval_totals))]
    )
    return EventHistory(
        events, col("moment"), measures, _savings_features(), _LOOKBACK_DAYS
    )


def _aggregate_between_cutoffs(
    transactions: DataFrame, accounts: DataFrame, cutoffs: DataFrame, measures: Measures
) -> DataFrame:
    """Aggregate each borrower's transactions between consecutive cutoffs.

    Transactions are shuffled at most once, for the join to accounts. Materializing the accounts
    first gives Spark the size statistics to avoid that shuffle where possible. The few skewed
    accounts are always broadcast, so no task has to sort-merge all transactions of one of them.
    """
    cutoff_schedules = build_cutoff_schedules(cutoffs, "cutoff", "member_id")
    borrower_accounts, skewed_keys = run_concurrently(
        transactions.sparkSession,
        lambda: materialize(
            lookup_join(
                savings.owners(accounts), cutoff_schedules, "member_id", how="inner"
            )
        ),
        lambda: find_heavy_keys(transactions, _ACCOUNT_KEY),
    )

    def aggregate_intervals(df: DataFrame) -> DataFrame:
        agg_exprs = aggregate_exprs(
            {**measures, "months": savings.month_bitmap_measure(savings.is_deposit())}
        )
        return (
            savings.prepare_transactions(df)
            .groupBy("member_id", "moment", "word")
            .agg(*alias_columns(**agg_exprs))
        )

    is_skewed = isin_keys(_ACCOUNT_KEY, skewed_keys)
    non_skewed_txns = lookup_join(
        transactions.filter(~is_skewed), borrower_accounts, _ACCOUNT_KEY, how="inner"
    )
    interval_totals = [
        aggregate_intervals(
            non_skewed_txns.withColumn("moment", snap_to_next_cutoff("fin_st_dt"))
        )
    ]
    if skewed_keys:
        skewed_accounts = broadcast(borrower_accounts.filter(is_skewed).drop("agenda"))
        skewed_txns = transactions.filter(is_skewed).join(skewed_accounts, _ACCOUNT_KEY)
        skewed_cutoffs = cutoffs.join(skewed_accounts, "member_id", "semi")
        interval_totals.append(
            aggregate_intervals(
                snap_to_next_cutoff_by_hour(
                    skewed_txns, "fin_st_dt", skewed_cutoffs, "cutoff", "member_id"
                )
            )
        )
    return union_by_name(interval_totals)


def _count_new_deposit_months(interval_totals: DataFrame) -> DataFrame:
    """Count the calendar months whose first deposit falls in each of a member's intervals.

    Intervals are contiguous time ranges, so each member and word has few distinct month bitmaps.
    The window processes only the earliest interval for each bitmap.
    """
    month_bitmap = col("months")
    window = Window.partitionBy("member_id", "word").orderBy("moment")
    seen_months = bit_or(month_bitmap).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_month_count = bit_count(
        month_bitmap.bitwiseAND(bitwise_not(or_zero(seen_months)))
    )
    return (
        interval_totals.filter(col("moment").isNotNull() & (month_bitmap != 0))
        .groupBy("member_id", "word", "months")
        .agg(F.min("moment").alias("moment"))
        .select("member_id", "moment", new_month_count.cast("long").alias("new_months"))
        .filter(col("new_months") > 0)
    )


def _exact_sum_measures(name: str) -> dict[str, Measure]:
    cents = col(name)
    fits_decimal = F.abs(cents) < _LARGEST_EXACT
    decimal_cents = when(fits_decimal, cents).cast(_EXACT_CENTS)
    return {
        name: total(decimal_cents),
        f"{name}_outsized": total(when(~fits_decimal, cents)),
    }


def _savings_features() -> dict[str, Column]:
    def sum_between(start: int | None, end: int, measure: str) -> Column:
        start_total = (
            0 if start is None else or_zero(measure_at_lookback(start, measure))
        )
        return or_zero(measure_at_lookback(end, measure)) - start_total

    def sum_credits(
        start: int | None, end: int, amount_col: str, count_col: str
    ) -> Amounts:
        """Return the total and count of credits from ``start`` to ``end`` days before disbursal.

        If ``start`` is None, the window has no lower bound.
        """
        exact_sum, overflow_sum = (
            sum_between(start, end, name)
            for name in (amount_col, f"{amount_col}_outsized")
        )
        return Amounts(
            exact_sum.cast("double") + overflow_sum, sum_between(start, end, count_col)
        )

    recent = sum_credits(DEPOSIT_TREND_DAYS, 0, "deposit_cents", "deposit_count")
    older = sum_credits(None, DEPOSIT_TREND_DAYS, "deposit_cents", "deposit_count")
    total_credit_cents = sum_credits(None, 0, "cents_in", "credit_count").total_cents
    return {
        "deposit_consistency_months": or_zero("deposit_months"),
        "days_since_last_savings_txn": elapsed_days(
            col("last_savings_txn_date"), col("disbursed_at")
        ),
        "avg_monthly_deposit": sum_credits(
            AVERAGE_DEPOSIT_DAYS, 0, "cents_in", "credit_count"
        ).mean(),
        "deposit_growth_trend": recent.mean_above(older),
        "deposit_to_withdrawal_ratio": safe_divide(total_credit_cents, "cents_out", 4),
    }
