"""Streaming updates of member savings, attendance and guarantor exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from creditloom.features import attendance, guarantors, savings
from creditloom.functions.amounts import from_cents, or_zero
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import merge_exprs, total
from creditloom.storage.scratch import materialize
from creditloom.storage.tables import StoredTable
from creditloom.streaming.sink import append_batch_idempotently, table_writer

# The savings table column that stores each member's mergeable partial aggregates.
SAVINGS_STATE = "totals_by_period"

SAVINGS_SCHEMA = """member_id long, transaction_count long, total_deposits double,
    total_withdrawals double, deposit_consistency_months long,
    last_savings_txn_date timestamp_ntz"""
MISSED_RUN_SCHEMA = "member_id long, max_consecutive_missed long, current_missed long"
EXPOSURE_SCHEMA = """guarantor_member_id long, snapshots_seen long, active_guarantee_count int,
    borrowers_overdue_count int, circular_guarantee_flag boolean, guarantor_burden_tier string,
    contingent_principal double"""


def savings_totals_writer(
    transactions: DataFrame, accounts: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain savings totals and the count of deposit months per ``member_id`` in ``table``.

    A member's state has one entry per 64-month period with transactions, regardless of
    transaction volume. Only the members in a batch are upserted.
    """
    measures = {
        "transaction_count": total(lit(1)),
        "deposit_months": savings.month_bitmap_measure(savings.is_deposit()),
        **savings.turnover_measures(),
    }

    def transform_batch(batch_df: DataFrame, _: int) -> DataFrame:
        period_totals = savings.aggregate_by_account_and_word(
            batch_df, accounts, measures
        )
        if table.exists():
            stored_totals = table.read(only=period_totals).select(
                "member_id", inline(SAVINGS_STATE)
            )
            period_totals = union_by_name([period_totals, stored_totals])
        return (
            period_totals.groupBy("member_id", "word")
            .agg(*alias_columns(**merge_exprs(measures)))
            .groupBy("member_id")
            .agg(
                *alias_columns(
                    transaction_count=F.sum("transaction_count"),
                    total_deposits=from_cents(or_zero(F.sum("cents_in"))),
                    total_withdrawals=from_cents(or_zero(F.sum("cents_out"))),
                    deposit_consistency_months=or_zero(
                        F.sum(bit_count("deposit_months"))
                    ),
                    last_savings_txn_date=F.max("last_savings_txn_date"),
                ),
                collect_list(struct("word", *measures)).alias(SAVINGS_STATE),
            )
        )

    return table_writer(transactions, table, transform_batch)


def missed_meeting_runs_writer(
    records: DataFrame,
    meetings: DataFrame,
    table: StoredTable,
    history_table: StoredTable,
) -> DataStreamWriter:
    """Maintain the longest and current absence streaks per ``member_id`` in ``table``.

    A late record can split any past streak, so aggregated state is not enough. All records are
    kept in ``history_table``, and streaks are recomputed from it for the members in each batch.
    That table is clustered by member, so only the key ranges containing those members are read.
    """

    def transform_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        append_batch_idempotently(history_table, batch_df, batch_id)
        batch_members = materialize(batch_df.select("member_id").distinct())
        history = lookup_join(
            history_table.read_around(batch_members),
            batch_members,
            "member_id",
            how="semi",
        )
        return attendance.compute_absence_streaks(history, meetings)

    return table_writer(
        records.filter(col("member_id").isNotNull()), table, transform_batch
    )


def latest_exposure_writer(
    snapshots: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain the latest known exposure metrics per ``guarantor_member_id`` in ``table``.

    Spark's state store holds each metric with its date, and only updated guarantors are emitted.
    """
    latest_exposure = guarantors.get_latest_exposure(
        snapshots, count("*").alias("snapshots_seen")
    )
    return table_writer(
        latest_exposure, table, lambda batch_df, _: batch_df
    ).outputMode("update")
