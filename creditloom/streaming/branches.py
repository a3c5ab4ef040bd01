"""Streaming updates of branch risk rates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from creditloom.functions.amounts import flag, or_zero, safe_divide
from creditloom.functions.codes import is_non_performing
from creditloom.functions.instants import timestamp_literal, month_start
from creditloom.labels.first_payment import (
    payment_deadline,
    get_first_installments,
    missed_deadline,
)
from creditloom.labels.summaries import with_default_rate
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.settings import GRACE_DAYS
from creditloom.storage.scratch import materialize
from creditloom.storage.tables import StoredTable
from creditloom.streaming.sink import append_batch_idempotently, table_writer

OUTCOME_SCHEMA = "branch_id long, due_date timestamp_ntz, labelled long, defaults long"
NPA_SCHEMA = "branch_id long, ageing_rows long, npa_rows long, branch_npa_rate double, npa_loans long"


def first_payment_outcomes_writer(
    installments: DataFrame, loans: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain first-installment and default counts per branch and ``due_date`` in ``table``.

    Installments that are not yet due are also counted; :func:`default_rates` excludes them until
    their deadline has passed.
    """

    def transform_batch(batch_df: DataFrame, _: int) -> DataFrame:
        count_exprs = alias_columns(
            labelled=lit(1), defaults=missed_deadline(GRACE_DAYS)
        )
        # Materialize the batch so the planner knows its size and can broadcast it if it is small.
        batch_counts = materialize(batch_df.select("loan_id", "due_date", *count_exprs))
        batch_loans = loans.select("loan_id", "branch_id").join(
            batch_counts.select("loan_id").distinct(), "loan_id", "semi"
        )
        return _add_to_stored_counts(
            table, lookup_join(batch_counts, batch_loans, "loan_id").drop("loan_id")
        )

    first_installments = get_first_installments(installments).filter(
        col("due_date").isNotNull()
    )
    return table_writer(first_installments, table, transform_batch)


def default_rates(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Compute default rates per ``branch_id`` and ``due_month`` for deadlines before ``as_of``."""
    return with_default_rate(
        outcomes.filter(payment_deadline(GRACE_DAYS) < timestamp_literal(as_of))
        .groupBy("branch_id", month_start(col("due_date")).alias("due_month"))
        .agg(*alias_columns(labelled=F.sum("labelled"), defaults=F.sum("defaults")))
    )


def npa_rates_writer(
    ageing: DataFrame, table: StoredTable, counted_loans: StoredTable
) -> DataStreamWriter:
    """Maintain the non-performing rate and loan count per ``branch_id`` in ``table``.

    ``counted_loans`` stores one row for each loan already counted for a branch. This keeps the
    distinct count exact without collecting all of a branch's loans into a single row.
    """
    join_keys = ["branch_id", "loan_account_id"]

    def transform_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        npa_loans = (
            batch_df.filter(is_non_performing()).select(*join_keys).dropna().distinct()
        )
        if counted_loans.exists():
            npa_loans = materialize(npa_loans)
            already_counted = counted_loans.read_around(npa_loans).join(
                npa_loans, join_keys, "semi"
            )
            npa_loans = npa_loans.join(already_counted, join_keys, "anti")
        append_batch_idempotently(
            counted_loans,
            npa_loans.withColumn("batch", lit(batch_id).cast("long")),
            batch_id,
        )
        new_loans = counted_loans.read().filter(col("batch") == batch_id)
        count_dfs = [
            batch_df.select(
                "branch_id",
                *alias_columns(ageing_rows=lit(1), npa_rows=flag(is_non_performing()))
            ),
            new_loans.select("branch_id", lit(1).alias("npa_loans")),
        ]
        rate = safe_divide("npa_rows", "ageing_rows").alias("branch_npa_rate")
        totals = _add_to_stored_counts(table, union_by_name(count_dfs))
        return totals.select("branch_id", "ageing_rows", "npa_rows", rate, "npa_loans")

    return table_writer(
        ageing.filter(col("branch_id").isNotNull()), table, transform_batch
    )


def _add_to_stored_counts(table: StoredTable, batch_counts: DataFrame) -> DataFrame:
    """Sum the stored and batch counts by key. There are few branches, so all are rewritten."""
    count_columns = [
        column for column in batch_counts.columns if column not in table.keys
    ]
    combined_df = (
        union_by_name([batch_counts, table.read()]) if table.exists() else batch_counts
    )
    return combined_df.groupBy(*table.keys).agg(
        *(or_zero(F.sum(name)).alias(name) for name in count_columns)
    )
