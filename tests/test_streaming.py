"""Verify that streaming jobs match batch results in any arrival order and recover from failures."""

from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from creditloom.features.table import BookSummary
from creditloom.models.scorecard import Scorecard
from creditloom.plans import streams
from creditloom.plans.statements import load_statement
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources import loan_book
from creditloom.sources.loan_book import LoanBook
from creditloom.storage import tables as stored_tables
from creditloom.storage.tables import StoredTable
from creditloom.streaming import sink
from tests.awkward_book import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    write_book,
)

# Streaming source table for each job.
STREAMED_TABLES = {
    "stream_fpd_rate_by_branch": "loan_installments",
    "stream_branch_npa_rate": "loan_ageing_snapshot",
    "stream_savings_features": "savings_transactions",
    "stream_missed_meeting_runs": "attendance_records",
    "stream_latest_exposure": "guarantor_exposure_snapshots",
}


def interrupt_after_first_commit(job, monkeypatch):
    """Fail ``job`` right after its first table commit, before Spark checkpoints the micro-batch."""
    original_add = StoredTable.add

    def add_and_fail(*args):
        original_add(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "add", add_and_fail)
        job()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_incremental_runs_match_batch_result_after_failure(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    source_table = STREAMED_TABLES[name]
    first_batch, second_batch, third_batch = (
        tables[source_table][start::3] for start in range(3)
    )
    book_dir = str(tmp_path / "book")
    for table in set(tables) - {source_table}:
        add_file(book_dir, table, tables[table])
    (tmp_path / "book" / f"{source_table}.parquet").mkdir()
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 1)

    def run_job():
        return getattr(streams, name)(spark, book_dir, output=str(tmp_path / "output"))

    initial_df = run_job()
    assert initial_df.isEmpty()
    add_file(book_dir, source_table, first_batch)
    assert run_job().dtypes == initial_df.dtypes
    add_file(book_dir, source_table, second_batch)
    interrupt_after_first_commit(run_job, monkeypatch)
    add_file(book_dir, source_table, third_batch)
    assert_matches_sql(run_job(), book_dir, load_statement(name))
    assert_matches_sql(run_job(), book_dir, load_statement(name))


def test_later_as_of_date_labels_installments_without_new_files(
    spark, sample_book, tmp_path
):
    job = streams.stream_fpd_rate_by_branch
    output_dir = str(tmp_path)
    earlier_df = job(
        spark, sample_book, as_of=DEFAULT_AS_OF - timedelta(181), output=output_dir
    )
    later_df = job(spark, sample_book, output=output_dir)
    assert (
        earlier_df.groupBy().sum("labelled").first()
        < later_df.groupBy().sum("labelled").first()
    )
    assert_matches_sql(
        later_df, sample_book, load_statement("stream_fpd_rate_by_branch")
    )


def test_running_stream_labels_installments_as_clock_advances(
    spark, tmp_path, monkeypatch
):
    unpaid = {"id": 1, "installment_number": 1, "due_date": DEFAULT_AS_OF}
    book_dir = write_book(tmp_path / "book", loan_installments=[unpaid])
    original_replace = StoredTable.replace
    fake_clock = count(0, timedelta(3).total_seconds())
    monkeypatch.setattr(sink, "time", SimpleNamespace(monotonic=fake_clock.__next__))

    def replace_and_stop_when_labelled(table, df):
        if labelled_rows := collect_sorted_rows(original_replace(table, df)):
            raise InterruptedError(labelled_rows)

    monkeypatch.setattr(StoredTable, "replace", replace_and_stop_when_labelled)
    with pytest.raises(InterruptedError) as exc_info:
        streams.stream_fpd_rate_by_branch(
            spark, book_dir, output=str(tmp_path), every="1 second"
        )
    assert exc_info.value.args == ([(None, DEFAULT_AS_OF, 1, 1, 1.0)],)


def test_micro_batch_uses_adaptive_query_execution(spark, awkward_book, tmp_path):
    plans = []
    table = StoredTable(spark, str(tmp_path))

    def count_by_member(batch_df, _):
        counts_df = batch_df.groupBy("member_id").count()
        plans.append(get_executed_plan(counts_df))
        return counts_df

    penalties_stream = LoanBook(spark, awkward_book).stream("penalty_applied")
    sink.run(sink.table_writer(penalties_stream, table, count_by_member))
    assert "AdaptiveSparkPlan" in plans[0]


def test_stream_scores_each_loan_once_and_matches_batch(
    spark, tmp_path, monkeypatch, small_models
):
    tables = generate_edge_case_tables()
    loans = tables["loan_accounts"]
    book_dir = write_book(tmp_path / "book", **{**tables, "loan_accounts": loans[::2]})
    add_file(book_dir, "loan_accounts", loans[1::2])
    monkeypatch.setattr(loan_book, "BYTES_PER_BATCH", 1)

    book = LoanBook(spark, book_dir)
    summary = BookSummary.of(book, DEFAULT_AS_OF)
    monkeypatch.setattr(BookSummary, "of", lambda *_: summary)

    def run_job():
        return streams.stream_loan_scoring(spark, book_dir, output=str(tmp_path))

    interrupt_after_first_commit(run_job, monkeypatch)
    actual_df = run_job()
    assert StoredTable(spark, str(tmp_path / "loan_scores")).version() == 1
    assert len(list(tmp_path.glob("scorecards/*"))) == 1

    scorecard = Scorecard.load(spark, str(tmp_path / "scorecards"))
    expected_df = scorecard.score(
        summary.describe_loans(book.loans), "loan_id", "member_id"
    )
    assert actual_df.count() == len(loans)
    assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))
