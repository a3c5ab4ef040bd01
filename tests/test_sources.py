"""Tests for reading the loan book from Parquet files and an embedded Derby database."""

from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, to_json

from creditloom.plans import labels, loading, streams
from creditloom.sources import footers
from creditloom.sources.database import (
    LOAN_LOOKUPS,
    PASSWORD_ENV_VAR,
    SETTINGS_PREFIX,
    Database,
    conform_to_schema,
)
from creditloom.sources.loan_book import LoanBook
from creditloom.sources.schemas import SCHEMAS, IncompleteSourceError
from tests.support import add_file, create_df, collect_sorted_rows, session_settings


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def test_job_requires_only_its_input_tables(spark, tmp_path):
    add_file(tmp_path, "loan_installments", [])
    assert labels.fpd_label(spark, str(tmp_path)).isEmpty()
    with pytest.raises(IncompleteSourceError, match="lacks the table loan_accounts"):
        labels.loan_spine(spark, str(tmp_path))
    with pytest.raises(
        IncompleteSourceError, match="attendance_records, guarantor_exposure"
    ):
        loading.load_loan_book(spark, str(tmp_path))


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    folder = f"{tmp_path}/loan book"
    create_df(spark, "id long, group_id long", []).write.parquet(
        f"{folder}/meeting_records.parquet"
    )
    with pytest.raises(
        IncompleteSourceError, match="meeting_records lacks .* meeting_date"
    ):
        LoanBook(spark, folder).table("meeting_records")


@pytest.mark.parametrize("footers_without_a_job", [0, 64])
@pytest.mark.parametrize("damaged", ["part-0", "part-2"])
def test_required_columns_are_validated_in_every_file(
    spark, tmp_path, monkeypatch, damaged, footers_without_a_job
):
    monkeypatch.setattr(footers, "FOOTERS_WITHOUT_A_JOB", footers_without_a_job)
    folder = tmp_path / "paid_at=any day"
    for i in range(3):
        add_file(folder, "loan_installments", [{"id": i}])
    assert LoanBook(spark, str(folder)).installments.count() == 3
    file_path = folder / "loan_installments.parquet" / f"{damaged}.parquet"
    pq.write_table(pq.ParquetFile(file_path).read().drop_columns("paid_at"), file_path)
    with pytest.raises(IncompleteSourceError, match=f"lacks .* paid_at in .*{damaged}"):
        labels.fpd_label_summary(spark, str(folder))


def test_partitioned_table_supports_batch_and_streaming_reads(
    spark, awkward_book, tmp_path
):
    book = LoanBook(spark, awkward_book)
    partitioned_book = LoanBook(spark, str(tmp_path))
    writer = book.installments.write.partitionBy("installment_number")
    writer.parquet(partitioned_book.path("loan_installments"))
    book.table("loan_accounts").write.parquet(partitioned_book.path("loan_accounts"))
    assert partitioned_book.installments.schema == book.installments.schema
    for job in (labels.fpd_label, streams.stream_fpd_rate_by_branch):
        assert collect_sorted_rows(
            job(spark, partitioned_book.folder)
        ) == collect_sorted_rows(job(spark, awkward_book))


def test_empty_folder_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "members.parquet").mkdir()
    assert LoanBook(spark, str(tmp_path)).members.isEmpty()


def test_connection_settings_are_read_from_session_and_environment(
    spark, url, monkeypatch
):
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_settings(spark)
    # Dummy credentials, used only in this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-password")
    settings = {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}user": "nobody"}
    with session_settings(spark, settings):
        database = Database.from_settings(spark)
    assert database.options == {
        "url": url,
        "user": "nobody",
        "password": "not-a-password",
    }
    assert "not-a-password" not in repr(database)


def test_jdbc_read_preserves_rows_and_balances_partitions_with_sparse_ids(spark, url):
    ids = [None, -(2**62), *range(300), *range(10**12, 10**12 + 100), 2**63 - 1]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    texts = ["PAID ", "paid", "", "बुनकर", None]
    source_df = create_df(
        spark,
        "id long, moment timestamp_ntz, text string, amount double",
        [
            (row_id, timestamps[n % 3], texts[n % 5], n / 7 if n else None)
            for n, row_id in enumerate(ids)
        ],
    )
    source_df.write.jdbc(url, "postings")
    database = Database(spark, {"url": url})
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for num_readers in (1, 4):
            extracted_df = database.read("postings", readers=num_readers)
            assert extracted_df.dtypes == source_df.dtypes and collect_sorted_rows(
                extracted_df
            ) == collect_sorted_rows(source_df)
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            extracted_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 1.25 * len(ids) / 4


def test_conform_to_schema_casts_types_regardless_of_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        source_df = spark.range(1).selectExpr(
            "7 AS ID",
            "'0042' AS member_id",
            "12.34BD AS balance",
            "TIMESTAMP '2025-03-09 08:00:00.000001+05:30' AS opening_date",
            "'unused' AS remark",
        )
        actual = collect_sorted_rows(
            conform_to_schema(source_df, SCHEMAS["savings_accounts"])
        )
    assert actual == [(7, 42, 12.34, datetime(2025, 3, 9, 2, 30, 0, 1))]


@pytest.mark.parametrize("member", ["'M-17'", "1.5BD"])
def test_conform_to_schema_raises_on_non_integer_id(spark, member):
    source_df = spark.range(1).selectExpr(
        "id", f"{member} AS member_id", "'never' AS cycle_month"
    )
    with pytest.raises(Exception, match="member_id holds .* ids must be integers"):
        conform_to_schema(source_df, SCHEMAS["penalty_applied"]).collect()
    null_id_df = source_df.withColumn("member_id", lit(None).cast("string"))
    assert collect_sorted_rows(
        conform_to_schema(null_id_df, SCHEMAS["penalty_applied"])
    ) == [(0, None, None)]


def test_skewed_account_is_split_across_jdbc_partitions(spark, url, tmp_path):
    timestamps = [
        datetime(2025, 1, 1) + timedelta(hours=n // 2, microseconds=7)
        for n in range(390)
    ]
    account_ids = [None, *range(40), *[20] * 359]
    transactions = zip(account_ids, timestamps + [None] * 10, strict=True)
    rows = [
        {"savings_account_id": account_id, "fin_st_dt": timestamp}
        for account_id, timestamp in transactions
    ]
    add_file(tmp_path, "savings_transactions", rows)
    source_df = LoanBook(spark, str(tmp_path)).transactions
    source_df.write.jdbc(url, "savings_transactions")

    extracted_df = Database(spark, {"url": url}).loan_book_table(
        "savings_transactions", readers=4
    )
    assert collect_sorted_rows(extracted_df) == collect_sorted_rows(source_df)
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            extracted_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 1.25 * len(rows) / 4


def test_database_reads_empty_table_and_reports_missing_table(spark, url):
    create_df(spark, "id long", []).write.jdbc(url, "nothing")
    database = Database(spark, {"url": url})
    assert database.table_names() == ["nothing"]
    assert database.read("nothing").isEmpty()
    with pytest.raises(IncompleteSourceError, match="lacks the table.* members"):
        database.require_tables("nothing", "members")


def test_extract_loan_book_copies_all_tables_and_joins_lookups(
    spark, data_folder, url, tmp_path
):
    expected_tables = LoanBook(spark, str(data_folder / "sf0.001")).tables()
    db_tables = dict(expected_tables)
    loans_df = expected_tables["loan_accounts"]
    for name, (foreign_key, columns) in LOAN_LOOKUPS.items():
        lookup_df = loans_df.select(col(foreign_key).alias("id"), *columns)
        db_tables[name] = lookup_df.dropna(subset="id").distinct()
        loans_df = loans_df.drop(*columns)
    urls_json = to_json("collateral_proof_urls")
    db_tables["loan_accounts"] = loans_df.withColumn("collateral_proof_urls", urls_json)
    for name, df in db_tables.items():
        df.write.jdbc(url, name)

    with session_settings(spark, {f"{SETTINGS_PREFIX}url": url}):
        inventory_df = loading.extract_loan_book(spark, str(tmp_path), readers=2)
    assert inventory_df.count() == len(SCHEMAS)
    for name, extracted_df in LoanBook(spark, str(tmp_path)).tables().items():
        assert collect_sorted_rows(extracted_df) == collect_sorted_rows(
            expected_tables[name]
        )
