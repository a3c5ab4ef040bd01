"""Jobs that ingest the loan book and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import members
from creditloom.sources import audit
from creditloom.sources.database import DEFAULT_READERS, Database
from creditloom.sources.loan_book import LoanBook
from creditloom.sources.schemas import SCHEMAS


def extract_loan_book(
    spark: SparkSession, source: str, *, readers: int = DEFAULT_READERS
) -> DataFrame:
    """Extract the loan book over JDBC into the new directory ``source``, and summarise its tables.

    The connection is configured by the session's ``spark.creditloom.jdbc.*`` settings. Tables are
    extracted sequentially, so the database serves at most ``readers`` concurrent reads.
    """
    database = Database.from_settings(spark)
    book = LoanBook(spark, source)
    database.require_tables(*SCHEMAS)
    for table_name in SCHEMAS:
        database.loan_book_table(table_name, readers).write.parquet(
            book.path(table_name)
        )
    return audit.summarise_tables(book.tables())


def load_loan_book(spark: SparkSession, source: str) -> DataFrame:
    """Read every table with its schema, and count its rows, columns and null values."""
    return audit.summarise_tables(LoanBook(spark, source).tables())


def status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count loans and installments by raw status value to expose inconsistent codes."""
    return audit.status_counts(LoanBook(spark, source))


def orphan_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Check every foreign key for null and orphaned values, which cause missing features."""
    return audit.check_referential_integrity(LoanBook(spark, source).tables())


def parse_birth_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse each member's manually entered birth date as a UTC timestamp, and flag failures."""
    return members.birth_dates(LoanBook(spark, source).members)
