"""Initial data quality checks for a loaded loan book: table profiles and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.sources.loan_book import LoanBook
from creditloom.sources.schemas import FOREIGN_KEYS, ForeignKey


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and null values in each table."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        num_columns = len(df.columns)
        non_null_count = sum(count(column) for column in df.columns)
        return df.agg(
            *alias_columns(
                table_name=lit(name),
                row_count=count("*"),
                column_count=lit(num_columns),
                null_cells=count("*") * num_columns - non_null_count,
            )
        )

    return union_by_name(summarise_table(name, df) for name, df in tables.items())


def status_counts(book: LoanBook) -> DataFrame:
    """Count loans and installments by raw status value, including null."""
    statuses_df = union_by_name(
        book.table(name).select(lit(name).alias("table_name"), "status")
        for name in ("loan_accounts", "loan_installments")
    )
    return statuses_df.groupBy("table_name", "status").agg(
        count("*").alias("row_count")
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows with null, orphaned and matched keys.

    Child rows are aggregated by key before the join to their parents, so a hot key joins as one
    row. All foreign keys share one aggregation and one join.
    """

    def select_child_keys(fk: ForeignKey) -> DataFrame:
        child_df = tables[fk.child_table]
        keys_df = child_df.select(*alias_columns(id=col(fk.child_column), rows=lit(1)))
        # A zero-count placeholder row keeps the foreign key in the report if its table is empty.
        placeholder_df = child_df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("rows")
        )
        fk_metadata = {field: lit(value) for field, value in fk._asdict().items()}
        return union_by_name([keys_df, placeholder_df]).withColumns(fk_metadata)

    child_counts_df = (
        union_by_name(map(select_child_keys, FOREIGN_KEYS))
        .groupBy(*ForeignKey._fields, "id")
        .agg(F.sum("rows").alias("rows"))
    )
    parent_keys_df = union_by_name(
        tables[parent].select(
            "id", *alias_columns(parent_table=lit(parent), found=lit(True))
        )
        for parent in sorted({fk.parent_table for fk in FOREIGN_KEYS})
    )
    is_null = col("id").isNull()
    is_matched = col("found").isNotNull()
    is_orphan = ~is_null & ~is_matched

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        child_counts_df.join(parent_keys_df, ["parent_table", "id"], "left")
        .groupBy(*ForeignKey._fields)
        .agg(
            *alias_columns(
                null_rows=count_rows_where(is_null),
                orphan_rows=count_rows_where(is_orphan),
                matched_rows=count_rows_where(is_matched),
                orphan_keys=count_if(is_orphan),
            )
        )
    )
