"""Helpers for building small loan books and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.schemas import SCHEMAS


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict mapping the first column's value to the remaining values."""
    return {row[0]: row[1:] for row in collect_sorted_rows(df)}


def column_names(recipe) -> list[str]:
    """Return the column names of a recipe's feature matrix, in order."""
    return [name for _, name, _ in collect_sorted_rows(recipe.columns())]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(value, float) and expected_value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert value == expected_value, (actual_row, expected_row)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def add_file(book_dir: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet part file to a loan book table. Columns omitted from a row are null."""
    table_dir = Path(book_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_book(book_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a loan book with the given rows and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        add_file(book_dir, table_name, tables.get(table_name, []))
    return str(book_dir)


def read_report(output_dir: Path, report_name: str) -> list[dict]:
    """Read the records of a JSON Lines report that a job wrote to ``output_dir``."""
    files = output_dir.glob(f"reports/*/{report_name}/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override the Spark session config with ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
