"""Extract the loan book from its relational database over JDBC."""

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    from_json,
    raise_error,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from creditloom.functions.instants import timestamp_literal
from creditloom.operators.joins import lookup_join
from creditloom.sources.schemas import (
    ID,
    TIMESTAMP_NTZ,
    SCHEMAS,
    IncompleteSourceError,
    require_columns,
)

# Session settings with this prefix are JDBC options: url, user, password and so on.
SETTINGS_PREFIX = "spark.creditloom.jdbc."

# The password may come from this environment variable instead, to keep it off command lines.
PASSWORD_ENV_VAR = "CREDITLOOM_JDBC_PASSWORD"

DEFAULT_READERS = 8

_DEFAULT_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}

# Queries that list user tables, for standard SQL and for Derby, which has its own system catalog.
_STANDARD_LIST_TABLES_SQL = "SELECT table_name FROM information_schema.tables WHERE table_schema = CURRENT_SCHEMA"
_DERBY_LIST_TABLES_SQL = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"

# Number of buckets that each histogram query splits a key range into.
_HISTOGRAM_BUCKETS = 256

# Lookup tables denormalised into each loan, with their join key and the columns to add.
LOAN_LOOKUPS = {
    "loan_products": (
        "loan_product_id",
        [
            "roi_tier_1_rate",
            "min_loan_amount",
            "max_loan_amount",
            "thrift_eligibility_multiplier",
            "repayment_due_day",
        ],
    ),
    "branches": ("branch_id", ["branch_type"]),
}


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class _PartitionBoundary(NamedTuple):
    """A partition's lower bound: a ``key`` and an optional ``second`` value within that key."""

    key: int
    second: int | datetime | None = None

    def before(self, key_column: str, secondary_column: str | None) -> str:
        """Return the SQL predicate for rows before this boundary. Nulls sort first."""
        predicate = f"{key_column} < {self.key} OR {key_column} IS NULL"
        if self.second is not None:
            secondary_predicate = (
                f"{secondary_column} < {self._value} OR {secondary_column} IS NULL"
            )
            predicate += f" OR {key_column} = {self.key} AND ({secondary_predicate})"
        return f"({predicate})"

    def onwards(self, key_column: str, secondary_column: str | None) -> str:
        """Return the SQL predicate for rows at or after this boundary."""
        predicate = f"{key_column} >= {self.key}"
        if self.second is not None:
            predicate += f" AND ({key_column} > {self.key} OR {secondary_column} >= {self._value})"
        return predicate

    @property
    def _value(self) -> str:
        is_timestamp = isinstance(self.second, datetime)
        return (
            f"CAST('{self.second}' AS TIMESTAMP)"
            if is_timestamp
            else f"{self.second:d}"
        )


@dataclass(frozen=True)
class Database:
    """A source database accessed with the given JDBC ``options``.

    Each reader opens its own connection, so reads do not share a consistent snapshot. Extract from
    a replica or restored copy that does not change during the read.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from the session's ``spark.creditloom.jdbc.*`` settings."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to the database's JDBC address."
            )
        if PASSWORD_ENV_VAR in os.environ:
            options.setdefault("password", os.environ[PASSWORD_ENV_VAR])
        return cls(spark, options)

    def table_names(self) -> list[str]:
        """Return the database's table names, lowercased and sorted."""
        is_derby = self.options["url"].startswith("jdbc:derby:")
        tables_df = self._query(
            _DERBY_LIST_TABLES_SQL if is_derby else _STANDARD_LIST_TABLES_SQL
        )
        return sorted(name.lower() for (name,) in tables_df.collect())

    def require_tables(self, *required: str) -> None:
        """Raise ``IncompleteSourceError`` listing any ``required`` tables that are missing."""
        missing = sorted(set(required) - set(self.table_names()))
        if missing:
            raise IncompleteSourceError(
                f"The database lacks the table(s) {', '.join(missing)}."
            )

    def read(
        self,
        table: str,
        key_column: str = "id",
        readers: int = DEFAULT_READERS,
        secondary_column: str | None = None,
    ) -> DataFrame:
        """Read ``table`` in at most ``readers`` partitions, split on the integer ``key_column``.

        A hot key is split further on ``secondary_column``, if that holds integers or timestamps.
        The first and last partitions are open-ended and nulls sort first, so every row belongs to
        exactly one partition regardless of the boundaries.
        """
        unpartitioned_df = self._load(table)
        require_columns(
            table,
            unpartitioned_df.columns,
            [key_column, secondary_column or key_column],
        )
        quoted_names = {name.lower(): f'"{name}"' for name in unpartitioned_df.columns}
        split_columns = (
            quoted_names[key_column.lower()],
            secondary_column and quoted_names[secondary_column.lower()],
        )
        boundaries = self._even_cuts(table, *split_columns, readers)
        if not boundaries:
            return unpartitioned_df
        inner_predicates = (
            f"{start.onwards(*split_columns)} AND {end.before(*split_columns)}"
            for start, end in pairwise(boundaries)
        )
        return self._load(
            table,
            [
                boundaries[0].before(*split_columns),
                *inner_predicates,
                boundaries[-1].onwards(*split_columns),
            ],
        )

    def loan_book_table(self, name: str, readers: int = DEFAULT_READERS) -> DataFrame:
        """Read a loan book table, join its lookup tables and conform it to its declared schema."""
        schema = SCHEMAS[name]
        key_column, secondary_column, *_ = (
            column.name for column in schema if column.dataType in (ID, TIMESTAMP_NTZ)
        )
        df = self.read(name, key_column, readers, secondary_column)
        if name == "loan_accounts":
            existing_columns = {column.lower() for column in df.columns}
            for table, (join_key, columns) in LOAN_LOOKUPS.items():
                if missing_columns := [
                    column for column in columns if column not in existing_columns
                ]:
                    self.require_tables(table)
                    lookup_df = self.read(table, readers=1).select(
                        col("id").alias(join_key), *missing_columns
                    )
                    df = lookup_join(df, lookup_df, join_key)
        require_columns(name, df.columns, schema.names)
        return conform_to_schema(df, schema)

    def _even_cuts(
        self, table: str, key_column: str, secondary_column: str | None, readers: int
    ) -> list[_PartitionBoundary]:
        """Compute boundaries that give roughly equal partitions for any key distribution.

        A fixed stride from the minimum to the maximum key would skew partitions when ids have
        gaps. Instead, the database counts rows per key range, and dense ranges are split into finer
        buckets and recounted. The number of ranges depends on ``readers``, not on table size.
        """
        if readers < 2:
            return []
        bounds_sql = f"SELECT MIN({key_column}) AS l, MAX({key_column}) AS h, COUNT({key_column}) AS n FROM {table}"
        full_range = _KeyRange(*self._query(bounds_sql).first())
        if isinstance(full_range.low, str):
            raise ValueError(
                f"Column {key_column} of {table} holds text, but ids must be integers."
            )
        rows_per_partition = full_range.rows / readers
        final_ranges = []
        pending_ranges = [full_range] if full_range.rows else []
        while pending_ranges:
            key_range = pending_ranges.pop()
            if (
                key_range.rows > rows_per_partition / 4
                and key_range.low < key_range.high
            ):
                pending_ranges += self._histogram(table, key_column, key_range)
            else:
                final_ranges.append(key_range)

        boundaries, cumulative_rows = [], 0
        for key_range in sorted(final_ranges):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(_PartitionBoundary(key_range.low))
            cumulative_rows += key_range.rows
            while secondary_column and key_range.rows > rows_per_partition / 4:
                excess_rows = cumulative_rows - math.ceil(
                    full_range.rows * (len(boundaries) + 1) / readers
                )
                if excess_rows < 1:
                    break
                boundaries.append(
                    self._cut_within(
                        table, key_column, secondary_column, key_range.low, excess_rows
                    )
                )
        return list(dict.fromkeys(boundaries))

    def _cut_within(
        self,
        table: str,
        key_column: str,
        secondary_column: str,
        key: int,
        excess_rows: int,
    ) -> _PartitionBoundary:
        """Find the boundary that puts about ``excess_rows`` of a key's rows in later partitions."""
        row = self._query(
            f"SELECT {secondary_column} AS s FROM {table} WHERE {key_column} = {key} AND {secondary_column} IS NOT NULL"
            f" ORDER BY {secondary_column} DESC OFFSET {excess_rows - 1} ROWS FETCH FIRST 1 ROW ONLY"
        ).first()
        return _PartitionBoundary(
            key, row[0] if row and isinstance(row[0], int | datetime) else None
        )

    def _histogram(
        self, table: str, key_column: str, key_range: _KeyRange
    ) -> list[_KeyRange]:
        bucket_width = (key_range.high - key_range.low) // _HISTOGRAM_BUCKETS + 1
        buckets_df = self._query(
            "SELECT MIN(k) AS l, MAX(k) AS h, COUNT(*) AS n"
            f" FROM (SELECT {key_column} AS k, {key_column} / {bucket_width} AS p FROM {table}"
            f" WHERE {key_column} BETWEEN {key_range.low} AND {key_range.high}) parts GROUP BY p"
        )
        return [_KeyRange(*bucket) for bucket in buckets_df.collect()]

    def _query(self, sql: str) -> DataFrame:
        return self._load(f"({sql}) answer")

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        options = {**_DEFAULT_OPTIONS, **self.options}
        url = options.pop("url")
        return self.spark.read.jdbc(
            url, relation, predicates=predicates, properties=options
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, converting zoned timestamps to UTC and invalid values to null.

    A non-integer id fails the job instead, since a null id would orphan its row.
    """
    source_types = {column.name.lower(): column.dataType for column in df.schema}
    return df.select(
        *(
            _cast_column(column.name, source_types[column.name], column.dataType)
            for column in schema
        )
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    column = col(name)
    if isinstance(source_type, TimestampType):
        since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(column)
        column = timestamp_literal(datetime(1970, 1, 1)) + since_epoch
    elif isinstance(source_type, StringType) and isinstance(target_type, ArrayType):
        column = from_json(column, target_type)
    converted = column.try_cast(target_type)
    if target_type == ID and not isinstance(source_type, IntegralType):
        is_lossless = column.isNull() | (converted == column.try_cast("double"))
        error_message = format_string(
            f"Column {name} holds '%s', but ids must be integers.", column
        )
        converted = when(is_lossless, converted).otherwise(raise_error(error_message))
    return converted.alias(name)
