"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_all(base_df: DataFrame, dfs: Iterable[DataFrame], join_key: str) -> DataFrame:
    """Left-join ``dfs`` onto ``base_df``. All are unique on ``join_key``, so there is no skew."""
    return reduce(lambda acc, df: acc.join(df, join_key, "left"), dfs, base_df)


def literal_array(items: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this takes one JVM call regardless of length."""
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small DataFrame with the given ``column_types``, without starting Python workers."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records = (dict(zip(column_types, row, strict=True)) for row in rows)
    records_array = literal_array(records, f"struct<{fields}>")
    return spark.range(1, numPartitions=1).select(inline(records_array))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name. Union it with a report's input so that every name is reported."""
    return literal_rows(spark, ([name] for name in names), **{column: "string"})
