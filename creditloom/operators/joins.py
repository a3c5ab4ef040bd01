"""A many-to-one join for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col
from pyspark.sql.types import DataType, IntegralType


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``join_keys``.

    Null keys never match. Spark broadcasts ``lookup_df`` if it is small enough. Otherwise it
    shuffles both sides and splits each skewed partition of ``df`` across several tasks.

    Adaptive query execution only splits a partition if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A plain join to an aggregate on the
    same key does not qualify, so its hot key ends up in one task. This join partitions on derived
    key expressions to force both shuffles. Consecutive lookups on the same keys would reuse that
    partitioning, so join the lookup tables to each other first.
    """
    aliases = {key: f"_matched_{key}" for key in join_keys}
    conditions = [
        _alternate_equality(key, alias, lookup_df.schema[key].dataType)
        for key, alias in aliases.items()
    ]
    aliased_df = lookup_df.dropna(subset=list(join_keys)).withColumnsRenamed(aliases)
    return df.join(aliased_df, conditions, how).drop(*aliases.values())


def _alternate_equality(left_col: str, right_col: str, data_type: DataType) -> Column:
    """Test equality on derived keys. Integers stay integers, which sort and hash fastest."""
    if isinstance(data_type, IntegralType):
        return bitwise_not(left_col) == bitwise_not(right_col)
    return col(left_col).eqNullSafe(col(right_col))
