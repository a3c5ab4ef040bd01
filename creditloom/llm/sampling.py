"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from creditloom.settings import SEED


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes, in hash order, regardless of partitioning.

    Hashes are uniformly distributed, so the row count gives an estimate of the cutoff hash. Rows
    are prefiltered on that estimate plus a generous safety margin to limit data movement.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(SEED), *df.columns), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash <= fraction * 2.0**63).orderBy(row_hash).limit(size)
