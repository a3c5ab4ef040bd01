"""Versioned Parquet tables with atomic overwrites and upserts.

Each write goes to a new folder and becomes visible only once its commit marker exists. A failed
write leaves the table unchanged, and existing files are never modified or deleted.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct, xxhash64

from creditloom.storage import files

COMMIT_MARKER = "_COMMITTED"

# Compact a table into a full snapshot after this many change sets to bound read amplification.
MAX_CHANGE_SETS = 16

# Approximate number of range predicates pushed down to the scan to cover the requested values.
KEY_RANGES = 64


class _Write(NamedTuple):
    version: int
    is_whole: bool
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``. With ``keys`` it has one row per key; otherwise rows are appended.

    Supports one writer at a time and any number of readers. Compaction sorts the snapshot by the
    integer column ``clustered_by``, if set.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    clustered_by: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table with the keys recorded in its latest commit."""
        commits = cls(spark, path)._committed()
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {path}.")
        marker = files.read_json(spark, f"{commits[-1].path}/{COMMIT_MARKER}")
        return cls(spark, path, tuple(marker["keys"]))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version() >= 0

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._committed()), default=-1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the non-null keys in ``only``."""
        commits = self._live()
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        rows = self.spark.read.parquet(*(commit.path for commit in commits))
        if only is not None:
            keys_df = only.select(*self.keys).distinct()
            rows = rows.join(keys_df, list(self.keys), "semi").select(*rows.columns)
        needs_merge = self.keys and len(commits) > 1
        return (self._newest_per_key(rows) if needs_merge else rows).drop("_version")

    def read_around(self, wanted: DataFrame) -> DataFrame:
        """Read a superset of the rows whose ``clustered_by`` value is in ``wanted``.

        Range predicates skip the sorted snapshot's files and pages between the requested values.
        """
        rows = self.read()
        is_sorted = self._live()[0].is_whole
        return (
            rows.filter(_build_range_filter(wanted, self.clustered_by))
            if is_sorted
            else rows
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._commit(rows, self.version() + 1, "whole")
        return self.read()

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` by key, or append them if the table has no keys.

        ``version`` must exceed all committed versions. A stream passes its batch ID, and can then
        check :meth:`version` to see whether a replayed batch has already been applied.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(
                f"{self.path} is at {latest_version} and cannot take version {version}."
            )
        if len(self._live()) <= MAX_CHANGE_SETS:
            self._commit(rows, version, "changes")
            return
        existing_df = self.read().withColumn("_version", lit(latest_version))
        merged_df = existing_df.unionByName(rows.withColumn("_version", lit(version)))
        if self.keys:
            merged_df = self._newest_per_key(merged_df)
        if self.clustered_by:
            # Salt with a row hash so the rows of a skewed value can be spread over several files.
            merged_df = merged_df.orderBy(
                self.clustered_by, xxhash64(*merged_df.columns)
            )
        self._commit(merged_df, version, "whole")

    def superseded_folders(self) -> list[str]:
        """List folders that are safe to purge: those unused by the current and previous versions."""
        retained_commits = self._live(self.version() - 1) or self._live()
        if not retained_commits:
            return []
        folders = files.glob_paths(self.spark, f"{self.path}/[0-9]*-*-*")
        return [
            path
            for path in folders
            if self._describe(path).version < retained_commits[0].version
        ]

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{version:010d}-{kind}-{uuid4().hex[:12]}"
        rows.withColumn("_version", lit(version).cast("long")).write.parquet(folder)
        files.write_json(self.spark, f"{folder}/{COMMIT_MARKER}", {"keys": self.keys})

    def _committed(self) -> list[_Write]:
        markers = files.glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        return sorted(self._describe(marker.rsplit("/", 1)[0]) for marker in markers)

    def _live(self, version: int | None = None) -> list[_Write]:
        """Return the latest full snapshot and subsequent change sets as of ``version``."""
        commits = self._committed()
        if version is not None:
            commits = [commit for commit in commits if commit.version <= version]
        start = max(
            (index for index, commit in enumerate(commits) if commit.is_whole),
            default=0,
        )
        return commits[start:]

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        value_struct = struct(
            *(column for column in rows.columns if column not in self.keys)
        )
        latest_df = rows.groupBy(*self.keys).agg(
            max_by(value_struct, "_version").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(*rows.columns)

    @staticmethod
    def _describe(folder: str) -> _Write:
        version, kind, _ = folder.rsplit("/", 1)[1].split("-")
        return _Write(int(version), kind == "whole", folder)


def _build_range_filter(wanted: DataFrame, column: str) -> Column:
    """Build a predicate covering the ``column`` values in ``wanted``, with few false positives."""
    value = col(column)
    bound_exprs = (F.min(column), F.max(column))
    min_value, max_value = wanted.agg(*bound_exprs).first()
    if min_value is None:
        return lit(False)
    bucket = floor(value / float((max_value - min_value) // KEY_RANGES + 1))
    ranges = (
        wanted.filter(value.isNotNull()).groupBy(bucket).agg(*bound_exprs).collect()
    )
    return reduce(or_, (value.between(lower, upper) for _, lower, upper in ranges))
