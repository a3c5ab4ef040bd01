"""Validate that every Parquet file of a table contains all of the table's columns.

If a file is missing a column, Spark silently reads it as null for that file's rows. For
``paid_at``, that would label all of those rows as defaults.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from creditloom.sources.schemas import require_columns

# Up to this many footers are read on the driver; beyond that, reads are distributed across tasks.
FOOTERS_WITHOUT_A_JOB = 64
FOOTERS_PER_TASK = 256

_PARTITION_FOLDER = re.compile(r"/([^/=]+)=[^/]*(?=/)")


def require_columns_in_every_file(
    name: str, table: DataFrame, folder_name: str
) -> None:
    """Raise unless each file has all columns of ``table`` in its footer or partition path."""
    spark = table.sparkSession
    paths = table.inputFiles()
    required_by_path = {}
    for path in paths:
        relative_path = unquote(path).rpartition(f"/{folder_name}/")[2]
        partition_columns = _PARTITION_FOLDER.findall(f"/{relative_path}".lower())
        required_by_path[path] = [
            column
            for column in table.columns
            if column.lower() not in partition_columns
        ]
    for path in (
        paths
        if len(paths) <= FOOTERS_WITHOUT_A_JOB
        else _find_suspect_files(spark, required_by_path)
    ):
        require_columns(
            name,
            _read_footer_columns(spark, path),
            required_by_path[path],
            f" in {unquote(path)}",
        )


def _find_suspect_files(
    spark: SparkSession, needs: dict[str, list[str]]
) -> Iterator[str]:
    """Run a Spark job to find files that lack a column or cannot be opened without Hadoop."""

    def has_required_columns(path: str, required_columns: Sequence[str]) -> bool:
        try:
            file_columns = pq.read_schema(path.replace("s3a://", "s3://", 1)).names
        except (OSError, pa.ArrowException):
            return False
        return set(map(str.lower, required_columns)) <= set(
            map(str.lower, file_columns)
        )

    @arrow_udf("boolean")
    def has_required_columns_udf(
        paths: pa.Array, required_columns: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(has_required_columns, paths.to_pylist(), required_columns.to_pylist()),
            pa.bool_(),
        )

    files_df = spark.createDataFrame(
        pa.table({"path": list(needs), "needed": list(needs.values())})
    )
    checked_df = files_df.repartition(len(needs) // FOOTERS_PER_TASK + 1).select(
        "path",
        has_required_columns_udf.asNondeterministic()("path", "needed").alias(
            "complete"
        ),
    )
    return (row.path for row in checked_df.filter("NOT complete").collect())


def _read_footer_columns(spark: SparkSession, path: str) -> list[str]:
    jvm = spark._jvm
    parquet = jvm.org.apache.parquet.hadoop
    hadoop_path_cls = jvm.org.apache.hadoop.fs.Path
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path_cls(jvm.java.net.URI(path)), spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields()
        ]
