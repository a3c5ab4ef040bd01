"""Manage the output folder for a job's tables and reports."""

import logging
from datetime import datetime, timezone
from functools import partial
from typing import Any
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.concurrent import run_concurrently
from creditloom.storage import files
from creditloom.storage.scratch import create_scratch_folder
from creditloom.storage.tables import StoredTable

logger = logging.getLogger(__name__)


class JobOutput:
    """Store tables under ``folder`` and each run's reports under ``folder/reports/<run_id>``.

    If ``folder`` is omitted, output goes to scratch space and is kept until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else create_scratch_folder(spark)
        )
        self.run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:6]}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output folder."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, *keys: str, clustered_by: str | None = None
    ) -> StoredTable:
        """Return a handle to the stored table ``name``."""
        return StoredTable(self.spark, self.path(name), keys, clustered_by)

    def report(self, name: str, summary: DataFrame) -> None:
        """Write a summary as JSON Lines and log up to 200 of its rows."""
        path = self.path(f"reports/{self.run_id}/{name}")
        summary.write.json(path, ignoreNullFields=False)
        if logger.isEnabledFor(logging.INFO):
            preview_rows = self.spark.read.schema(summary.schema).json(path).take(200)
            preview_pdf = pd.DataFrame(preview_rows, columns=summary.columns)
            logger.info("%s\n%s", name, preview_pdf.to_string(index=False))

    def report_all(self, **summaries: DataFrame) -> None:
        """Write and log several summaries concurrently."""
        run_concurrently(
            self.spark, *(partial(self.report, *item) for item in summaries.items())
        )

    def record(self, name: str, document: Any) -> None:
        """Write and log a small JSON document, such as the decisions made during a run."""
        files.write_json(
            self.spark, self.path(f"reports/{self.run_id}/{name}.json"), document
        )
        logger.info("%s\n%s", name, document)
