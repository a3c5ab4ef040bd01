"""Label table that is updated incrementally from successive loan book extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from creditloom.functions.instants import timestamp_literal
from creditloom.labels.first_payment import label_installments
from creditloom.settings import GRACE_DAYS
from creditloom.storage.scratch import materialize
from creditloom.storage.tables import StoredTable


def get_label_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the label table at ``path``, with one row per installment."""
    return StoredTable(spark, path, keys=("installment_id",))


def upsert_labels(
    table: StoredTable,
    installments: DataFrame,
    as_of: datetime,
    grace_days: int = GRACE_DAYS,
) -> int:
    """Upsert the labels of an extract into ``table`` and return the number of rows written.

    Only new or changed labels are written. Their ``last_changed_at`` is set to ``as_of``, and any
    existing ``first_labelled_at`` is preserved. The upsert is therefore idempotent: repeating a
    completed or interrupted run produces the same table.
    """
    labels = label_installments(installments, as_of, grace_days)
    as_of_ts = timestamp_literal(as_of)
    updates = labels.withColumns(
        {"first_labelled_at": as_of_ts, "last_changed_at": as_of_ts}
    )
    is_first_run = not table.exists()
    if not is_first_run:
        label_struct = struct(*labels.columns)
        existing = table.read().select(
            "installment_id",
            label_struct.alias("stored"),
            col("first_labelled_at").alias("since"),
        )
        updates = (
            updates.join(existing, "installment_id", "left")
            .filter(~label_struct.eqNullSafe(col("stored")))
            .withColumn("first_labelled_at", coalesce("since", as_of_ts))
            .drop("stored", "since")
        )
    changes = materialize(updates)
    num_changes = changes.count()
    if num_changes or is_first_run:
        table.add(changes)
    return num_changes
