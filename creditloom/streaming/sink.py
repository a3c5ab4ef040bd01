"""Write micro-batches to a stored table with exactly-once semantics."""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditloom.storage.scratch import scratch_scope
from creditloom.storage.tables import StoredTable

# Maps a micro-batch and its batch ID to the rows to write to the table.
BatchTransform = Callable[[DataFrame, int], DataFrame]


def table_writer(
    stream: DataFrame, table: StoredTable, transform_batch: BatchTransform
) -> DataStreamWriter:
    """Return a writer that commits each transformed batch with its batch ID as the table version.

    Spark replays the last batch if it stopped between the table commit and its own. The table
    already has that version, so the write is skipped. The checkpoint is stored in the table's
    folder, since neither is usable without the other. The caller sets the trigger and starts
    the query.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            # Force evaluation: a stateful stream saves its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                table.add(transform_batch(batch_df, batch_id), batch_id)

    checkpoint_path = f"{table.path}/_checkpoint"
    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_path
    )


def append_batch_idempotently(table: StoredTable, rows: DataFrame, number: int) -> None:
    """Add ``rows`` to an auxiliary table, unless an earlier attempt committed batch ``number``."""
    if table.version() != number:
        table.add(rows, number)


def run(
    writer: DataStreamWriter,
    every: str | None = None,
    publish: Callable[[timedelta], object] = lambda _: None,
) -> None:
    """Process the available data, or keep running at the interval ``every``, e.g. '10 minutes'.

    ``publish`` is called when the query ends. With ``every``, it is also called with the elapsed
    time after each interval, whether or not new rows arrived.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    start_time = time.monotonic()
    elapsed = timedelta()
    try:
        while every and not query.awaitTermination(_interval_seconds(every)):
            elapsed = timedelta(seconds=time.monotonic() - start_time)
            publish(elapsed)
        query.awaitTermination()
    finally:
        query.stop()
    publish(elapsed)


def read_table_or_empty(table: StoredTable, columns: str) -> DataFrame:
    """Read ``columns`` (a DDL schema), or return an empty DataFrame if ``table`` has no commits."""
    empty_df = table.spark.createDataFrame([], columns).limit(0)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df


def _interval_seconds(interval: str) -> float:
    trigger_cls = SparkSession.active()._jvm.org.apache.spark.sql.streaming.Trigger
    return max(1, trigger_cls.ProcessingTime(interval).intervalMs() / 1000)
