"""Helpers for running vectorized text processing in Spark tasks with bounded memory."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

Built = TypeVar("Built")

# Approximate bytes of text a task processes at a time. A larger text gets its own slice.
SLICE_BYTES = 2 * 2**20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice, unless a limit is already configured.

    The default batch is 10,000 documents, and both the JVM and the Python worker hold off-heap
    copies of it. This setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 3 // 4)


def release_buffers() -> None:
    """Release unused Arrow pool memory, which an idle process would otherwise retain."""
    pa.default_memory_pool().release_unused()


def spans(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` total at most ``limit``. An oversized row gets its own."""
    offsets = np.concatenate([[0], np.cumsum(sizes + 1, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, int(end))
        start = int(end)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield a partition's ``doc_id`` and ``text`` in slices, treating null texts as empty."""
    for batch in batches:
        for span in spans(byte_lengths(batch["text"])):
            yield batch["doc_id"][span], batch["text"][span].fill_null("")
    release_buffers()


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF, treating null texts as empty."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in spans(byte_lengths(texts)):
                yield func(texts[span].fill_null(""))
        release_buffers()

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(apply_to_slices, return_type)(column.cast("string"))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def broadcast_cached_factory(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast ``factory``. Each Python worker calls it once and caches the result across tasks.

    Intended for tokenizers and their caches, which are slow to initialize and can be reused
    without affecting results.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "result" not in cache:
            # Free objects that this worker built for an earlier job.
            gc.collect()
            cache["result"] = pickle.loads(cache["build"])()
        return cache["result"]

    return get_or_create
