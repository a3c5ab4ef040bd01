"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its partition and keeps a fixed number of windows (bins) open. A document goes
into the tightest-fitting window; if none has space, the fullest is emitted and a new one opened. A
document is split only if it is longer than a sequence. Only the windows still open at the end are
shuffled: they are hash-partitioned into pools of about that same number of windows, and each pool
is repacked using best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.byte_pairs import broadcast_encoder
from creditloom.llm.tasks import document_slices
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE
from creditloom.storage.scratch import materialize

# A sequence id combines a partition or pool id, a flag bit that is set for pools, and a counter.
_MERGED_FLAG = 1 << 39
_PARTITION_SHIFT = 40

_ROWS_PER_BATCH = 1024
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at index ``start``."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield each window as it closes, and whether it was still open at the end of the input."""
    windows_by_space: list[tuple[int, int, list[Piece]]] = []
    window_ids = count()
    for piece in pieces:
        best_index = bisect_left(windows_by_space, (piece.length,))
        fits = best_index < len(windows_by_space)
        free_space, window_id, window = (
            windows_by_space.pop(best_index)
            if fits
            else (capacity, next(window_ids), [])
        )
        window.append(piece)
        if free_space == piece.length:
            yield window, False
            continue
        if len(windows_by_space) == open_windows:
            yield windows_by_space.pop(0)[2], False
        insort(windows_by_space, (free_space - piece.length, window_id, window))
    for _, _, window in windows_by_space:
        yield window, True


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 1,
    sequence_length: int = 2048,
    open_windows: int = 256,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    The other columns are the fields of :class:`Piece`; ``ids`` holds little-endian unsigned 32-bit
    integers. Every token of every row is in exactly one piece, and a null or empty text encodes to
    just ``end_id``. Sequence ids are unique but not consecutive. Which documents share a sequence
    depends on input order; the result is materialized, so it is the same on every read.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, texts in document_slices(batches):
            for doc_id, ids in zip(
                doc_ids.to_pylist(), get_encoder().encode(texts), strict=True
            ):
                for start in range(0, len(ids), sequence_length):
                    chunk = ids[start : start + sequence_length]
                    yield Piece(doc_id, start, len(chunk), chunk.tobytes(), len(ids))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        return _to_record_batches(
            pack_best_fit(iter_pieces(batches), sequence_length, open_windows), first_id
        )

    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    packed = materialize(
        docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )
    leftovers = packed.where("is_leftover")
    num_pools = max(
        1, math.ceil(leftovers.where(col("offset") == 0).count() / open_windows)
    )
    by_pool = leftovers.groupBy(
        pmod(xxhash64("sequence_id"), lit(num_pools)).alias("pool")
    )
    repacked = by_pool.applyInArrow(
        lambda key, pieces: _repack(key[0].as_py(), pieces, sequence_length),
        packed.schema,
    )
    return packed.where("NOT is_leftover").unionByName(repacked).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``. ``offsets`` holds each piece's
    start position, for attention masks. ``ids`` is padded to the sequence length, unless
    ``n_tokens`` is a power of two and so fits a batch of shorter sequences.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    padding = pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    padded_ids = rpad("ids", sequence_length * TOKEN_ID_DTYPE.itemsize, lit(padding))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _repack(pool_id: int, leftovers: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool of leftovers using best-fit decreasing, if that reduces the sequence count."""
    original_count = len(leftovers["sequence_id"].unique())
    sort_keys = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    columns = leftovers.sort_by(sort_keys).select(Piece._fields).to_pydict().values()
    windows = list(pack_best_fit(map(Piece, *columns), capacity, original_count))
    if len(windows) >= original_count:
        return leftovers.select(_PIECE_SCHEMA.names)
    first_id = pool_id << _PARTITION_SHIFT | _MERGED_FLAG
    return pa.Table.from_batches(_to_record_batches(windows, first_id), _PIECE_SCHEMA)


def _to_record_batches(
    windows: Iterable[tuple[list[Piece], bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, (window, is_leftover) in enumerate(windows, first_id):
            offset = 0
            for piece in window:
                yield *piece, sequence_id, offset, is_leftover
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch, strict=True)), _PIECE_SCHEMA)
