"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and whole-file compression prevents random access.
A dictionary trained on serialized id arrays lets each document be a separate frame while still
compressing well. A store is a directory containing:

- ``dictionary.zdict``: the compression dictionary.
- ``shards/*.zst``: one frame of little-endian ids per document. Shard names and frames are ordered
  by ``doc_id``.
- ``index/``: Parquet with each document's ``doc_id``, ``start`` (global token offset),
  ``n_tokens``, ``shard``, ``byte_offset`` and ``byte_length``.
- ``manifest.json``: the id dtype and the dictionary's SHA-256. It is written last.

Each task attempt writes uniquely named shards, and only those referenced by the index are read.
The index uses Spark's commit protocol, so a lost executor leaves at most an orphan file.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    spark_partition_id,
    xxhash64,
)

from creditloom.llm.byte_pairs import get_max_token_id, broadcast_encoder
from creditloom.llm.sampling import bounded_sample
from creditloom.llm.tasks import document_slices, map_text_slices, spans
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE
from creditloom.llm.words import offsets_from_sizes
from creditloom.storage.files import qualify_path
from creditloom.storage.scratch import materialize

# Maximum document length, in characters, for dictionary training. Longer documents barely benefit.
SHORT_DOCUMENT_THRESHOLD = 16_384

_LOCATION_SCHEMA = "n_tokens long, shard string, byte_offset long, byte_length long"

Serializer = Callable[[pa.Array], list[bytes]]


@dataclass(frozen=True)
class TokenStore:
    """A complete store in ``folder``, on an Arrow-supported file system shared by all executors."""

    spark: SparkSession
    folder: str
    id_type: str
    dictionary: bytes

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: str | None = None,
        end_id: int = 0,
        max_fit_rows: int = 2_000,
        dictionary_bytes: int = 112_640,
        level: int = 3,
    ) -> "TokenStore":
        """Encode each ``text``, append ``end_id``, and write the ids to a new store in ``folder``.

        The dictionary is trained on at most ``max_fit_rows`` documents, which affects only file
        size. It is empty if there are too few samples to train on. A null or empty text encodes to
        just ``end_id``. Rows are ordered by ``doc_id``, nulls last, with ties broken by text hash.
        """
        spark = docs.sparkSession
        folder = str(folder).rstrip("/")
        uri = qualify_path(spark, folder)
        file_system, root = _resolve_file_system(uri)
        if (
            file_system.get_file_info(f"{root}/dictionary.zdict").type
            != FileType.NotFound
        ):
            raise FileExistsError(
                f"{folder} already holds a token store, or part of one."
            )
        id_type = "<u2" if max(get_max_token_id(tokenizer), end_id) < 2**16 else "<u4"
        get_encoder = broadcast_encoder(spark, tokenizer, end_id)

        def serialize(texts: pa.Array) -> list[bytes]:
            return [
                ids.astype(id_type).tobytes() for ids in get_encoder().encode(texts)
            ]

        docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        dictionary = _train_dictionary(
            bounded_sample(docs, max_fit_rows), serialize, dictionary_bytes
        )
        file_system.create_dir(f"{root}/shards")
        _write_file(uri, "dictionary.zdict", dictionary)
        index_df = _write_shards(docs, uri, serialize, id_type, dictionary, level)
        _with_start_offsets(materialize(index_df)).write.parquet(f"{folder}/index")
        manifest = {
            "id_type": id_type,
            "end_id": end_id,
            "dictionary_sha256": _hash_dictionary(dictionary),
        }
        _write_file(uri, "manifest.json", json.dumps(manifest, indent=2).encode())
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open an existing store, raising ``ValueError`` on a dictionary checksum mismatch."""
        folder = str(folder).rstrip("/")
        uri = qualify_path(spark, folder)
        manifest = json.loads(_read_file(uri, "manifest.json"))
        dictionary = _read_file(uri, "dictionary.zdict")
        if _hash_dictionary(dictionary) != manifest["dictionary_sha256"]:
            raise ValueError(f"The dictionary in {folder} does not match its manifest.")
        return cls(spark, folder, manifest["id_type"], dictionary)

    def index(self) -> DataFrame:
        """Return the document index. Filter it and pass it to :meth:`read` to load a subset."""
        schema = f"doc_id long, start long, {_LOCATION_SCHEMA}"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for all documents or the given index ``entries``.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers. Only the requested
        frames are fetched, and adjacent frames are coalesced into a single request.
        """
        uri = qualify_path(self.spark, self.folder)
        id_type = self.id_type
        dictionary = self.dictionary

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                for span in spans(
                    batch["byte_length"].to_numpy() + batch["n_tokens"].to_numpy()
                ):
                    payloads = map(
                        decompressor.decompress, _read_frames(uri, batch[span])
                    )
                    ids = [
                        np.frombuffer(raw, id_type).astype(TOKEN_ID_DTYPE).tobytes()
                        for raw in payloads
                    ]
                    metadata = batch[span].select(["doc_id", "start"])
                    yield metadata.append_column("ids", pa.array(ids, pa.binary()))

        # The index is much smaller than the shards, so its size is a poor guide to parallelism.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        entries = self.index() if entries is None else entries
        sorted_df = entries.repartitionByRange(
            num_partitions, "start"
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(
            read_partition, "doc_id long, start long, ids binary"
        )


def _train_dictionary(
    sample_df: DataFrame, serialize: Serializer, dictionary_bytes: int
) -> bytes:
    serialized = map_text_slices(
        lambda texts: pa.array(serialize(texts)), "binary", "text"
    )
    short_docs = sample_df.filter(length("text") <= SHORT_DOCUMENT_THRESHOLD).select(
        serialized
    )
    samples = sorted(short_docs.toArrow()[0].to_pylist())
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shards(
    docs: DataFrame,
    uri: str,
    serialize: Serializer,
    id_type: str,
    dictionary: bytes,
    level: int,
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return each document's location in its shard."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = document_slices(batches)
        task_context = TaskContext.get()
        tokens_written = 0
        if (first_slice := next(slices, None)) is None:
            return
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        ).compress
        shard = f"{task_context.partitionId():07d}-{task_context.taskAttemptId()}.zst"
        file_system, root = _resolve_file_system(uri)
        with file_system.open_output_stream(
            f"{root}/shards/{shard}", compression=None
        ) as file:
            for doc_ids, texts in chain([first_slice], slices):
                payloads = serialize(texts)
                frames = list(map(compress, payloads))
                token_offsets = (
                    offsets_from_sizes(list(map(len, payloads)))
                    // np.dtype(id_type).itemsize
                )
                byte_offsets = offsets_from_sizes(list(map(len, frames))) + file.tell()
                file.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": tokens_written + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "shard": [shard] * len(frames),
                        "byte_offset": byte_offsets[:-1],
                        "byte_length": np.diff(byte_offsets),
                    }
                )
                tokens_written += token_offsets[-1]

    # Use the source partition as a tiebreaker so duplicate rows can be split across ranges.
    tagged_df = docs.withColumn("origin", spark_partition_id())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_df = tagged_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.mapInArrow(
        write_partition, f"doc_id long, start long, {_LOCATION_SCHEMA}"
    )


def _with_start_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset. The running sum covers only one row per shard."""
    window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shard_sizes = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard", (F.sum("size").over(window) - col("size")).alias("before")
    )
    rebased_df = index_df.join(shard_offsets, "shard").withColumn(
        "start", col("start") + col("before")
    )
    return rebased_df.select(*index_df.columns)


def _read_frames(uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frames for the index ``entries``, coalescing adjacent frames into one read.

    Adjacent frames have the same delta between their file offset and their offset in the
    concatenation of all requested frames.
    """
    offsets = offsets_from_sizes(entries["byte_length"].to_numpy())
    deltas = entries["byte_offset"].to_numpy() - offsets[:-1]
    locations = zip(
        entries["shard"].to_pylist(), deltas, offsets[:-1], offsets[1:], strict=True
    )
    file_system, root = _resolve_file_system(uri)
    for (shard, delta), adjacent_frames in groupby(locations, itemgetter(0, 1)):
        ranges = [(start, end) for _, _, start, end in adjacent_frames]
        range_start, range_end = ranges[0][0], ranges[-1][1]
        with file_system.open_input_file(f"{root}/shards/{shard}") as file:
            content = file.read_at(range_end - range_start, range_start + delta)
        yield from (
            content[start - range_start : end - range_start] for start, end in ranges
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(uri: str, name: str, content: bytes) -> None:
    file_system, root = _resolve_file_system(uri)
    with file_system.open_output_stream(f"{root}/{name}") as file:
        file.write(content)


def _read_file(uri: str, name: str) -> bytes:
    file_system, root = _resolve_file_system(uri)
    with file_system.open_input_stream(f"{root}/{name}") as file:
        return file.read()


def _hash_dictionary(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()
