"""Tests for byte-level BPE encoding and the token store's shared-dictionary compression."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis.strategies import lists

from creditloom.llm import jobs
from creditloom.llm.byte_pairs import DEFAULT_TOKENIZER, DocumentEncoder
from creditloom.llm.token_store import TokenStore
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    reference_token_ids,
    read_corpus_rows,
)
from tests.support import sort_rows, collect_sorted_rows, session_settings


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(read_vocabulary(None, DEFAULT_TOKENIZER), end_id=0)


@pytest.fixture(scope="module")
def written(spark, sample_corpus, tmp_path_factory):
    """Write a multi-shard token store and return its directory and the job's output rows."""
    store_dir = tmp_path_factory.mktemp("token store")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return store_dir, collect_sorted_rows(
            jobs.stored_token_ids(spark, sample_corpus, output=str(store_dir))
        )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(texts=lists(edge_case_texts, min_size=1, max_size=5))
def test_per_word_encoding_matches_whole_text_encoding(encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert actual == [reference_token_ids(text, 0) for text in texts]


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        DocumentEncoder(read_vocabulary(None, "word_bpe_49k.json"), end_id=0)


def test_corpus_round_trips_with_token_offsets(sample_corpus, written):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_corpus_rows(sample_corpus, "documents", "doc_id", "text")
    ):
        ids = np.array(reference_token_ids(text, 0), TOKEN_ID_DTYPE)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert written[1] == expected


def test_frames_are_ordered_by_doc_id_and_dictionary_improves_compression(
    spark, written
):
    store_dir, _ = written
    store = TokenStore.open(spark, store_dir)
    locations = [row[3:] for row in collect_sorted_rows(store.index())]
    assert (
        locations == sorted(locations) and len({shard for shard, *_ in locations}) > 1
    )
    shards = {file.name: file.read_bytes() for file in (store_dir / "shards").iterdir()}
    frames = [
        shards[shard][offset : offset + length] for shard, offset, length in locations
    ]
    assert b"".join(frames) == b"".join(
        content for _, content in sorted(shards.items())
    )
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    ).decompress
    size_without_dictionary = sum(
        len(zstandard.compress(decompress(frame))) for frame in frames
    )
    assert sum(map(len, frames)) < 0.9 * size_without_dictionary


def test_reads_selected_documents_and_ignores_orphaned_shards(
    spark, odd_docs, tmp_path
):
    store = TokenStore.write(odd_docs, str(tmp_path))
    (tmp_path / "shards" / "0000000-lost.zst").write_bytes(
        b"left by a task that was lost"
    )
    rows = collect_sorted_rows(
        store.read(store.index().filter("doc_id IN (1, 4)")).select("ids")
    )
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for (ids,) in rows] == [
        [0],
        reference_token_ids("one", 0),
    ]


def test_edge_case_rows_are_stored_in_doc_id_order_with_nulls_last(odd_docs, tmp_path):
    store = TokenStore.write(odd_docs, str(tmp_path), end_id=70_000)
    doc_ids, offsets, token_buffers = zip(
        *collect_sorted_rows(store.read()), strict=True
    )
    expected = [
        reference_token_ids(text, 70_000) for _, text in sort_rows(EDGE_CASE_ROWS)
    ]
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_rows(EDGE_CASE_ROWS)]
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in token_buffers
    ] == expected
    assert list(offsets) == [0, *accumulate(map(len, expected[:-1]))]


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    duplicates_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "7 AS doc_id", "'one' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = TokenStore.write(duplicates_df, str(tmp_path))
    assert (
        max(
            count
            for _, count in collect_sorted_rows(store.index().groupBy("shard").count())
        )
        <= 300
    )
    ids = np.array(reference_token_ids("one", 0), TOKEN_ID_DTYPE)
    assert collect_sorted_rows(store.read()) == [
        (7, i * len(ids), ids.tobytes()) for i in range(800)
    ]


def test_store_allows_empty_input_but_rejects_overwrite_and_dictionary_mismatch(
    spark, no_docs, tmp_path
):
    assert collect_sorted_rows(TokenStore.write(no_docs, str(tmp_path)).read()) == []
    with pytest.raises(FileExistsError):
        TokenStore.write(no_docs, str(tmp_path))
    # Deliberately corrupt the compression dictionary.
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="does not match"):
        TokenStore.open(spark, str(tmp_path))
