"""Tests for trie-based token counting and streaming Viterbi encoding and decoding."""

import random
import struct
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis.strategies import lists
from sentencepiece import SentencePieceProcessor

from creditloom.llm import piece_codec, token_counts
from creditloom.llm.memo import MemoCache
from creditloom.llm.piece_codec import PieceCodec, streaming_viterbi
from creditloom.llm.token_counts import ScoredTrie, TokenCounter
from creditloom.llm.unigram import DEFAULT_MODEL, SPACE_MARK, UnigramModel
from creditloom.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    generate_text,
    read_corpus_rows,
)
from tests.support import collect_by_key, create_df, sort_rows, collect_sorted_rows


def unigram_model_file(
    piece_scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Build a SentencePiece unigram model serialized as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(text, score, 1) for text, score in piece_scores.items()]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00")
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL))


@pytest.fixture(scope="module")
def model():
    return UnigramModel(read_vocabulary(None, DEFAULT_MODEL))


@pytest.fixture(scope="module")
def unigram(library):
    """Return a reference processor, codec and counter for the public vocabulary with random scores."""
    rng = random.Random(1)
    scores = {
        library.id_to_piece(piece_id): -rng.uniform(2, 12)
        for piece_id in range(259, 32_000)
    }
    model_proto = unigram_model_file(scores)
    unigram_model = UnigramModel(model_proto)
    return (
        SentencePieceProcessor(model_proto=model_proto),
        PieceCodec(unigram_model),
        TokenCounter(unigram_model),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(texts=lists(edge_case_texts, min_size=1, max_size=5))
def test_unigram_model_matches_sentencepiece(unigram, texts):
    processor, codec, counter = unigram
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts
    texts = [text.replace(SPACE_MARK, "") for text in texts]
    expected = processor.encode(texts, num_threads=1)
    actual = codec.encode(pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces tie on score, and SentencePiece's rounding breaks the tie.
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    assert counter.count(pa.array(texts)).field("n_tokens").to_pylist() == list(
        map(len, expected)
    )


def whole_text_viterbi(model, text):
    best_paths = {0: (0, [])}
    for position, (length, score, piece_id) in model.lattice(text):
        path_score, ids = best_paths[position + 1 - length]
        if (
            position + 1 not in best_paths
            or path_score + score > best_paths[position + 1][0]
        ):
            best_paths[position + 1] = path_score + score, [*ids, piece_id]
    return best_paths[len(text)][1]


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1, 400),
        generate_text(2, 400).replace(" ", ""),
        "-" * 1001,
        "ab" * 500 + " " * 333,
        "漢字" * 99,
    ],
    ids=["prose", "unspaced", "dashes", "periodic", "ideographs"],
)
def test_streaming_viterbi_matches_whole_text_viterbi(model, text):
    chunks = streaming_viterbi(model.lattice(f" {text}".encode()), model.longest_piece)
    expected = whole_text_viterbi(model, f" {text}".encode())
    assert (
        list(chain(*chunks))
        == expected
        == PieceCodec(model).encode(pa.array([text]))[0].as_py()
    )


def test_streaming_viterbi_emits_ids_in_bounded_chunks(model):
    text = generate_text(3, 5_000).replace(" ", "").encode()
    chunks = list(streaming_viterbi(model.lattice(text), model.longest_piece))
    assert max(map(len, chunks)) <= 2 * model.longest_piece < len(chunks)


def test_trie_reuses_shared_prefixes(model):
    trie = ScoredTrie(model)
    results = [
        trie.insert(word) for word in (b" international", b" internet", b" inter")
    ]
    assert len(trie) == len(" international") + len("et")
    assert results[1:] == [
        ScoredTrie(model).insert(word) for word in (b" internet", b" inter")
    ]


def test_memo_cache_returns_correct_results_after_eviction():
    cache = MemoCache(
        lambda keys: pa.array([key[::-1] for key in keys.to_pylist()]), max_entries=64
    )
    for seed in range(30):
        keys = list(set(generate_text(seed, 5 * seed + 1).encode().split()))
        assert cache.results(pa.array(keys)).to_pylist() == [key[::-1] for key in keys]


def test_sentencepiece_decodes_encoded_corpus(library, model, sample_corpus):
    texts = [text for (text,) in read_corpus_rows(sample_corpus, "documents", "text")]
    assert (
        library.decode(PieceCodec(model).encode(pa.array(texts)).to_pylist()) == texts
    )


def test_edge_case_rows_round_trip_with_consistent_token_counts(odd_docs):
    encoded_df = piece_codec.encode(odd_docs)
    expected = sort_rows((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert collect_sorted_rows(piece_codec.decode(encoded_df)) == expected
    encoded_rows = collect_sorted_rows(encoded_df)
    assert all(
        count == len(ids) and is_exact for _, ids, count, is_exact in encoded_rows
    )
    count_rows = collect_sorted_rows(token_counts.count_tokens(odd_docs))
    assert [row[:2] for row in count_rows] == [
        (doc_id, count) for doc_id, _, count, _ in encoded_rows
    ]
    assert (1, 0, 0.0) in count_rows


def test_aggregated_token_counts_include_null_group(spark):
    rows = [("a", "the"), ("a", None), (None, "the the")]
    docs_df = create_df(spark, "counts string, text string", rows).coalesce(1)
    assert collect_by_key(token_counts.aggregate_token_counts(docs_df, "counts")) == {
        "a": (2, 1),
        None: (1, 2),
    }


def test_decode_handles_missing_control_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 272, 2]),
        (4, [None, -1, 10**9]),
        (5, [3 + 0xFF]),
    ]
    decoded_df = piece_codec.decode(
        create_df(spark, "doc_id long, ids array<int>", rows).coalesce(1)
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        "",
        "",
        "the",
        "\ufffd" * 3,
        "\ufffd",
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert collect_sorted_rows(piece_codec.decode(piece_codec.encode(no_docs))) == []
    assert collect_sorted_rows(token_counts.count_tokens(no_docs)) == []


def test_unsupported_or_missing_model_raises(monkeypatch):
    with pytest.raises(ValueError, match="byte fallback"):
        UnigramModel(unigram_model_file({"a": -1.5}, byte_fallback=False))
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(FileNotFoundError, match=TOKENIZER_DIR_ENV_VAR):
        read_vocabulary(None, DEFAULT_MODEL)
