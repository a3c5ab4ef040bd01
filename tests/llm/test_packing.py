"""Tests for bounded-space online sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from creditloom.llm.packing import (
    Piece,
    pack_best_fit,
    pack_documents,
    assemble_sequences,
)
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_rows


def pack_lengths(lengths, open_windows):
    pieces = (Piece(0, 0, length, b"", length) for length in lengths)
    windows = pack_best_fit(pieces, 10, open_windows)
    return [
        ([piece.length for piece in window], is_leftover)
        for window, is_leftover in windows
    ]


def check_sequence_fill(pieces, rows, capacity):
    """Assert that the pieces pack exactly the tokens of ``rows`` contiguously; return the fill ratio."""
    expected = []
    spans_by_sequence = defaultdict(list)
    for doc_id, text in rows:
        token_ids = np.array(reference_token_ids(text, 1), TOKEN_ID_DTYPE)
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            expected.append(
                (doc_id, start, len(chunk), chunk.tobytes(), len(token_ids))
            )
    assert [piece[:5] for piece in pieces] == sort_rows(expected)
    for _, _, length, _, _, sequence_id, offset in pieces:
        spans_by_sequence[sequence_id].append((offset, length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return sum(piece[2] for piece in pieces) / len(spans_by_sequence) / capacity


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    assert pack_lengths([5, 7, 2, 6, 10, 4], open_windows=2) == [
        ([7, 2], False),
        ([10], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_respects_open_window_limit():
    lengths = random.Random(1).choices(range(1, 11), k=500)
    windows = pack_lengths(lengths, open_windows=3)
    assert sum(is_leftover for _, is_leftover in windows) <= 3
    assert sorted(length for window, _ in windows for length in window) == sorted(
        lengths
    )


def test_packs_every_token_of_edge_case_rows_exactly_once(odd_docs):
    assert (
        check_sequence_fill(
            collect_sorted_rows(pack_documents(odd_docs)), EDGE_CASE_ROWS, 2048
        )
        > 0.95
    )


def test_merges_leftover_windows_across_partitions(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(72)]
    pieces = collect_sorted_rows(
        pack_documents(
            create_documents_df(spark, rows).repartition(18), sequence_length=100
        )
    )
    assert check_sequence_fill(pieces, rows, 100) > 0.93
    multi_pool_df = pack_documents(
        create_documents_df(spark, rows).repartition(6), None, 1, 100, open_windows=4
    )
    assert check_sequence_fill(collect_sorted_rows(multi_pool_df), rows, 100) > 0.8


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(1, " a" * 7), (2, " b" * 5), (3, " c" * 3)]
    pieces_df = pack_documents(
        create_documents_df(spark, rows).coalesce(1), sequence_length=11
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, sequence_length=11, pad_id=9).drop("sequence_id")
    )
    a, b, c = (reference_token_ids(text, 1) for _, text in rows)
    assert [
        (*row[:2], np.frombuffer(row[2], TOKEN_ID_DTYPE).tolist()) for row in sequences
    ] == [
        (8, [0], a),
        (10, [0, 6], [*b, *c, 9]),
    ]


def test_empty_input_produces_no_pieces(no_docs):
    assert collect_sorted_rows(assemble_sequences(pack_documents(no_docs))) == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(no_docs, open_windows=0)
