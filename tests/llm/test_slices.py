"""Tests that a task's result for each text is independent of the other texts in its batch slice."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import quality_classifier, quality_rules
from creditloom.llm.byte_pairs import DEFAULT_TOKENIZER, DocumentEncoder
from creditloom.llm.main_text import BlockLabeller
from creditloom.llm.order_minhash import OrderMinHash
from creditloom.llm.piece_codec import PieceCodec
from creditloom.llm.tasks import spans
from creditloom.llm.token_counts import TokenCounter
from creditloom.llm.unigram import DEFAULT_MODEL, UnigramModel
from creditloom.llm.vocabularies import read_vocabulary
from tests.llm.corpora import FRAGMENTS, generate_text

TEXTS = [
    "",
    "",
    " ",
    "a",
    "a b",
    "\n",
    "a a a a",
    generate_text(1, 70),
    "".join(FRAGMENTS),
    "é",
    "",
]


@cache
def model():
    return UnigramModel(read_vocabulary(None, DEFAULT_MODEL))


def byte_pair_ids():
    encoder = DocumentEncoder(read_vocabulary(None, DEFAULT_TOKENIZER), end_id=0)
    return lambda texts: pa.array(encoder.encode(texts))


def piece_round_trip():
    codec = PieceCodec(model())
    return lambda texts: codec.decode(codec.encode(texts))


COMPUTATIONS = {
    "byte pair ids": byte_pair_ids,
    "piece round trip": piece_round_trip,
    "token counts": lambda: TokenCounter(model()).count,
    "rule counts": lambda: quality_rules._compute_text_counts,
    "indicators": lambda: quality_classifier._indicator_lists,
    "buckets": lambda: OrderMinHash().buckets,
    "k-mers": lambda: OrderMinHash().kmers,
    "alignment": lambda: lambda texts: OrderMinHash().are_similar(texts, texts),
    "main text": lambda: BlockLabeller.fit_to([], layouts=8).main_texts,
}


@pytest.mark.parametrize("name", COMPUTATIONS)
def test_batch_results_match_single_text_results(name):
    compute = COMPUTATIONS[name]()
    texts = pa.array(TEXTS)
    expected = [compute(texts[i : i + 1])[0].as_py() for i in range(len(texts))]
    assert compute(texts).to_pylist() == expected


def test_slice_by_size_bounds_slices_without_splitting_texts():
    slices = spans(np.array([3, 4, 50, 0, 0, 9]), limit=10)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]
