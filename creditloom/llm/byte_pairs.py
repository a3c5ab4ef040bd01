"""Byte-level BPE encoding with the ``tokenizers`` library, cached per distinct word."""

import os
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from creditloom.llm.memo import MemoCache
from creditloom.llm.tasks import byte_lengths, broadcast_cached_factory, spans
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE, read_vocabulary
from creditloom.llm.words import (
    build_byte_adjacency_table,
    offsets_from_sizes,
    binary_array_from_bytes,
    split_pre_tokens,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer throughput peaks at about this many bytes of pre-tokens per call.
_BYTES_PER_CALL = 2048


class DocumentEncoder:
    """Encodes each text to token ids without adding special tokens, then appends ``end_id``.

    As in ``tokenizers``, a special token that appears literally in a text gets its own id.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int):
        # A Spark task gets one core, but the library would start a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_byte_level_tokenizer(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_tokens = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        tokens = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        tokens |= special_tokens
        self._token_bytes = np.array(
            [len(tokens.get(i, "")) for i in range(max(tokens) + 1)]
        )
        self._may_cut = _build_word_boundary_table() & ~build_byte_adjacency_table(
            special_tokens.values()
        )
        self._memo = MemoCache(self._library_ids)
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        ids, offsets = self._memo.joined(
            split_pre_tokens(texts, self._may_cut), TOKEN_ID_DTYPE
        )
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(texts)))

    def _library_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens in batches, then split the ids per pre-token using byte offsets."""
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        sizes = byte_lengths(pre_tokens)
        words = (
            pre_tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = (encode([words[span]])[0] for span in spans(sizes, _BYTES_PER_CALL))
        ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        )
        return binary_array_from_bytes(
            ids,
            np.searchsorted(
                offsets_from_sizes(self._token_bytes[ids]), offsets_from_sizes(sizes)
            ),
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a factory that gives tasks their worker's cached encoder for ``tokenizer_path``."""
    tokenizer_json = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    return broadcast_cached_factory(
        spark, partial(DocumentEncoder, tokenizer_json, end_id)
    )


def get_max_token_id(tokenizer_path: str | None) -> int:
    """Return the largest token id of the tokenizer at ``tokenizer_path``."""
    tokenizer_json = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    return max(_load_byte_level_tokenizer(tokenizer_json).get_vocab().values())


def _load_byte_level_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text as it is are supported."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pattern splits in any context."""
    table = np.zeros((256, 256), bool)
    table[ord("!") :, list(b" \n")] = True
    alphanumeric = (string.ascii_letters + string.digits).encode()
    table[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
    return table
