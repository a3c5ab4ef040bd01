"""Tokenize and dictionary-encode text slices so that each distinct word is processed once."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Odd constants from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a slice of texts.

    Text ``i`` consists of the ``distinct`` words at indices ``numbers[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids_from_offsets(self.bounds)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, one value per distinct word, over the words of each text."""
        return segment_sums(np.asarray(word_values)[self.numbers], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        return hash_strings(pc.utf8_lower(self.distinct))[self.numbers]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    words = pc.ascii_split_whitespace(texts)
    return _dictionary_encode(words, pc.not_equal(words.flatten(), ""))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts on line feeds, dropping blank lines and leaving the rest untrimmed."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines, pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    )


def split_pre_tokens(texts: pa.Array, can_split: np.ndarray) -> TokenizedTexts:
    """Split texts between adjacent bytes wherever ``can_split[first, second]`` is true.

    The split is lossless: concatenating a text's pre-tokens restores it. Texts are never split
    after a non-ASCII character that may be whitespace.
    """
    content, text_offsets = flatten_to_bytes(texts)
    byte_pairs = content[:-1].astype(np.uint16) << 8 | content[1:]
    end_indices = np.flatnonzero(can_split.ravel().take(byte_pairs))
    is_wide_space = (content[end_indices] >= 0x80) & np.isin(
        content[end_indices - 1], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[end_indices[~is_wide_space] + 1] = is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array_from_bytes(content, token_offsets).dictionary_encode()
    indices = encoded.indices.to_numpy()
    return TokenizedTexts(
        encoded.dictionary, indices, np.searchsorted(token_offsets, text_offsets)
    )


def build_byte_adjacency_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that are adjacent in any of ``tokens``."""
    table = np.zeros((256, 256), bool)
    for first, second in {pair for token in tokens for pair in pairwise(token)}:
        table[first, second] = True
    return table


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, content = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``content`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(content.itemsize)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` as long or double. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN_RATIO + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def _dictionary_encode(tokens: pa.ListArray, mask: pa.BooleanArray) -> TokenizedTexts:
    encoded = tokens.flatten().filter(mask).dictionary_encode()
    offsets = offsets_from_sizes(np.asarray(mask))[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
