"""Order MinHash sketches (Marçais et al., 2019) and banded alignment of word sequences.

A text's k-mers are its shingles of consecutive words, each labelled with its occurrence index so
that repeats count. Each hash function samples the few smallest k-mers, which are combined in text
order to form the bucket key. Two texts therefore share a bucket only if they agree in both content
and order, as texts with a small edit distance do.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from creditloom.llm.tasks import to_list_array
from creditloom.llm.words import offsets_from_sizes, combine_hashes, split_words
from creditloom.settings import SEED

# For long texts, hash functions are applied in batches that produce about this many ranks.
_RANKS_PER_BATCH = 2**20

# Number of words compared at a time when extending a match along a diagonal.
_STRIDE = 128

# Up to this many words, a full bit-parallel column is cheaper than one step of banded alignment.
_BIT_PARALLEL_WORDS = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches a text as ``functions`` buckets, each built from its ``sampled`` smallest k-mers.

    Texts in the same order whose k-mers have a Jaccard similarity of ``j`` share a bucket with
    probability ``1 - (1 - j**sampled)**functions``: by default 0.99999 at 0.8, and 0.002 at 0.1.
    Words are split on ASCII whitespace and lowercased before comparison.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sampled: int = 4
    functions: int = 24

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return the LSH bucket keys of each text."""
        rng = np.random.default_rng(SEED)
        multipliers = rng.integers(2**64, size=(self.functions, 1), dtype=np.uint64) | 1
        samples = np.zeros((len(texts), self.functions, self.sampled), np.uint64)
        for sample, shingles in zip(samples, self._shingles(texts), strict=True):
            if len(shingles) <= self.sampled:
                sample[:, : len(shingles)] = shingles
                continue
            kmers = labelled(shingles)
            batch_size = max(1, _RANKS_PER_BATCH // len(shingles))
            for start in range(0, self.functions, batch_size):
                ranks = multipliers[start : start + batch_size] * kmers
                min_indices = np.argpartition(ranks, self.sampled - 1)[
                    :, : self.sampled
                ]
                sample[start : start + batch_size] = shingles[np.sort(min_indices)]
        buckets = multipliers.T
        for position in range(self.sampled):
            buckets = combine_hashes(buckets, samples[:, :, position])
        return to_list_array(
            buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * self.functions
        )

    def kmers(self, texts: pa.Array) -> pa.ListArray:
        """Return all occurrence-labelled k-mers of each text."""
        kmers = list(map(labelled, self._shingles(texts)))
        return to_list_array(
            np.concatenate(kmers).view(np.int64),
            offsets_from_sizes(list(map(len, kmers))),
        )

    def are_similar(self, texts: pa.Array, other_texts: pa.Array) -> pa.BooleanArray:
        """Check each pair for ``1 - word edits / words in the longer text >= similarity``."""
        words = split_words(pa.concat_arrays([texts, other_texts]))
        sequences = np.split(words.hashes(), words.bounds[1:-1])
        results = []
        for left, right in zip(
            sequences[: len(texts)], sequences[len(texts) :], strict=True
        ):
            max_edits = self.allowed_edits(max(len(left), len(right)))
            results.append(is_within_edit_distance(left, right, max_edits))
        return pa.array(results, pa.bool_())

    def allowed_edits(self, length: int) -> int:
        """Return the maximum edits between similar texts when the longer has ``length`` words."""
        return math.floor(round((1 - self.similarity) * length, 6))

    def _shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's hashed shingles in order, padding short texts to one shingle."""
        words = split_words(texts)
        pad_counts = np.maximum(self.shingle_words - words.counts(), 0)
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        shingles = combine_hashes(np.ones_like(hashes), hashes)
        for shift in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], hashes[shift:])
        offsets = offsets_from_sizes(words.counts() + pad_counts)
        ends = offsets[1:] - self.shingle_words + 1
        return [
            shingles[start:end] for start, end in zip(offsets[:-1], ends, strict=True)
        ]


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes distinct by rehashing each repeat with its occurrence index."""
    sorted_hashes = np.sort(hashes)
    repeats = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1
    if not len(repeats):
        return hashes
    occurrences = (
        repeats - np.searchsorted(sorted_hashes, sorted_hashes[repeats])
    ).astype(np.uint64)
    distinct = hashes.copy()
    distinct[np.argsort(hashes, kind="stable")[repeats]] = combine_hashes(
        sorted_hashes[repeats], occurrences
    )
    return distinct


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two hash sequences is at most ``max_edits``.

    A common prefix or suffix, such as shared boilerplate, costs no edits and is stripped first.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    shorter, longer = sorted((left, right), key=len)
    for _ in range(2):
        prefix_len = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    if len(longer) <= max_edits:
        return True
    if len(longer) <= _BIT_PARALLEL_WORDS:
        return _bit_parallel_distance(longer.tolist(), shorter.tolist()) <= max_edits
    return banded_edit_distance(shorter, longer, max_edits) is not None


def _bit_parallel_distance(left: list[int], right: list[int]) -> int:
    """Compute the Levenshtein distance, storing column deltas as bit vectors (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    all_ones = (1 << len(left)) - 1
    vert_pos, vert_neg = all_ones, 0
    for word in right:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | (all_ones ^ (diag_zero | vert_pos))) << 1 | 1
        vert_pos = (
            (vert_pos & diag_zero) << 1 | (all_ones ^ (diag_zero | horiz_pos))
        ) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the Levenshtein distance of two hash sequences, or None if it exceeds ``max_edits``.

    For each edit count, this tracks the farthest row that each diagonal of the alignment can reach
    (Ukkonen, 1985). The band contains only the diagonals from which the end is still reachable.
    """
    left_len = len(left)
    right_len = len(right)
    end_diagonal = len(right) - len(left)
    if abs(end_diagonal) > max_edits:
        return None
    left = np.append(left, np.uint64(0))
    right = np.append(right, np.uint64(1))
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    last_rows = np.minimum(left_len, right_len - diagonals)
    farthest = np.where(diagonals == 0, -1, -2)
    for edits in range(max_edits + 1):
        low = max(-edits, end_diagonal - (max_edits - edits), -left_len) + max_edits + 1
        high = min(edits, end_diagonal + (max_edits - edits), right_len) + max_edits + 2
        replaced_or_deleted = (
            np.maximum(farthest[low:high], farthest[low + 1 : high + 1]) + 1
        )
        rows = np.maximum(replaced_or_deleted, farthest[low - 1 : high - 1])
        rows = np.minimum(rows, last_rows[low:high])
        farthest[low:high] = _advance_to_mismatch(
            left, right, rows, diagonals[low:high]
        )
        if farthest[end_diagonal + max_edits + 1] == left_len:
            return edits
    return None


def _advance_to_mismatch(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance ``rows`` along their diagonals to the next mismatch. End sentinels never match."""
    (active,) = (left[rows] == right[rows + diagonals]).nonzero()
    while len(active):
        left_indices = rows[active, None] + np.arange(_STRIDE + 1)
        right_indices = left_indices + diagonals[active, None]
        stop_mask = left.take(left_indices, mode="clip") != right.take(
            right_indices, mode="clip"
        )
        stop_mask[:, _STRIDE] = True
        steps = stop_mask.argmax(axis=1)
        rows[active] += steps
        active = active[steps == _STRIDE]
    return rows
