"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Texts are represented by binary indicator features of their hashed n-grams. Each feature is scaled
by its log-count ratio between good and bad documents, and a linear model with hinge loss is fitted
to the result by dual coordinate descent (Hsieh et al., 2008).

There are two feature families: word n-grams and word-shape n-grams, which generalise to words not
seen in training. Each family is L2-normalised per text, so long texts do not get extreme scores.

The model is fitted on a bounded sample of the labelled rows. Scoring is one pass without a shuffle.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from creditloom.llm.sampling import bounded_sample
from creditloom.llm.tasks import to_list_array, map_text_slices, release_buffers
from creditloom.llm.words import (
    TokenizedTexts,
    offsets_from_sizes,
    combine_hashes,
    flatten_to_bytes,
    split_words,
    segment_sums,
)
from creditloom.settings import SEED

# Each of the two feature families is hashed into 2**19 buckets.
FAMILY_BITS = 19
NUM_INDICATORS = 2 << FAMILY_BITS
LONGEST_WORD_GRAM, LONGEST_SHAPE_GRAM = 2, 3

# A word shape is a bitmask: which of these classes occur, and whether it repeats the previous word.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"-()[]",
    "#*$%&<>=+~^{}",
    "|/\\_@",
)

# Maps a margin of 1, the hinge loss target, to a score of about 0.95.
MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model: a bias and one weight per feature, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_fit_rows: int = 10_000,
        cost: float = 1.0,
    ) -> "QualityClassifier":
        """Train on ``text`` in ``docs`` and the 0/1 ``quality`` in ``labels``, joined on ``doc_id``.

        At most ``max_fit_rows`` labelled documents are sampled by hash. Null and unmatched labels
        are ignored. Ids are deduplicated by taking the minimum label and the maximum text.
        With no examples every score is 0.5; with only one class, scores are biased toward it.
        """
        valid_labels_df = labels.filter(
            col("doc_id").isNotNull() & col("quality").isin(0, 1)
        )
        sample_df = bounded_sample(
            valid_labels_df.select("doc_id", "quality"), max_fit_rows
        )
        train_df = (
            docs.select("doc_id", "text")
            .join(broadcast(sample_df), "doc_id")
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("text").alias("text"))
            .withColumn("text", map_text_slices(_indicator_lists, "array<int>", "text"))
        )
        weights, bias = _fit_svm(train_df.toArrow(), cost)
        release_buffers()
        return cls(weights, bias)

    def score(self, text: Column | str) -> Column:
        """Score text from 0 (bad) to 1 (good). Null or empty text is scored on the bias alone."""

        def score_batch(texts: pa.Array) -> pa.Array:
            indices, offsets = extract_indicators(texts)
            margins = segment_sums(
                self.weights[indices] * _l2_norm_scales(indices, offsets), offsets
            )
            return pa.array(
                0.5 + 0.5 * np.tanh(MARGIN_SCALE / 2 * (margins + self.bias))
            )

        return map_text_slices(score_batch, "double", text)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5)."""
        scored_df = docs.select("doc_id", self.score("text").alias("score"))
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that are predicted to be good."""
        return docs.filter(self.score("text") >= 0.5)


def extract_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a flat array with per-text offsets."""
    words = split_words(texts)
    text_ids = words.owners()
    hashes = words.hashes()
    key_chunks = []
    families = [
        (hashes, LONGEST_WORD_GRAM),
        (_compute_word_shapes(words, text_ids), LONGEST_SHAPE_GRAM),
    ]
    for family, (tokens, max_n) in enumerate(families):
        base_keys = text_ids * NUM_INDICATORS + (family << FAMILY_BITS)
        ngrams = np.ones_like(tokens)
        for shift in range(min(max_n, len(tokens))):
            starts = slice(len(tokens) - shift)
            ngrams = combine_hashes(ngrams[starts], tokens[shift:])
            keys = base_keys[starts] + (ngrams >> 64 - FAMILY_BITS).view(np.int64)
            key_chunks.append(keys[text_ids[starts] == text_ids[shift:]])
    sorted_keys = np.sort(np.concatenate([np.empty(0, np.int64), *key_chunks]))
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) * NUM_INDICATORS)
    return (distinct_keys & NUM_INDICATORS - 1).astype(np.int32), offsets


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's document frequency in good versus bad examples.

    Both frequencies are smoothed by the same amount, one example of the minority class, so an
    unseen feature gets 0 regardless of class imbalance.
    """
    counts = np.zeros((2, NUM_INDICATORS), np.float32)
    class_sizes = np.ones((2, 1), np.float32)
    for row, label in zip(rows, labels, strict=True):
        counts[int(label > 0), row] += 1
        class_sizes[int(label > 0)] += 1
    bad_freq, good_freq = counts / class_sizes + 1 / class_sizes.min()
    return np.log(good_freq / bad_freq)


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias minimising half their squared norm plus ``cost`` times the hinge loss.

    Example ``i`` has ``values[i]`` at the feature indices ``rows[i]``. Each step solves exactly for
    one example's dual variable, until no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(SEED)
    for _ in range(max_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            row, value, label, dual = rows[i], values[i], labels[i], duals[i]
            gradient = label * (weights.take(row) @ value + bias) - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0), cost)
            if step := (duals[i] - dual) * label:
                weights[row] += step * value
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights, float(bias)


def _fit_svm(examples: pa.Table, cost: float) -> tuple[np.ndarray, float]:
    """Fit the weights and bias on ``examples``, sorted by ``doc_id``."""
    order = np.argsort(examples["doc_id"].to_numpy())
    unsorted_rows = [row.values.to_numpy() for row in examples["text"]]
    rows = [unsorted_rows[i] for i in order]
    labels = 2.0 * examples["quality"].to_numpy()[order] - 1
    ratios = log_count_ratios(rows, labels)
    # Use one large buffer: unlike thousands of small ones, it is returned to the OS when freed.
    offsets = offsets_from_sizes(list(map(len, rows)))
    buffer = np.empty(offsets[-1], np.float32)
    values = [buffer[start:end] for start, end in pairwise(offsets)]
    for row, value in zip(rows, values, strict=True):
        value[:] = ratios[row] * _l2_norm_scales(row, offsets_from_sizes([len(row)]))
    weights, bias = dual_coordinate_descent(rows, values, labels, NUM_INDICATORS, cost)
    return (weights * ratios).astype(np.float32), bias


def _indicator_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(*extract_indicators(texts))


def _compute_word_shapes(words: TokenizedTexts, text_ids: np.ndarray) -> np.ndarray:
    class_masks = np.zeros(256, np.uint16)
    for bit, characters in enumerate(CHARACTER_CLASSES, 1):
        class_masks[list(characters.encode())] = 1 << bit
    word_bytes, offsets = flatten_to_bytes(words.distinct)
    shapes = np.bitwise_or.reduceat(class_masks[word_bytes], offsets[:-1])[
        words.numbers
    ]
    shapes[1:] |= (np.diff(words.numbers) == 0) & (np.diff(text_ids) == 0)
    return shapes.astype(np.uint64)


def _l2_norm_scales(indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``1 / sqrt(n)`` per feature, where n is its text's feature count in that family."""
    shape_counts = segment_sums(indices >> FAMILY_BITS, offsets)
    family_sizes = np.column_stack(
        [np.diff(offsets) - shape_counts, shape_counts]
    ).ravel()
    return np.repeat(
        np.maximum(family_sizes, 1).astype(np.float32) ** -0.5, family_sizes
    )
