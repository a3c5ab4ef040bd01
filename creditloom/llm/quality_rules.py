"""Quality rules combined by weak supervision rather than requiring every rule to pass.

Each rule checks one ratio and votes good, votes bad or abstains. No labels are used:
expectation-maximisation estimates each rule's accuracy on good and bad documents from the rules'
agreement across the corpus. A document is kept if its posterior probability of being good is at
least 0.5, so a single unreliable rule cannot reject it.

Fitting needs only the frequency of each vote pattern, which Spark aggregates. There are at most
``3 ** len(rules)`` patterns, regardless of corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, exp, get, lit, try_divide, when

from creditloom.llm.tasks import map_text_slices, to_struct_array
from creditloom.llm.words import (
    TokenizedTexts,
    flatten_to_bytes,
    split_lines,
    split_words,
    segment_sums,
)
from creditloom.storage.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Base checks: the minimum word count and the maximum percentage of words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

# Smoothing prior: each rule's assumed accuracy, and its weight as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10

# Matches an alphabetic word, optionally surrounded by ordinary prose punctuation.
_PLAIN_WORD = r"""^[("'“«]?\pL[\pL\pM'’-]*[)"”»]?[.,;:?!]?[)"”»]?$"""

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_plain_words",
    "n_short_words",
    "n_upper_words",
    "n_sentence_ends",
    "n_doubled_words",
)


class Rule(NamedTuple):
    """A rule that votes on ``count / per``: good within ``good``, bad outside ``tolerable``."""

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, counts: Column) -> Column:
        """Vote on a document's :func:`text_counts`, abstaining if the ratio is undefined."""
        ratio = try_divide(counts[self.count], counts[self.per])
        is_good = ratio.between(*self.good)
        is_bad = ~ratio.between(*self.tolerable)
        return when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


RULES = (
    Rule("word_length", "word_chars", "n_words", good=(3, 10), tolerable=(2, 14)),
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.03), tolerable=(0, 0.1)),
    Rule(
        "duplicate_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerable=(0, 0.4),
    ),
    Rule("plain_words", "n_plain_words", "n_words", good=(0.9, 1), tolerable=(0.75, 1)),
    Rule(
        "function_words",
        "n_short_words",
        "n_words",
        good=(0.15, 0.7),
        tolerable=(0.1, 0.9),
    ),
    Rule("shouting", "n_upper_words", "n_words", good=(0, 0.1), tolerable=(0, 0.3)),
    Rule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        good=(0.02, 0.25),
        tolerable=(0.005, 0.4),
    ),
    Rule("stutter", "n_doubled_words", "n_words", good=(0, 0.05), tolerable=(0, 0.2)),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's accuracy on each class."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @classmethod
    def fit(
        cls, df: DataFrame, counts: Column, rules: Sequence[Rule] = RULES
    ) -> "LabelModel":
        """Fit the model to the rules' votes on ``counts`` across all rows of ``df``."""
        votes = [rule.vote(col("counts")).alias(rule.name) for rule in rules]
        patterns = df.select(counts.alias("counts")).groupBy(*votes).count().collect()
        table = np.array(sorted(patterns), float).reshape(-1, len(rules) + 1)
        return cls(rules, *estimate_accuracies(table[:, :-1], table[:, -1]))

    def probability(self, counts: Column) -> Column:
        """Return the posterior probability of being good, or the prior if all rules abstain."""
        acc_good = np.array(self.accuracy_on_good)
        acc_bad = np.array(self.accuracy_on_bad)
        log_odds = lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, good_weight, bad_weight in zip(
            self.rules, *_vote_log_odds(acc_good, acc_bad), strict=True
        ):
            log_odds += get(
                lit([float(bad_weight), 0.0, float(good_weight)]),
                rule.vote(counts) - BAD,
            )
        return 1 / (1 + exp(-log_odds))

    def keeps(self, counts: Column) -> Column:
        """Return whether a document passes the base checks and has a posterior of at least 0.5."""
        return ~fails_base_checks(counts) & (self.probability(counts) >= 0.5)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, five base counts, ``base_failed``, ``kept`` and diagnostics for each row.

    Null or empty text has counts of 0 and fails the base checks. ``objections`` lists the rules
    that voted bad. Texts are read once, and only their counts are materialized for fitting.
    """
    counts_df = materialize(docs.select("doc_id", text_counts("text").alias("counts")))
    counts = col("counts")
    model = LabelModel.fit(counts_df, counts, rules)
    failed_rules = (when(rule.vote(counts) == BAD, rule.name) for rule in rules)
    return counts_df.select(
        "doc_id",
        *(counts[name].alias(name) for name in _COUNT_FIELDS[:5]),
        fails_base_checks(counts).alias("base_failed"),
        model.keeps(counts).alias("kept"),
        model.probability(counts).alias("quality_probability"),
        concat_ws(",", *failed_rules).alias("objections"),
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows :func:`evaluate_quality` keeps, counting twice to avoid shuffling texts."""
    counts = text_counts("text")
    return docs.where(LabelModel.fit(docs, counts, rules).keeps(counts))


def fails_base_checks(counts: Column) -> Column:
    """Return whether a document is too short or too repetitive to keep, regardless of votes."""
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of the text statistics used by the rules. The base counts are:

    - ``n_words``: runs of characters other than ASCII whitespace.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters in :data:`SYMBOLS`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    """
    return map_text_slices(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_FIELDS), text
    )


def estimate_accuracies(
    votes: np.ndarray,
    doc_counts: np.ndarray,
    tolerance: float = 1e-9,
    max_passes: int = 1000,
) -> tuple[float, list[float], list[float]]:
    """Estimate :class:`LabelModel` parameters by EM from vote patterns and their ``doc_counts``.

    Rules are constrained to be no worse than chance, so a good vote cannot lower a document's
    posterior and the two class labels cannot switch.
    """
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN
    prior = PRIOR_ACCURACY
    acc_good = acc_bad = np.full(votes.shape[1], PRIOR_ACCURACY)
    # Initialise with a soft version of the strict filter: each bad vote halves the posterior.
    posterior = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(max_passes):
        n_good = doc_counts * posterior
        n_bad = doc_counts * (1 - posterior)
        prior = _smoothed_accuracy(n_good.sum(), doc_counts.sum())
        acc_good = _smoothed_accuracy(n_good @ voted_good, n_good @ voted)
        acc_bad = np.maximum(
            _smoothed_accuracy(n_bad @ voted_bad, n_bad @ voted), 1 - acc_good
        )
        good_weights, bad_weights = _vote_log_odds(acc_good, acc_bad)
        log_odds = (
            np.log(prior / (1 - prior))
            + voted_good @ good_weights
            + voted_bad @ bad_weights
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=tolerance):
            break
    return float(prior), acc_good.tolist(), acc_bad.tolist()


def _smoothed_accuracy(correct: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (total + PRIOR_VOTES)


def _vote_log_odds(
    acc_good: np.ndarray, acc_bad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contributions of each rule's good and bad votes to the log odds of being good."""
    return np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    word_bytes, word_offsets = flatten_to_bytes(words.distinct)

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(words.distinct, pattern))

    word_ids = _per_text_word_ids(words)
    return to_struct_array(
        n_words=words.counts(),
        word_chars=words.total(pc.utf8_length(words.distinct)),
        n_symbols=words.total(
            segment_sums(np.isin(word_bytes, list(SYMBOLS)), word_offsets)
        ),
        n_dup_lines=segment_sums(
            pd.Index(_per_text_word_ids(lines)).duplicated(), lines.bounds
        ),
        n_repeat_words=segment_sums(
            _repeated_trigram_mask(words, word_ids), words.bounds
        ),
        n_lines=lines.counts(),
        n_plain_words=count_matching_words(_PLAIN_WORD),
        n_short_words=count_matching_words(r"^\p{Ll}{1,3}$"),
        n_upper_words=words.total(pc.utf8_is_upper(words.distinct)),
        n_sentence_ends=words.total(
            np.isin(word_bytes[word_offsets[1:] - 1], list(b".?!"))
        ),
        n_doubled_words=segment_sums(np.diff(word_ids, prepend=-1) == 0, words.bounds),
    )


def _per_text_word_ids(words: TokenizedTexts) -> np.ndarray:
    """Return an id for each token that uniquely identifies its (text, word) pair."""
    return words.owners() * len(words.distinct) + words.numbers


def _repeated_trigram_mask(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in trigrams that repeat within their text. Compares exact ids, not hashes."""
    text_ids = words.owners()
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids, _ = pd.factorize(
        word_ids[starts] * vocab_size + words.numbers[starts + 1]
    )
    repeated = starts[
        pd.Index(bigram_ids * vocab_size + words.numbers[starts + 2]).duplicated(
            keep=False
        )
    ]
    mask = np.zeros(len(text_ids), bool)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask
