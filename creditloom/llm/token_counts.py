"""Count unigram tokens without materializing them, using dynamic programming over a trie.

The best segmentation of a prefix does not depend on what follows it. Each worker therefore inserts
its distinct pre-tokens into a trie and computes each node's forward score once, on creation, for
all words that share the prefix. A pre-token's terminal node stores its token count. No text is
shuffled, and totals are partially aggregated before the shuffle.
"""

import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from creditloom.llm.memo import MemoCache
from creditloom.llm.tasks import map_text_slices, to_struct_array
from creditloom.llm.unigram import SCORE_UNIT, UnigramModel, broadcast_model
from creditloom.llm.words import binary_array_from_bytes, segment_sums

# A worker resets its trie once it exceeds this many nodes (about 40 MB).
MAX_NODES = 340_000

_TERMINAL_DTYPE = np.dtype([("count", np.int64), ("score", np.int64)])


class ScoredTrie:
    """Pre-token trie storing the score and token count of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[int, int] = {}
        self._scores = array("q", [0])
        self._counts = array("q", [0])

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: bytes) -> tuple[int, int]:
        """Insert ``pre_token`` and return its token count and score, scoring only new prefixes."""
        children, node, path = self._children, 0, [0]
        for byte in pre_token:
            node = children.get(node << 8 | byte)
            if node is None:
                self._grow(pre_token, path)
                break
            path.append(node)
        return self._counts[path[-1]], self._scores[path[-1]]

    def _grow(self, pre_token: bytes, path: list[int]) -> None:
        """Add a node to ``path`` for each remaining byte. Ties go to the longest final piece."""
        scores = self._scores
        counts = self._counts
        prefix_len = len(path) - 1
        best_score = -math.inf
        for end_index, (length, score, _) in self._model.lattice(pre_token):
            if end_index < prefix_len:
                continue
            score += scores[path[-length]]
            if score > best_score:
                best_score, predecessor = score, path[-length]
            if length == 1:
                self._children[path[-1] << 8 | pre_token[end_index]] = len(scores)
                path.append(len(scores))
                scores.append(best_score)
                counts.append(counts[predecessor] + 1)
                best_score = -math.inf


class TokenCounter:
    """Token counter for text slices. Results are cached per pre-token to skip trie traversals."""

    def __init__(self, model: UnigramModel):
        self._model, self._trie = model, ScoredTrie(model)
        self._terminals = MemoCache(self._insert_all)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_tokens`` and ``log_probability`` for each text."""
        terminals, offsets = self._terminals.joined(
            self._model.pre_tokens(texts), _TERMINAL_DTYPE
        )
        return to_struct_array(
            n_tokens=segment_sums(terminals["count"], offsets),
            log_probability=segment_sums(terminals["score"], offsets) * SCORE_UNIT,
        )

    def _insert_all(self, pre_tokens: pa.Array) -> pa.Array:
        if len(self._trie) > MAX_NODES:
            self._trie = ScoredTrie(self._model)
        results = map(self._trie.insert, pre_tokens.to_numpy(zero_copy_only=False))
        terminals = np.fromiter(results, _TERMINAL_DTYPE).view(np.int64)
        return binary_array_from_bytes(
            terminals, np.arange(0, len(terminals) + 1, len(_TERMINAL_DTYPE))
        )


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_probability`` for each row.

    ``model`` is the path to a SentencePiece file. ``n_tokens`` is the number of ids produced by
    :func:`creditloom.llm.piece_codec.encode`. Both values are 0 for a null or empty text.
    """
    return docs.select("doc_id", _counts(docs.sparkSession, model)).select(
        "doc_id", "counts.*"
    )


def aggregate_token_counts(
    docs: DataFrame, *by: str, model: str | None = None
) -> DataFrame:
    """Return ``n_documents`` and ``n_tokens`` grouped by the ``by`` columns, keeping null keys."""
    counts_df = docs.select(
        struct(*by).alias("group"), _counts(docs.sparkSession, model)
    )
    return counts_df.groupBy(*(col("group")[name].alias(name) for name in by)).agg(
        F.count("*").alias("n_documents"), F.sum("counts.n_tokens").alias("n_tokens")
    )


def _counts(spark: SparkSession, model: str | None) -> Column:
    get_counter = broadcast_model(spark, model, TokenCounter)
    return_type = "n_tokens long, log_probability double"
    return map_text_slices(
        lambda texts: get_counter().count(texts), return_type, "text"
    ).alias("counts")
