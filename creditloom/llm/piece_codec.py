"""SentencePiece encoding (via streaming Viterbi search) and decoding.

The search advances one byte at a time. Only boundaries within the maximum piece length of the
current position can still be extended, so only their scores are kept. Once all their backpointers
converge on one boundary, the ids before it are final: they are emitted and their backpointers
dropped. The search's memory use therefore scales with the ambiguity of the text, not its length.

All paths converge at boundaries that no piece can cross, such as the start of a word. Each worker
therefore searches each distinct pre-token between such boundaries once. No shuffle is needed.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from creditloom.llm.memo import MemoCache
from creditloom.llm.tasks import to_list_array, map_text_slices, spans, to_struct_array
from creditloom.llm.unigram import UnigramModel, broadcast_model
from creditloom.llm.words import (
    offsets_from_sizes,
    flatten_to_bytes,
    binary_array_from_bytes,
)

# A piece in the lattice: (length, score, id).
Piece = tuple[int, int, int]


def streaming_viterbi(
    lattice: Iterator[tuple[int, Piece]], max_piece_len: int
) -> Iterator[list[int]]:
    """Yield the ids of the best path in chunks, once later input can no longer change them.

    ``max_piece_len`` is the length of the longest piece. Ties go to the longest final piece.
    """
    recent_scores = deque([0], max_piece_len)
    backpointers: list[Piece] = []
    best_score = -math.inf
    next_check = 2 * max_piece_len
    for _, piece in lattice:
        length = piece[0]
        score = recent_scores[-length] + piece[1]
        if score > best_score:
            best_score, best_piece = score, piece
        if length == 1:
            recent_scores.append(best_score)
            backpointers.append(best_piece)
            best_score = -math.inf
            if len(backpointers) == next_check:
                if boundary := _find_convergence_point(backpointers, max_piece_len):
                    yield _backtrack_ids(backpointers, boundary)
                    del backpointers[:boundary]
                # Back off exponentially until the paths converge, to keep the search linear.
                next_check = 2 * max(max_piece_len, len(backpointers))
    yield _backtrack_ids(backpointers, len(backpointers))


def _find_convergence_point(backpointers: list[Piece], max_piece_len: int) -> int:
    """Return the last boundary shared by all paths that can still be extended."""
    boundary = len(backpointers)
    frontier = set(range(boundary - max_piece_len + 1, boundary + 1))
    while len(frontier) > 1:
        if boundary in frontier:
            frontier.remove(boundary)
            frontier.add(boundary - backpointers[boundary - 1][0])
        boundary -= 1
    return frontier.pop()


def _backtrack_ids(backpointers: list[Piece], boundary: int) -> list[int]:
    ids = []
    while boundary:
        length, _, piece_id = backpointers[boundary - 1]
        ids.append(piece_id)
        boundary -= length
    return ids[::-1]


class PieceCodec:
    """Encodes and decodes slices of a column."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._memo = MemoCache(self._search_all)
        self._spellings = pa.array(
            [*model.spellings, "\ufffd".encode()], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return to_list_array(
            *self._memo.joined(self._model.pre_tokens(texts), np.dtype(np.int32))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, removing the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        piece_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, piece_offsets = flatten_to_bytes(piece_bytes)
        chunks = np.split(
            data, piece_offsets[offsets_from_sizes(_list_lengths(id_lists))[1:-1]]
        )
        texts = [
            chunk.tobytes().decode(errors="replace").removeprefix(" ")
            for chunk in chunks
        ]
        return pa.array(texts, pa.string())

    def _search_all(self, pre_tokens: pa.Array) -> pa.Array:
        ids = array("i")
        offsets = [0]
        max_piece_len = self._model.longest_piece
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
            for chunk in streaming_viterbi(
                self._model.lattice(pre_token), max_piece_len
            ):
                ids.fromlist(chunk)
            offsets.append(len(ids))
        return binary_array_from_bytes(np.array(ids, np.int32), np.array(offsets))


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``decodes_to_text``.

    ``model`` is a SentencePiece file. ``decodes_to_text`` is true if the text round-trips exactly.
    A null or empty text has no ids. Out-of-vocabulary characters and the literal SentencePiece
    whitespace marker are encoded with byte fallback.
    """
    get_codec = broadcast_model(docs.sparkSession, model, PieceCodec)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        is_lossless = pc.equal(get_codec().decode(ids), texts)
        return to_struct_array(
            ids=ids, n_tokens=_list_lengths(ids), decodes_to_text=is_lossless
        )

    schema = "ids array<int>, n_tokens long, decodes_to_text boolean"
    encoded = map_text_slices(encode_and_verify, schema, "text").alias("encoded")
    return docs.select("doc_id", encoded).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string, and control ids are skipped. Null ids,
    out-of-vocabulary ids and invalid UTF-8 bytes decode to the replacement character.
    """
    get_codec = broadcast_model(encoded.sparkSession, model, PieceCodec)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for span in spans(4 * _list_lengths(id_lists)):
                yield get_codec().decode(id_lists[span])

    return encoded.select(
        "doc_id", decode_batches(col("ids").cast("array<long>")).alias("text")
    )


def _list_lengths(id_lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
