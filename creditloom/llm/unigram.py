"""Load a SentencePiece vocabulary as a unigram model with a log probability for each piece."""

import math
from collections.abc import Callable, Iterator
from typing import TypeVar

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from creditloom.llm.tasks import broadcast_cached_factory
from creditloom.llm.vocabularies import read_vocabulary
from creditloom.llm.words import (
    TokenizedTexts,
    build_byte_adjacency_table,
    split_pre_tokens,
)

Built = TypeVar("Built")

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# An out-of-vocabulary character falls back to bytes and scores this far below the rarest piece.
FALLBACK_PENALTY = 10.0

# Fixed-point score resolution, in nats. Integer scores keep sums and ties exact.
SCORE_UNIT = 2**-20

_CONTINUATION_BYTES = range(0x80, 0xC0)


class UnigramModel:
    """The pieces of a SentencePiece model that has byte fallback and leaves text unnormalised.

    A unigram model's scores are taken as they are. A BPE model stores merge ranks instead, which
    are turned into probabilities by Zipf's law. Its best segmentations are then valid ids that
    decode to the same text, but they need not be the ones that its merges would give.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        is_lossless = processor.normalize("A  ﬁ") == " A  ﬁ".replace(" ", SPACE_MARK)
        if not (is_lossless and all(map(processor.is_byte, byte_ids))):
            raise ValueError(
                "The model needs byte fallback, a leading space and no normalisation."
            )

        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        scores = _log_probabilities(
            [processor.get_score(piece_id) for piece_id in pieces.values()]
        )
        fallback_score = min(scores) - FALLBACK_PENALTY
        byte_pieces = (
            (
                bytes([byte]),
                piece_id,
                0 if byte in _CONTINUATION_BYTES else fallback_score,
            )
            for byte, piece_id in enumerate(byte_ids)
        )
        scored_pieces = zip(pieces, pieces.values(), scores, strict=True)

        self.spellings = [b""] * processor.get_piece_size()
        self._automaton = ahocorasick.Automaton()
        for piece_bytes, piece_id, score in [*byte_pieces, *scored_pieces]:
            self.spellings[piece_id] = piece_bytes
            piece = len(piece_bytes), round(score / SCORE_UNIT), piece_id
            self._automaton.add_word(piece_bytes.decode("latin-1"), piece)
        self._automaton.make_automaton()
        self.longest_piece = max(map(len, pieces))
        self._may_cut = ~build_byte_adjacency_table(pieces)
        self._may_cut[:, _CONTINUATION_BYTES] = False

    def pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        """Prepend a space to each non-empty text and split at boundaries no piece can span."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return split_pre_tokens(prefixed, self._may_cut)

    def lattice(self, text: bytes) -> Iterator[tuple[int, tuple[int, int, int]]]:
        """Lazily yield ``(last_byte_index, (length, score, id))`` for each piece in ``text``.

        Matches are ordered by end position, then longest first. The last match at each position
        is the single-byte piece.
        """
        return self._automaton.iter(text.decode("latin-1"))


def broadcast_model(
    spark: SparkSession, path: str | None, factory: Callable[[UnigramModel], Built]
) -> Callable[[], Built]:
    """Broadcast a model file and return a getter for ``factory(model)``, cached per worker."""
    model_proto = read_vocabulary(path, DEFAULT_MODEL)
    return broadcast_cached_factory(spark, lambda: factory(UnigramModel(model_proto)))


def _log_probabilities(scores: list[float]) -> list[float]:
    """Convert BPE merge ranks to Zipf log probabilities, leaving unigram scores unchanged.

    All-integer scores indicate a BPE model, which lists its pieces in rank order.
    """
    if not all(score.is_integer() for score in scores):
        return scores
    ranks = range(1, len(scores) + 1)
    normalizer = sum(1 / rank for rank in ranks)
    return [-math.log(rank * normalizer) for rank in ranks]
