"""Number of unigram-model tokens of a text, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text.  The best segmentation is
then followed from left to right, keeping only the best score and its number of pieces at
each place.  Ties go to the longer last piece, and scores are rounded to 32 bits, as the
tokenizer does; a character without a piece of its own costs ten more than the worst piece
and counts once, or once per byte if the vocabulary has byte pieces.

No piece holds a space after another character, so the best segmentation of a text is that
of its space-led words, each counted once and then remembered.  Scores start anew with each
word; they don't gather rounding errors over long texts.  Null texts have no tokens.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelstat.llm.sentence_pieces import SPACE_MARK, Normalizer, model_bytes
from reelstat.llm.text_arrays import documents

UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 400_000
WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


def as_unigram(model: bytes) -> bytes:
    """The same pieces as a unigram model, for vocabularies that come with merge ranks only.

    Pieces are stored from the most to the least frequent, so each gets the logarithm of its
    share under Zipf's law.
    """
    proto = ModelProto.FromString(model)
    normal = [piece for piece in proto.pieces if piece.type == ModelProto.SentencePiece.NORMAL]
    total = sum(1 / rank for rank in range(1, len(normal) + 1))
    for rank, piece in enumerate(normal, 1):
        piece.score = -math.log(rank * total)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    return proto.SerializeToString()


class TokenCounter:
    """Counts tokens under the pieces and scores of a SentencePiece model file's content."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        usable = [piece for piece in proto.pieces if piece.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece.piece) for piece in usable):
            raise ValueError("this vocabulary has pieces that span several words")
        scores = [piece.score for piece in usable if piece.type == kinds.NORMAL]
        self.unknown_score = min(scores) - UNKNOWN_PENALTY
        self.by_bytes = proto.trainer_spec.byte_fallback
        self.pieces = ahocorasick.Automaton()
        for piece in usable:
            own = piece.score if piece.type == kinds.NORMAL else len(piece.piece.encode()) * max(scores) - 0.1
            self.pieces.add_word(piece.piece, (len(piece.piece), own, 1))
        self.pieces.make_automaton()
        self.single = frozenset(piece.piece for piece in usable if len(piece.piece) == 1)
        self.normalize = Normalizer(model)
        self.of_word = lru_cache(maxsize=REMEMBERED_WORDS)(self._of_word)

    def _of_word(self, word: str) -> int:
        # pieces come by their end, the longest first, so a tie keeps the longer piece
        score, count, rounded = array("f", [-math.inf]) * (len(word) + 1), [0] * (len(word) + 1), array("f", [0.0])
        score[0] = 0.0
        for last, (length, own, tokens) in self._found(word):
            rounded[0] = score[last + 1 - length] + own
            if rounded[0] > score[last + 1]:
                score[last + 1], count[last + 1] = rounded[0], count[last + 1 - length] + tokens
        return count[-1]

    def _found(self, word: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Last place, length, score and token count of each piece in ``word``."""
        if self.single.issuperset(word):
            return self.pieces.iter(word)
        unknown = [
            (i, (1, self.unknown_score, len(character.encode()) if self.by_bytes else 1))
            for i, character in enumerate(word)
            if character not in self.single
        ]
        return sorted([*self.pieces.iter(word), *unknown], key=lambda piece: (piece[0], -piece[1][0]))

    def __call__(self, text: str) -> int:
        if self.normalize.map is None and not self.normalize.trim and self.normalize.dummy_prefix:
            plain = SPACE_MARK + text.replace(" ", SPACE_MARK) if text else ""
        else:
            plain = self.normalize(text.encode())[0].decode()
        return sum(map(self.of_word, WORD.findall(plain)))


@lru_cache(maxsize=1)
def token_counter(model: bytes) -> TokenCounter:
    """The counter with the words it remembers, kept from batch to batch."""
    return TokenCounter(model)


def token_count(text: str, model: bytes) -> Column:
    """Number of tokens of a text column under ``model``."""

    def counts(column: pa.Array) -> pa.Array:
        count = token_counter(model)
        return pa.array([count(value or "") for value in column.to_pylist()], pa.int64())

    return F.arrow_udf(counts, "long").asNondeterministic()(F.col(text))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan how much text a training run needs."""
    counted = documents(spark, data_dir).select("doc_id", token_count("text", as_unigram(model_bytes())).alias("n_tokens"), F.length("text").alias("chars"))
    return counted.select("doc_id", "n_tokens", F.coalesce("chars", F.lit(0)).cast("long").alias("n_chars"))
