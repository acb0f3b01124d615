"""Language of a text from unigram pieces, summed over all ways to cut its words into pieces.

Each language has a probability for every piece of a fixed public vocabulary, learned from
how often the piece occurs in its texts.  The probability of a word is the sum over all its
segmentations, found by a forward pass; a text's is the product over its words.  Single bytes
are pieces too, so any word has a segmentation.

Words are runs of letters of any length; A-Z count as a-z.  Probabilities are kept as logarithms,
as those of long or unusual words are too small for a float.  A text that is null or has no letter is ``und`` with score zero, as is every text if
no language was learned.  Rows with null text or language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelstat.llm.sentence_pieces import SPACE_MARK, model_bytes
from reelstat.llm.text_arrays import LOWER, SpanHashes, documents, find_words, fold, mix, per_row, slices, text_bytes

SMOOTHING = 0.1
UNDETERMINED = "und"
FOLDS, HELD_OUT_FOLD = 3, 1
#: Larger slices repeat more words, and each distinct word of a slice is scored once.
LANGUAGE_SLICE_BYTES = 3 << 20
LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
#: Tells pieces that begin a word from the same letters inside one.
INITIAL = np.uint64(0xA0761D6478BD642F)


class Vocabulary(NamedTuple):
    """Sorted hashes of letter pieces; ids 0 to 255 are single bytes, 256 the mark of a word's start."""

    hashes: np.ndarray
    seen: np.ndarray
    longest: int

    @property
    def size(self) -> int:
        return len(self.hashes) + 257

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Id of each hashed span, or -1 if it is no piece."""
        ids = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        place = np.searchsorted(self.hashes, hashes[likely])
        place[place == len(self.hashes)] = 0
        ids[likely] = np.where(self.hashes[place] == hashes[likely], place + 257, -1)
        return ids


def letter_pieces(model: bytes) -> Vocabulary:
    """The vocabulary's pieces of lower-case letters, with or without the mark of a word's start."""
    texts = {piece.piece for piece in ModelProto.FromString(model).pieces if piece.type == ModelProto.SentencePiece.NORMAL}
    hashes, longest = [], 1
    for text in texts:
        letters = text.removeprefix(SPACE_MARK)
        raw = letters.encode()
        if letters.isalpha() and letters == letters.lower() and (len(raw) > 1 or letters != text):
            data = np.frombuffer(raw, np.uint8)
            own = SpanHashes(data).of(np.zeros(1, int), np.array([len(data)]))
            hashes.append(mix(own ^ INITIAL)[0] if letters != text else own[0])
            longest = max(longest, len(raw))
    ordered = np.unique(np.array(hashes, np.uint64))
    seen = np.zeros(1 << 20, bool)
    seen[ordered >> np.uint64(44)] = True
    return Vocabulary(ordered, seen, longest)


class DistinctWords:
    """The distinct words of some texts and the vocabulary pieces in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        data = LOWER[data]
        row, start, end = find_words(LETTER[data], offsets)
        self.vocabulary, self.row = vocabulary, row
        _, first, self.word = np.unique(SpanHashes(data).of(start, end), return_index=True, return_inverse=True)
        # longest first, so that the words that reach a given length are the first ones
        order = np.argsort(start[first] - end[first], kind="stable")
        self.length = (end - start)[first][order]
        # the distinct words alone fit into the processor's cache, unlike the texts
        self.start = np.cumsum(self.length) - self.length
        self.data = data[np.repeat(start[first][order] - self.start, self.length) + np.arange(self.length.sum())]
        self.hashes = SpanHashes(self.data)
        renamed = np.empty(len(order), np.int64)
        renamed[order] = np.arange(len(order))
        self.word = renamed[self.word]

    def pieces(self) -> Iterator[tuple[int | np.ndarray, int, np.ndarray, np.ndarray]]:
        """(begin, end, word, piece) for each byte range that is a piece in some words.

        Ranges come by their end.  Begin -1 is the mark before a word's first letter.  Beyond the
        longest piece's length few words go on, so there, all ranges with one end come at once.
        """
        longest = self.vocabulary.longest
        for end in range(1, int(self.length.max(initial=0)) + 1):
            words = np.arange(np.searchsorted(-self.length, -end, side="right"))
            if end > longest:
                yield end - 1, end, words, self.data[self.start[words] + end - 1].astype(np.int64)
                begin, several = np.repeat(np.arange(end - longest, end - 1), len(words)), np.tile(words, longest - 1)
                found = self.vocabulary.find(self.hashes.of(self.start[several] + begin, self.start[several] + end))
                known = np.flatnonzero(found >= 0)
                yield begin[known], end, several[known], found[known]
                continue
            for begin in range(end):
                if end - begin == 1:
                    yield begin, end, words, self.data[self.start[words] + begin].astype(np.int64)
                else:
                    spans = self.hashes.of(self.start[words] + begin, self.start[words] + end)
                    yield begin, end, *self._known(words, spans)
                if begin == 0:
                    spans = self.hashes.of(self.start[words], self.start[words] + end)
                    yield -1, end, *self._known(words, mix(spans ^ INITIAL))

    def _known(self, words: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.vocabulary.find(spans)
        known = np.flatnonzero(found >= 0)
        return words[known], found[known]

    def log_probabilities(self, pieces: np.ndarray) -> np.ndarray:
        """Logarithm of each word's probability under each language (columns of ``pieces``)."""
        logs, kept = np.log(pieces), self.vocabulary.longest + 1
        # only the ends that a piece can still reach back to
        forward = np.full((kept, len(self.length), pieces.shape[1]), -np.inf)
        forward[0] = logs[256]
        total, reached = np.empty(forward.shape[1:]), 0
        for begin, end, words, found in self.pieces():
            own = forward[end % kept]
            if end > reached:
                # words that ended before are complete
                ended = slice(len(words), np.searchsorted(-self.length, -reached, side="right"))
                total[ended], reached = forward[reached % kept, ended], end
                own[:] = -np.inf
            if isinstance(begin, np.ndarray):
                np.logaddexp.at(own, words, logs[found] + forward[begin % kept, words])
            else:
                own[words] = np.logaddexp(own[words], logs[found] + (forward[begin % kept, words] if begin >= 0 else 0))
        ended = slice(0, np.searchsorted(-self.length, -reached, side="right"))
        total[ended] = forward[reached % kept, ended]
        return total

def piece_counts(docs: DataFrame, text: str, language: str, model: bytes) -> DataFrame:
    """(language, piece, occurrences) over all rows with a text and a language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, sums = letter_pieces(model), {}
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            done = 0
            for data, offsets in slices(batch.column(0), LANGUAGE_SLICE_BYTES):
                own = code[done : done + len(offsets) - 1]
                done += len(own)
                words = DistinctWords(data, offsets, vocabulary)
                if not len(words.word):
                    continue
                times = np.stack([np.bincount(words.word[own[words.row] == i], minlength=len(words.length)) for i in range(len(names))])
                for i, name in enumerate(names):
                    sums.setdefault(name, np.zeros(vocabulary.size))[256] += times[i].sum()
                for _, _, members, found in words.pieces():
                    for i, name in enumerate(names):
                        sums[name] += np.bincount(found, times[i][members], vocabulary.size)
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used].astype(np.int64))],
                ["language", "piece", "occurrences"],
            )

    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    found = known.select(text_bytes(text).alias("text"), F.col(language).alias("language"))
    return found.mapInArrow(counts, "language string, piece int, occurrences long").groupBy("language", "piece").agg(
        F.sum("occurrences").alias("occurrences")
    )


class LanguageModel(NamedTuple):
    languages: list[str]
    #: probability of each piece (rows) in each language (columns)
    pieces: np.ndarray
    model: bytes


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", model: bytes | None = None) -> LanguageModel:
    """Learn piece probabilities; what reaches the driver is one number per language and piece."""
    model = model or model_bytes()
    counted = piece_counts(docs, text, language, model).toArrow()
    languages = sorted(counted.column("language").unique().to_pylist())
    pieces = np.full((letter_pieces(model).size, len(languages)), SMOOTHING)
    column = [languages.index(name) for name in counted.column("language").to_pylist()]
    pieces[counted.column("piece").to_numpy(), column] += counted.column("occurrences").to_numpy()
    return LanguageModel(languages, pieces / pieces.sum(axis=0, keepdims=True), model)


def language(text: str | Column, learned: LanguageModel) -> Column:
    """Struct of the likeliest language and its probability among those learned."""
    languages, probabilities, model = learned

    def predicted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = letter_pieces(model)
        for column in columns:
            names, scores = [], []
            for data, offsets in slices(column, LANGUAGE_SLICE_BYTES):
                words = DistinctWords(data, offsets, vocabulary)
                rows = len(offsets) - 1
                lettered = _has_letter(data, offsets)
                if not languages or not lettered.any():
                    names += [UNDETERMINED] * rows
                    scores += [0.0] * rows
                    continue
                own = words.log_probabilities(probabilities)
                total = np.stack([per_row(words.row, rows, own[words.word, i]) for i in range(len(languages))], axis=1)
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                names += [languages[i] if known else UNDETERMINED for i, known in zip(best, lettered, strict=True)]
                scores += np.where(lettered, share, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return F.arrow_udf(predicted, "struct<language string, score double>").asNondeterministic()(text_bytes(text))


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    sums = np.r_[0, np.cumsum(LETTER[data] & (data < 0x80))]
    found = sums[offsets[1:]] > sums[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(character.isalpha() for character in data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="ignore"))
    return found


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    learned = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", learned).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )
