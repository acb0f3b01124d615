"""Scores texts with a log-bilinear language model next to plain word frequencies.

Word counts over all training texts give the frequency score.  The neural model predicts each
token from the one before it: the product of a vector for the token before and one for the
candidate, plus the candidate's bias.  The most frequent words have vectors of their own, and all
others share a fixed number of vectors by hash.  Among words that share one, frequency
decides.  So every word has a vector, every text gets a true, normalised probability, and the
model stays as large on any corpus.

Training needs only how often each pair of codes follows each other.  Spark adds these counts up
over all texts, in a table of fixed size, so neither the files' layout nor their number has a say.
The model is fitted to that table in numpy by noise-contrastive estimation: it learns to tell
real pairs from ones drawn by frequency.  As the table has all pairs, the noise enters by its
expected counts, and matrix products replace the drawing.

A-Z count as a-z, words are split at white space, and every text closes with one end token.
Null texts are empty: their only token is the end.  Repeated rows count as often as they occur.
Words are known by a 64-bit hash.  A very long text is worked on as a whole, in some fifty times
its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.text_arrays import LOWER, SPACE, SpanHashes, documents, find_words, fold, per_row, slices, text_bytes, written

#: Codes of words: those of the most frequent words, then those that the other words share.
OWN_CODES, SHARED_CODES = 1536, 512
CODES = OWN_CODES + SHARED_CODES
SIZE = 32
#: Noise pairs for each real one, passes over the table, and rows of it that are used at once.
NOISE, PASSES, ROWS_AT_ONCE = 20, 20, 256
#: Step size, and made-up pairs for each row.
RATE, PRIOR = 0.05, 100
#: Words with at least this share of all tokens, five million at most, are known to every task.
COMMON_SHARE = 2e-7
FOLDS, HELD_OUT_FOLD = 5, 1
#: Words repeat more in larger slices, which leaves fewer counts to add up.
COUNTED_BYTES = 3 << 20
END = np.uint64(0x9F3D2A6C5B41E807)


class Tokens(NamedTuple):
    """Tokens of several texts in order: the text of each, and its place among the distinct words."""

    row: np.ndarray
    word: np.ndarray
    distinct: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    texts = len(offsets) - 1
    words = find_words(~SPACE[data], offsets)
    hashes = np.full(len(words.row) + texts, END)
    hashes[np.arange(len(words.row)) + words.row] = SpanHashes(LOWER[data]).of(words.start, words.end)
    distinct, word = np.unique(hashes, return_inverse=True)
    return Tokens(np.repeat(np.arange(texts), per_row(words.row, texts) + 1), word, distinct)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, the end token included."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in slices(batch.column(0), COUNTED_BYTES):
                found = tokens(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(found.distinct.view(np.int64)), pa.array(np.bincount(found.word, minlength=len(found.distinct)))], ["word", "n"])

    return docs.select(text_bytes(text).alias("text")).mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lookup(NamedTuple):
    """Counts of words by sorted hash."""

    words: np.ndarray
    counts: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, -1)


def _lookup(rows: pa.Table) -> Lookup:
    words = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Lookup(words[order], rows["n"].to_numpy()[order])


def codes(words: np.ndarray, frequent: Lookup) -> np.ndarray:
    """Code of each word: its place among the frequent words, or one shared by hash."""
    place = frequent.find(words)
    return np.where(place < 0, OWN_CODES + (words % np.uint64(SHARED_CODES)).astype(np.int64), place)


def pairs(found: Tokens, frequent: Lookup) -> np.ndarray:
    """Place in the table of each token and the one before it; texts are preceded by an end."""
    code = codes(found.distinct, frequent)[found.word]
    end = codes(np.array([END]), frequent)
    return np.append(end, code[:-1]) * CODES + code


def pair_counts(docs: DataFrame, text: str, frequent: Lookup) -> np.ndarray:
    """How often each code (column) follows each other one (row) in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES * CODES, np.int64)
        for batch in batches:
            for data, offsets in slices(batch.column(0), COUNTED_BYTES):
                total += np.bincount(pairs(tokens(data, offsets), frequent), minlength=len(total))
        filled = np.flatnonzero(total)
        for i in range(0, len(filled), 1 << 16):
            own = filled[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(total[own])], ["pair", "n"])

    found = docs.select(text_bytes(text).alias("text")).mapInArrow(counted, "pair int, n long").groupBy("pair").agg(F.sum("n").cast("float").alias("n")).toArrow()
    table = np.zeros(CODES * CODES, np.float32)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(CODES, CODES)


class Model(NamedTuple):
    """Vectors of the codes as the token before and as the candidate, and the candidates' biases."""

    before: np.ndarray
    candidate: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithm of each code's probability (column) after each other one (row)."""
        scores = self.before @ self.candidate.T + self.bias
        top = scores.max(axis=1, keepdims=True)
        return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


def fit_model(counts: np.ndarray, weights: np.ndarray) -> Model:
    """Noise-contrastive estimation on a table of pair counts; ``weights`` of the codes give the noise.

    Every row also gets ``PRIOR`` made-up pairs spread like the noise, so that what follows a rare
    code is judged by frequency until the counts say otherwise.
    """
    random = np.random.default_rng(11)
    shares = (weights / weights.sum()).astype(np.float32)
    model = Model(*(random.normal(0, 0.1, (CODES, SIZE)).astype(np.float32) for _ in range(2)), np.log(shares))
    means, squares = [np.zeros_like(part) for part in model], [np.zeros_like(part) for part in model]
    for _ in range(PASSES):
        for rows in np.split(random.permutation(CODES), CODES // ROWS_AT_ONCE):
            real = counts[rows] + PRIOR * shares
            seen = real.sum(axis=1, keepdims=True)
            chance = 1 / (1 + np.exp(np.log(NOISE * shares) - model.before[rows] @ model.candidate.T - model.bias))
            error = real * (1 - chance) - NOISE * seen * shares * chance
            slopes = error @ model.candidate / seen, error.T @ model.before[rows] / seen.sum(), error.sum(axis=0) / seen.sum()
            # each number moves by its mean slope over the slope's usual size
            for part, mean, square, slope, own, least in zip(model, means, squares, slopes, (rows, slice(None), slice(None)), (1e-4, 1e-6, 1e-6), strict=True):
                mean[own] += 0.1 * (slope - mean[own])
                square[own] += 0.01 * (slope * slope - square[own])
                part[own] += RATE * mean[own] / (np.sqrt(square[own]) + least)
    return model


def text_scores(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are decimal logarithms of the whole text's probability: by word frequency,
    with half a count added to every word and to one unseen word, and by the model, with the
    same for each code.
    """
    counts = written(word_counts(training, text), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = _lookup(counts.sort(F.desc("n"), "word").limit(OWN_CODES).toArrow())
    common = _lookup(counts.where(F.col("n") >= total * COMMON_SHARE).toArrow())
    table = pair_counts(training, text, frequent)
    weights = table.sum(axis=0, dtype=float) + 0.5 + 0.5 * _words_by_code(counts, frequent)
    model = fit_model(table, weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # without the weight of the word itself, which is added for common and other words alike
        chances = ((model.log_probabilities() - np.log(weights)) / np.log(10)).ravel()
        for batch in batches:
            done = 0
            for data, offsets in slices(batch.column(2)):
                texts = len(offsets) - 1
                found = tokens(data, offsets)
                place = common.find(found.distinct)
                known = place[found.word] >= 0
                weight = np.log10(np.append(common.counts, 1)[place] + 0.5)[found.word]
                rows = batch.column(0).slice(done, texts)
                sums = {
                    "n_tokens": per_row(found.row, texts),
                    "n_known": per_row(found.row[known], texts),
                    "weight": per_row(found.row, texts, np.where(known, weight, 0.0)),
                    "model": per_row(found.row, texts, chances[pairs(found, frequent)]),
                }
                summary = pa.StructArray.from_arrays([pa.array(column) for column in sums.values()], list(sums))
                yield pa.RecordBatch.from_arrays([rows, rows, pa.nulls(texts, pa.int64()), batch.column(1).slice(done, texts), summary], names)
                rare, times = np.unique(found.row[~known] * len(found.distinct) + found.word[~known], return_counts=True)
                row, word = np.divmod(rare, max(len(found.distinct), 1))
                others = [rows.take(pa.array(row)), pa.array(found.distinct[word].view(np.int64)), pa.array(times), pa.nulls(len(rare), batch.column(1).type), pa.nulls(len(rare), summary.type)]
                yield pa.RecordBatch.from_arrays(others, names)
                done += texts

    names = ["row", "word", "times", "id", "summary"]
    summary = "struct<n_tokens: long, n_known: long, weight: double, model: double>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), text_bytes(text).alias("text"))
    numbers = [T.StructField(name, T.LongType()) for name in names[:3]]
    # one row for each text, and one for each of its words that is not common
    found = numbered.mapInArrow(scored, T.StructType([*numbers, numbered.schema["id"], T.StructField("summary", T.DataType.fromDDL(summary))]))
    rare_counts = counts.where(F.col("n") < total * COMMON_SHARE).select(F.col("word").alias("known"), "n")
    joined = found.join(rare_counts, (F.col("word") == F.col("known")) & F.col("times").isNotNull(), "left")
    weight = F.coalesce(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5), F.lit(0.0))
    n_rare = F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))), F.lit(0))
    sums = joined.groupBy("row").agg(F.max("id").alias(doc_id), F.max("summary").alias("own"), F.sum(weight).alias("rare"), n_rare.alias("n_rare"))
    of_all = float(np.log10(total + 0.5 * (distinct + 1)))
    return sums.select(
        doc_id,
        "own.n_tokens",
        (F.col("own.n_known") + F.col("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own.weight") + F.col("rare") - F.col("own.n_tokens") * of_all).alias("base_score"),
        (F.col("own.model") + F.col("own.weight") + F.col("rare")).alias("score"),
    )


def _words_by_code(counts: DataFrame, frequent: Lookup) -> np.ndarray:
    """Number of distinct words that have each code."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES, np.int64)
        for batch in batches:
            total += np.bincount(codes(batch.column(0).to_numpy().view(np.uint64), frequent), minlength=CODES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CODES)), pa.array(total)], ["code", "n"])

    found = counts.select("word").mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CODES)
    total[found["code"].to_numpy()] = found["n"].to_numpy()
    return total


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    return text_scores(docs, docs.where(~held_out)).withColumn("held_out", held_out)
