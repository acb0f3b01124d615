"""Text quality from labelled examples, with a factorisation machine.

A text's features are its hashed words, figures on its structure, and numeric metadata columns.
Every feature has a weight and a short vector; the product of two vectors weighs the pair of
features.  All pairs are summed in linear time, as half of the square of the sum less the sum
of the squares.

The model is fitted in numpy on at most ``SAMPLE_ROWS`` labelled rows, those with the lowest
hash of their id.  Null texts score like empty ones, null metadata counts as zero.  Without
any label every score is one half; labels that contradict each other count as the higher.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.text_arrays import LOWER, SPACE, SpanHashes, documents, find_words, fold, per_row, slices, text_bytes
from reelstat.sources.tables import read_table

SAMPLE_ROWS = 20_000
WORD_BITS = 15
FACTORS = 8
EPOCHS, BATCH, RATE, DECAY = 12, 256, 0.02, 1e-5
LEAST_STEPS = 200
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_SCORE = 0.7

#: Byte classes whose share of a text is a structure figure.
CLASSES = {
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": b".,;:?",
    "mark": b"!",
    "symbol": b"#*$%&|<>@^~=+{}[]\\",
    "line": b"\n",
    "other": range(0x80, 0x100),
}
STRUCTURE = (*CLASSES, "bytes", "words", "word_length", "distinct_words", "short_words", "distinct_lines")


class Features(NamedTuple):
    """Non-zero features of several texts, in order of their rows."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> Features:
    """Features of each text; ``metadata`` has a row for each text."""
    texts, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    words = find_words(~SPACE[data], offsets)
    count = per_row(words.row, texts)
    hashes = SpanHashes(LOWER[data]).of(words.start, words.end)
    bucket = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    pair, times = np.unique(words.row << WORD_BITS | bucket, return_counts=True)
    row, value = pair >> WORD_BITS, np.log1p(times)
    value /= np.sqrt(per_row(row, texts, value**2))[row]

    row_of = np.repeat(np.arange(texts), np.diff(offsets))
    shares = [np.sqrt(per_row(row_of[np.isin(np.arange(256), list(members))[data]], texts) / size) for members in CLASSES.values()]
    length = words.end - words.start
    raw = data.tobytes()
    lines = [raw[start:end].split(b"\n") for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    some = np.maximum(count, 1)
    figures = [
        *shares,
        np.log1p(np.diff(offsets)) / 10,
        np.log1p(count) / 10,
        np.log1p(per_row(words.row, texts, length.astype(float)) / some) / 3,
        per_row(row, texts) / some,
        per_row(words.row[length < 4], texts) / some,
        np.array([len(set(own)) / len(own) for own in lines], float),
        *(np.log1p(np.maximum(np.nan_to_num(column), 0)) / 10 for column in metadata.T),
    ]
    figures = np.stack(figures, axis=1)
    place = np.r_[row, np.repeat(np.arange(texts), figures.shape[1])]
    order = np.argsort(place, kind="stable")
    feature = np.r_[pair & (1 << WORD_BITS) - 1, np.tile(np.arange(figures.shape[1]) + (1 << WORD_BITS), texts)]
    return Features(place[order], feature[order], np.r_[value, figures.ravel()][order].astype(np.float32))


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, rows: int, found: Features) -> tuple[np.ndarray, np.ndarray]:
        """Per row the score before the logistic function, and the sum of its features' vectors."""
        first = np.searchsorted(found.row, np.arange(rows))
        weighted = self.vectors[found.feature] * found.value[:, None]
        total = np.add.reduceat(weighted, first, axis=0)
        squares = np.add.reduceat((weighted**2).sum(axis=1), first)
        linear = np.add.reduceat(self.weights[found.feature] * found.value, first)
        return self.bias + linear + 0.5 * ((total**2).sum(axis=1) - squares), total

    def scores(self, rows: int, found: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(rows, found)[0], -30, 30)))


def fit(labels: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], size: int) -> FactorisationMachine:
    """Fit by Adam on the log loss; ``texts`` has the features and values of each labelled text."""
    random = np.random.default_rng(7)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    parameters = np.concatenate([np.zeros((size, 1)), random.normal(0, 0.05, (size, FACTORS))], axis=1).astype(np.float32)
    bias, moment, spread, step = float(np.log(share / (1 - share))), np.zeros_like(parameters), np.zeros_like(parameters), 0
    # small samples are gone through more often, so that every fit takes enough steps
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // max(len(labels), 1))) if len(labels) else 0):
        order = random.permutation(len(labels))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin : begin + BATCH]
            found = Features(
                np.repeat(np.arange(len(chosen)), [len(texts[i][0]) for i in chosen]),
                np.concatenate([texts[i][0] for i in chosen]),
                np.concatenate([texts[i][1] for i in chosen]),
            )
            model = FactorisationMachine(bias, parameters[:, 0], parameters[:, 1:])
            raw, total = model.sums(len(chosen), found)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            slope = (error[found.row] * found.value)[:, None]
            pairs = total[found.row] - parameters[found.feature, 1:] * found.value[:, None]
            gradient = DECAY * parameters
            np.add.at(gradient, found.feature, np.concatenate([slope, slope * pairs], axis=1).astype(np.float32))
            step += 1
            moment += 0.1 * (gradient - moment)
            spread += 0.001 * (gradient**2 - spread)
            parameters -= RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            bias -= RATE * float(error.sum())
    return FactorisationMachine(bias, parameters[:, 0].copy(), parameters[:, 1:].copy())


def _metadata(columns: tuple[pa.Array, ...], rows: int) -> np.ndarray:
    return np.stack([column.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) for column in columns], axis=1) if columns else np.zeros((rows, 0))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS
) -> FactorisationMachine:
    """Learn from one text for each id in a bounded sample of the labelled ones."""

    def packed(column: pa.Array, *others: pa.Array) -> pa.Array:
        own, done, parts = _metadata(others, len(column)), 0, []
        for data, offsets in slices(column):
            rows = len(offsets) - 1
            found = features(data, offsets, own[done : done + rows])
            done += rows
            for start, end in zip(*np.searchsorted(found.row, [np.arange(rows), np.arange(1, rows + 1)]), strict=True):
                parts.append((found.feature[start:end].astype(np.int32).tobytes(), found.value[start:end].tobytes()))
        return pa.StructArray.from_arrays([pa.array([part[i] for part in parts], pa.binary()) for i in (0, 1)], ["feature", "value"])

    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("known_label"))
    sample = known.orderBy(F.xxhash64(doc_id), doc_id).limit(sample_rows)
    pack = F.arrow_udf(packed, "struct<feature binary, value binary>")
    # the sample is bounded, so it goes to the texts and not the texts to it
    found = docs.select(doc_id, text, *metadata).join(F.broadcast(sample), doc_id)
    # an id may have any number of texts; one of them, the same in every run, stands for it
    chosen = found.groupBy(doc_id).agg(F.min_by(F.struct("known_label", text, *metadata), F.xxhash64(text, *metadata)).alias("own")).select("own.*")
    rows = chosen.select("known_label", pack(text_bytes(text), *metadata).alias("found"))
    rows = rows.select("known_label", "found.feature", "found.value").toArrow()
    texts = [
        (np.frombuffer(feature, np.int32), np.frombuffer(value, np.float32))
        for feature, value in zip(rows.column("feature").to_pylist(), rows.column("value").to_pylist(), strict=True)
    ]
    return fit(rows.column("known_label").to_numpy().astype(np.float32), texts, (1 << WORD_BITS) + len(STRUCTURE) + len(metadata))


def quality_score(text: str | Column, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> Column:
    """Probability that a text has the label 1."""

    def scores(column: pa.Array, *others: pa.Array) -> pa.Array:
        own, done, parts = _metadata(others, len(column)), 0, [np.empty(0)]
        for data, offsets in slices(column):
            rows = len(offsets) - 1
            parts.append(model.scores(rows, features(data, offsets, own[done : done + rows])))
            done += rows
        return pa.array(np.concatenate(parts), pa.float64())

    return F.arrow_udf(scores, "double").asNondeterministic()(text_bytes(text), *metadata)


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    model = fit_quality(docs, labels.where(~held_out), metadata=("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model, ("n_chars",)).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
