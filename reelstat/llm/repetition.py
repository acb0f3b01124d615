"""Quality rules on repetition inside a text, read off a suffix array of its words.

Suffixes that share a prefix lie next to each other in the array.  The deepest interval of
common prefixes around a suffix gives the longest string of words that starts there and also
somewhere else in the same text; together these are the text's maximal repeats.  A text is
rejected when they cover too much of it or when one of them is too long.

Texts with null or no words have all figures zero and fail on their word count.  Each row is
judged by itself, so repeated rows and ids get the same verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.text_arrays import SPACE, SpanHashes, documents, find_words, per_row, slices, text_bytes

REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_COVERED_PERCENT = 20
MAX_LONGEST_REPEAT = 100

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string starting there and also elsewhere.

    The last symbol must be unique.  Suffixes are sorted by prefixes of doubled length, each
    time only those that still tie.  The ranks of every doubling are kept, because two equal
    ranks mean an equal prefix of that length: that gives the common prefixes of neighbours.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.empty(n, np.int64)
    ordered = symbols[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    ranks[order] = np.repeat(first, np.diff(np.r_[first, n]))
    levels, tied, length = [], _tied(ranks, np.arange(n)), 1
    while len(tied):
        levels.append(ranks.astype(np.int32))
        key = ranks[tied] * (n + 1) + ranks[tied + length]
        by = np.argsort(key, kind="stable")
        key, tied = key[by], tied[by]
        group = ranks[tied]
        at = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], at, 0))
        key_start = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], at, 0))
        ranks[tied] = group + key_start - group_start
        tied, length = _tied(ranks, tied), length * 2
    suffixes = np.empty(n, np.int64)
    suffixes[ranks] = np.arange(n)
    longest = np.zeros(n + 1, np.int64)
    if levels:
        near = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
        left, right, common = suffixes[near], suffixes[near + 1], np.zeros(len(near), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            common += np.where(levels[k][left + common] == levels[k][right + common], 1 << k, 0)
        longest[left] = common
        longest[right] = np.maximum(longest[right], common)
    return longest[:n]


def _tied(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Those of ``positions`` whose rank occurs more than once."""
    return positions[np.bincount(ranks[positions], minlength=len(ranks))[ranks[positions]] > 1]


def _figures(data: np.ndarray, offsets: np.ndarray, repeat_words: int) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    inside = ~SPACE[data]
    words = find_words(inside, offsets)
    counts = per_row(words.row, texts)
    row_of = np.repeat(np.arange(texts), np.diff(offsets))
    # one unique symbol closes each text, and a word's symbol holds its text: repeats stay inside one text
    _, symbol = np.unique(
        SpanHashes(data).of(words.start, words.end) + words.row.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F),
        return_inverse=True,
    )
    place = np.arange(len(symbol)) + words.row
    symbols = np.arange(len(symbol) + texts) + len(symbol)
    symbols[place] = symbol
    row = np.repeat(np.arange(texts), counts + 1)
    longest = longest_repeats(symbols)
    repeated = np.flatnonzero(longest >= repeat_words)
    change = np.bincount(repeated, minlength=len(symbols) + 1) - np.bincount(repeated + longest[repeated], minlength=len(symbols) + 1)
    covered = np.cumsum(change[:-1]) > 0
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, row[repeated], longest[repeated])
    raw = data.tobytes()
    doubled = np.zeros(texts, np.int64)
    for i in range(texts):
        lines = [line for line in raw[offsets[i] : offsets[i + 1]].split(b"\n") if line.strip()]
        doubled[i] = len(lines) - len(set(lines))
    return {
        "n_words": counts,
        "word_chars": per_row(row_of[inside & ((data & 0xC0) != 0x80)], texts),
        "n_symbols": per_row(row_of[SYMBOL[data]], texts),
        "n_dup_lines": doubled,
        "n_repeat_words": per_row(row[covered], texts),
        "longest_repeat": most,
    }


def repetition(text: str | Column, repeat_words: int = REPEAT_WORDS) -> Column:
    """Struct of a text's figures on words, symbols, repeated lines and repeated word strings.

    ``n_repeat_words`` counts the words inside any string of at least ``repeat_words`` words
    that occurs twice or more in the text; ``longest_repeat`` is the longest such string.
    """

    def figures(column: pa.Array) -> pa.Array:
        parts = [_figures(data, offsets, repeat_words) for data, offsets in slices(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.empty(0, np.int64), *(part[name] for part in parts)]), pa.int64()) for name in FIGURES],
            list(FIGURES),
        )

    kind = ", ".join(f"{name} long" for name in FIGURES)
    # marked so that Spark runs it once per row, not again for each use of a field
    return F.arrow_udf(figures, f"struct<{kind}>").asNondeterministic()(text_bytes(text))


def too_repetitive(figures: str) -> Column:
    """True if a text has too few words, or repeats cover over a fifth of them."""
    n_words, n_repeat = F.col(f"{figures}.n_words"), F.col(f"{figures}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_COVERED_PERCENT * n_words)


def passes_rules(figures: str, max_longest: int = MAX_LONGEST_REPEAT) -> Column:
    """The verdict: not too repetitive as a whole, and no single repeat beyond ``max_longest`` words."""
    return ~too_repetitive(figures) & (F.col(f"{figures}.longest_repeat") <= max_longest)


def run_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the figures and whether the rules keep it."""
    rated = documents(spark, data_dir).select("doc_id", repetition("text").alias("found"))
    return rated.select(
        "doc_id",
        *(F.col(f"found.{name}") for name in FIGURES),
        too_repetitive("found").alias("base_failed"),
        passes_rules("found").alias("kept"),
    )
