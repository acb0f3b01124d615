"""Removes byte strings of a given length that occur more than once in a collection of texts.

Comparing all suffixes of a collection is out of reach, but equal strings of ``length`` bytes
share an anchor: the place in them where the hash of the next ``KEY_BYTES`` bytes is smallest.
Only the surroundings of anchors that occur more than once can hold repeated strings.

* Surroundings that are equal as a whole are repeated as a whole; that settles copies and the
  inside of common passages by counting.
* The distinct surroundings of an anchor are compared by building a suffix array of them column
  by column.  Each round puts one more symbol before every text and updates the order of the
  suffixes and the common prefixes of neighbours.  As all texts are aligned on their anchor,
  only suffixes from the same column can match, so one column's order is all that is kept.
* Where one anchor has more than ``BLOCK_TEXTS`` distinct surroundings, their strings are
  counted by hash instead, spread over all tasks.

Strings never cross from one text to the next; null texts are empty.  Repeated rows count as
copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.text_arrays import SpanHashes, documents, mix, slices, text_bytes, written

LENGTH = 200
KEY_BYTES = 32
BLOCK_TEXTS = 20_000
ROWS_AT_ONCE = 200
#: Stands for places before or after a text; equal to nothing.
OUTSIDE = 256


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, key_bytes: int) -> tuple[np.ndarray, np.ndarray, SpanHashes]:
    """Places whose key hash is the smallest in some string of ``length`` bytes, and those hashes."""
    spans, width = SpanHashes(data), length - key_bytes + 1
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), spans
    start = np.arange(len(data) - key_bytes + 1)
    keys = spans.of(start, start + key_bytes) | np.uint64(1)
    lowest = _extreme(keys, width, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)]
    lowest[np.arange(len(lowest)) + length > ends] = 0
    around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero(_extreme(around, width, np.maximum)[: len(keys)] == keys)
    return places, keys[places], spans


def _anchors(length: int, key_bytes: int):
    """(row, place, key, around) of all anchors; ``around`` identifies the anchor's surroundings."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = batch.column(0).to_numpy(), 0
            for data, offsets in slices(batch.column(1)):
                places, keys, spans = find_anchors(data, offsets, length, key_bytes)
                text = np.searchsorted(offsets, places, side="right") - 1
                left = np.maximum(places - (length - key_bytes), offsets[text])
                right = np.minimum(places + length, offsets[text + 1])
                cut = (places - left).astype(np.uint64) * np.uint64(length * 2) + (right - places).astype(np.uint64)
                around = mix(spans.of(left, right) + mix(cut))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[done + text]), pa.array((places - offsets[text]).astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(around.view(np.int64))],
                    ["row", "place", "key", "around"],
                )
                done += len(offsets) - 1

    return anchors


def _surroundings(length: int, key_bytes: int):
    """Cuts the bytes around given anchors out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {"row": [], "place": [], "key": [], "single": [], "missing": [], "bytes": []}
            for row, text, anchors in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for anchor in anchors:
                    begin = anchor["place"] - (length - key_bytes)
                    found["row"].append(row)
                    found["missing"].append(max(0, -begin))
                    found["bytes"].append(text[max(0, begin) : anchor["place"] + length])
                    for name in ("place", "key", "single"):
                        found[name].append(anchor[name])
            yield pa.RecordBatch.from_pydict(
                found,
                pa.schema({"row": pa.int64(), "place": pa.int32(), "key": pa.int64(), "single": pa.bool_(), "missing": pa.int32(), "bytes": pa.binary()}),
            )

    return cut


def repeated_columns(group: np.ndarray, symbols: np.ndarray, length: int) -> np.ndarray:
    """For each text and column, whether the string from there occurs in another text of its group.

    ``symbols`` has a row per text, aligned by column, and texts of a group stand together.
    """
    texts, columns = symbols.shape
    found = np.zeros((texts, columns - length + 1), bool)
    order = np.arange(texts)
    #: for each suffix in order, the column before which its match with the one above ends
    matched = np.full(texts, columns)
    matched[np.r_[True, group[1:] != group[:-1]]] = 0
    for column in range(columns - 1, -1, -1):
        symbol = symbols[order, column]
        by = np.argsort(group[order] * (OUTSIDE + 1) + symbol, kind="stable")
        above, below = by[:-1], by[1:]
        same = (symbol[above] == symbol[below]) & (symbol[below] != OUTSIDE) & (group[order[above]] == group[order[below]])
        renewed = np.full(texts, column)
        pairs = np.flatnonzero(same)
        if len(pairs):
            # the common prefix of two suffixes is the shortest among those between them
            between = np.stack([above[pairs] + 1, below[pairs] + 1], axis=1).ravel()
            renewed[pairs + 1] = np.maximum(np.minimum.reduceat(np.r_[matched, columns], between)[::2], column + 1)
        order, matched = order[by], renewed
        if column <= columns - length:
            long = matched >= column + length
            found[order, column] = long | np.r_[long[1:], False]
    return found


def _compare(length: int, key_bytes: int):
    """(row, begin, end) of repeated strings, from partitions sorted by anchor key."""
    width = 2 * length - key_bytes

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        symbols = np.full((len(rows), width), OUTSIDE, np.int16)
        for i, (missing, text) in enumerate(zip(rows["missing"].to_pylist(), rows["bytes"].to_pylist(), strict=True)):
            symbols[i, missing : missing + len(text)] = np.frombuffer(text, np.uint8)
        _, group = np.unique(rows["key"].to_numpy(), return_inverse=True)
        found = repeated_columns(group, symbols, length)
        found &= rows["single"].to_numpy()[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        text, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        start = rows["place"].to_numpy()[text] - (length - key_bytes)
        return pa.RecordBatch.from_arrays([pa.array(rows["row"].to_numpy()[text]), pa.array(start + first), pa.array(start + last + length)], ["row", "begin", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            kept = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            keys = kept["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole >= BLOCK_TEXTS // 4:
                yield ranges(kept.slice(0, whole).combine_chunks())
                kept = kept.slice(whole).combine_chunks()
        if kept is not None and len(kept):
            yield ranges(kept.combine_chunks())

    return compare


def _strings(length: int, key_bytes: int):
    """A hash for every string of ``length`` bytes around an anchor."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, place, _, _, missing, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                begin = np.arange(max(0, len(text) - length + 1))
                hashes = SpanHashes(np.frombuffer(text, np.uint8)).of(begin, begin + length)
                begin = begin + place - (length - key_bytes) + missing
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(begin), row)), pa.array(begin), pa.array(hashes.view(np.int64))], ["row", "begin", "hash"])

    return strings


def repeated_ranges(rows: DataFrame, length: int = LENGTH, key_bytes: int = KEY_BYTES, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """(row, begin, end) of byte ranges made up of repeated strings; ``rows`` has (row, text)."""
    anchors = rows.mapInArrow(_anchors(length, key_bytes), "row long, place int, key long, around long")
    repeated = anchors.groupBy("key").count().where("count > 1").select("key")
    shared = written(anchors.join(repeated, "key"), "anchors")
    alike = shared.groupBy("key", "around").agg(F.count("*").alias("times"), F.min(F.struct("row", "place")).alias("first"))
    alike = written(alike, "surroundings")

    whole = shared.join(alike.where("times > 1").select("key", "around"), ["key", "around"])
    whole = whole.select("row", F.greatest(F.col("place") - (length - key_bytes), F.lit(0)).cast("long").alias("begin"), (F.col("place") + length).cast("long").alias("end"))

    distinct = alike.groupBy("key").count().where("count > 1")
    chosen = alike.join(distinct, "key").select("first.row", F.struct("first.place", "key", (F.col("times") == 1).alias("single"), (F.col("count") > block_texts).alias("large")).alias("anchor"))
    by_row = chosen.groupBy("row").agg(F.collect_list("anchor").alias("anchors"))
    texts = rows.join(by_row, "row")

    def around(large: bool) -> DataFrame:
        own = texts.select("row", "text", F.filter("anchors", lambda anchor: anchor["large"] == large).alias("anchors")).where(F.size("anchors") > 0)
        return own.mapInArrow(_surroundings(length, key_bytes), "row long, place int, key long, single boolean, missing int, bytes binary")

    compared = around(False).repartition("key").sortWithinPartitions("key").mapInArrow(_compare(length, key_bytes), "row long, begin long, end long")
    found = whole.unionAll(compared)
    if distinct.where(F.col("count") > block_texts).isEmpty():
        return found
    strings = around(True).mapInArrow(_strings(length, key_bytes), "row long, begin long, hash long").distinct()
    twice = strings.groupBy("hash").count().where("count > 1").select("hash")
    return found.unionAll(strings.join(twice, "hash").select("row", "begin", (F.col("begin") + length).alias("end")))


def _cut_out(data: bytes, ranges: list[dict[str, int]] | None) -> tuple[int, int, bytes]:
    """Number of bytes in the ranges, of maximal runs of them, and all other bytes."""
    parts, done, runs = [], 0, 0
    for begin, end in sorted((own["begin"], min(own["end"], len(data))) for own in ranges or ()):
        if begin > done or not runs:
            parts.append(data[done:begin])
            runs += 1
        done = max(done, end)
    kept = b"".join([*parts, data[done:]])
    return len(data) - len(kept), runs, kept


def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Per row its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left."""

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in columns:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                found = [_cut_out(data, own) for data, own in zip(texts.slice(start, ROWS_AT_ONCE).to_pylist(), ranges.slice(start, ROWS_AT_ONCE).to_pylist(), strict=True)]
                fields = [pa.array([own[i] for own in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
                yield pa.StructArray.from_arrays(fields, ["n_removed", "n_spans", "kept"])

    keyed = docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("id"), F.coalesce(text_bytes(text), F.lit(b"")).alias("text"))
    ranges = repeated_ranges(keyed.select("row", "text"), length).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    cut_out = F.arrow_udf(cut, "struct<n_removed long, n_spans long, kept binary>").asNondeterministic()
    done = keyed.join(ranges, "row", "left").select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut_out("text", "ranges").alias("cut"))
    return done.select(F.col("id").alias(doc_id), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is repeated text and a digest of what is left."""
    cut = without_repeats(documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
