"""Near-duplicate texts by SimHash, found in a Gray-order hierarchical index.

A text's fingerprint has a bit set where over half of its shingles' hashes have it.  Texts
whose fingerprints differ in few bits are linked, and linked texts form groups.

Fingerprints are first dealt out by blocks of their bits: of ``max_bits + 1`` blocks, two
fingerprints within ``max_bits`` agree on at least one (on more, if there are more blocks).
Within such a bucket they are sorted by Gray rank, which puts fingerprints with long common
bit patterns side by side, and stacked into a tree.  A node holds the bits that everything
below it shares and that its parent does not hold yet.  A search adds up the differences on
the way down and leaves out a whole node once they exceed the limit; it takes in a whole node
if its free bits cannot lead beyond the limit.

Null and word-less texts have fingerprint zero and are linked like any other.  Repeated rows
fall into one group.  The smallest non-null id names a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.text_arrays import documents, text_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FAN_OUT = 8
#: Fingerprints of one bucket that are searched together; larger buckets are cut up.
BLOCK_ROWS = 4096
FRONTIER = 2_000_000
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; A-Z count as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - shingle_words + 1]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[shingle_words - 1 :].tolist(), strict=True)])
    set_bits = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for i in range(0, len(rows), 65536):
        set_bits += np.unpackbits(rows[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(rows)).tobytes(), "big")


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits of a text's SimHash as a long."""

    def fingerprints(column: pa.Array) -> pa.Array:
        values = [fingerprint_of(value.as_py(), shingle_words) for value in column]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long").asNondeterministic()(text_bytes(text))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """Trees over the fingerprints of several buckets; ``buckets`` and ``values`` are parallel."""

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        self.order = np.lexsort((gray_rank(values), buckets))
        self.values = values[self.order]
        _, self.root_of = np.unique(buckets[self.order], return_inverse=True)
        group = self.root_of
        #: per level from the leaves up: shared bits, their values, first child, first leaf
        levels = [(np.full(len(values), ALL_BITS), self.values, np.arange(len(values) + 1), np.arange(len(values) + 1))]
        low, high = self.values, self.values
        while len(group) > self.root_of[-1] + 1:
            head = np.r_[True, group[1:] != group[:-1]]
            place = np.arange(len(group)) - np.maximum.accumulate(np.where(head, np.arange(len(group)), 0))
            first = np.flatnonzero(place % FAN_OUT == 0)
            low, high, group = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first), group[first]
            children = np.r_[first, len(place)]
            levels.append((~(low ^ high), low, children, levels[-1][3][children]))
        self.levels = levels

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``values`` that link all fingerprints within ``max_bits``.

        Where a whole node lies within the limit, only its first leaf is paired.
        """
        for shared, _, _, leaves in self.levels[1:]:
            close = np.flatnonzero(np.bitwise_count(~shared) <= max_bits)
            for node in close[np.diff(leaves)[close] > 1]:
                inside = self.order[leaves[node] : leaves[node + 1]]
                yield np.full(len(inside) - 1, inside[0]), inside[1:]
        widest = int(np.bincount(self.root_of).max())
        step = max(1, FRONTIER // widest)
        for begin in range(0, len(self.values), step):
            query = np.arange(begin, min(begin + step, len(self.values)))
            node, differing, held = self.root_of[query], np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
            for level in range(len(self.levels) - 1, -1, -1):
                shared, pattern, children, leaves = self.levels[level]
                differing = differing + np.bitwise_count((self.values[query] ^ pattern[node]) & shared[node] & ~held)
                free = np.bitwise_count(~shared[node])
                near = (differing <= max_bits) & (leaves[node + 1] > query + 1)
                whole = near & (differing + free <= max_bits) & (leaves[node] != query)
                yield self.order[query[whole]], self.order[leaves[node[whole]]]
                if not level:
                    break
                down = np.flatnonzero(near & ~whole)
                counts = children[node[down] + 1] - children[node[down]]
                held = np.repeat(shared[node[down]], counts)
                offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                query, differing, node = np.repeat(query[down], counts), np.repeat(differing[down], counts), np.repeat(children[node[down]], counts) + offset


def _spanning_links(buckets: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each fingerprint of a bucket, which join the same groups as all links."""
    label = np.arange(len(values))
    for a, b in GrayIndex(buckets, values).links(max_bits):
        while len(a):
            a, b = label[a], label[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(label, a, b)
            while (label[label] != label).any():
                label = label[label]
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def _bucket_links(max_bits: int):
    """Links of each bucket, from partitions that hold whole buckets in sorted order."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.int64)

        def of(rows: np.ndarray) -> pa.RecordBatch:
            a, b = _spanning_links(rows[0], rows[1].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            kept = np.concatenate([kept, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            whole = int(np.searchsorted(kept[0], kept[0][-1])) if kept.shape[1] else 0
            if whole >= BLOCK_ROWS:
                yield of(np.ascontiguousarray(kept[:, :whole]))
                kept = kept[:, whole:]
        if kept.shape[1]:
            yield of(np.ascontiguousarray(kept))

    return links


def _bit_keys(value: Column, blocks: int, max_bits: int) -> Column:
    """A hash for each choice of the blocks of bits on which two near fingerprints may agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(masks)))


def fingerprint_components(values: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vertex, component) for the distinct fingerprints in ``values`` (fp) that have a link.

    A bucket of over ``block_rows`` fingerprints is cut into parts, and each pair of parts is
    searched in a task of its own.
    """
    count = values.count()
    blocks = next(b for b in range(max_bits + 1, 65) if b - max_bits >= 4 or count >> (64 * (b - max_bits) // b) < block_rows // 4)
    keyed = values.select("fp", F.explode(_bit_keys(F.col("fp"), blocks, max_bits)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > block_rows).select("key", F.ceil(F.col("count") / block_rows).alias("parts"))
    part = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("parts"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
    )
    dealt = keyed.join(large, "key", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(cells)).alias("bucket"), "fp"
    )
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return connected_components(dealt.mapInArrow(_bucket_links(max_bits), "a long, b long"))


def near_duplicates(
    docs: DataFrame, text_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per row its id, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id of its group.

    Texts are copied by the thousand in practice, so fingerprints are made distinct first.
    """
    rows = docs.select(F.col(text_id).alias("id"), fingerprint(text, shingle_words).alias("fp")).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("id").alias("low"))
    groups = fingerprint_components(distinct.select("fp"), max_bits)
    placed = distinct.join(groups, distinct.fp == groups.vertex, "left").select("fp", "low", F.coalesce("component", "fp").alias("component"))
    named = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    of_fingerprint = placed.join(named, "component").select("fp", "component_id")
    return rows.join(of_fingerprint, "fp").select(
        F.col("id").alias(text_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are within four bits, directly or through others."""
    return near_duplicates(documents(spark, data_dir))
