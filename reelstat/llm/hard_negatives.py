"""Hard negatives for contrastive training: vectors of another label that score close to a true match.

Scores are inner products of vectors whose components are scaled and rounded down, so they are
whole numbers (exact below 2^53) and don't depend on the order of sums.

One more component gives all candidates of a block the same length, which turns the largest
inner product into the smallest distance.  On these points a cover tree is built: each node's
children are centres that lie further apart than any of its points lies from the nearest centre.
A query's products with the points under a node differ from that with its centre by at most
the query's length times the covering radius.  The search takes nodes by this bound, best
first, skips those outside the scores asked for, and compares each remaining leaf in full.

Every block of queries meets every tree; the tables joined for this have one row a block, and
each pair of blocks returns a bounded number of rows a query.

Rows with a null label or vector, or with a null or non-finite component, take no part.  Shorter
vectors count as if filled with zeros.  A row never matches its own id.  An anchor id that occurs
more than once is searched with its smallest row; of other ids, each row is a candidate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.text_arrays import written

SCALE = 256
TREE_ROWS = 8192
LEAF_ROWS = 512
BRANCHES = 8
QUERIES_AT_ONCE = 1000
ROWS = "id long, label int, vector binary"


def usable_rows(vectors: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """Rows that can be compared, with their scaled components as packed 64-bit floats."""

    def scaled(column: pa.Array) -> pa.Array:
        return pa.array([np.floor(np.array(row.as_py(), np.float64) * SCALE).tobytes() for row in column], pa.binary())

    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).alias("vector"))
    return rows.select("id", "label", F.arrow_udf(_typed(scaled), "binary")("vector").alias("vector"))


def _typed(function):
    """Marks a function from one column to another, for functions defined inside others."""
    function.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return function


def matrix(vectors: pa.Array) -> np.ndarray:
    """Packed vectors as rows, the shorter ones filled with zeros."""
    rows = [np.frombuffer(row.as_py(), np.float64) for row in vectors]
    filled = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, values in zip(filled, rows, strict=True):
        row[: len(values)] = values
    return filled


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, which may differ in width."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


class CoverTree:
    """Points of one block, ordered by leaf, and the nodes over them."""

    def __init__(self, points: np.ndarray):
        squares = np.einsum("ij,ij->i", points, points)
        lifted = np.column_stack([points, np.sqrt(squares.max(initial=0) - squares)])
        self.order = np.arange(len(points))
        # by node: centre, covering radius, range in the order of points, child nodes
        self.centre, self.radius, self.range, self.children = [0], [0.0], [(0, len(points))], [[]]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            start, stop = self.range[node]
            own = self.order[start:stop]
            distance = np.linalg.norm(lifted[own] - lifted[self.centre[node]], axis=1)
            self.radius[node] = float(distance.max())
            if stop - start <= LEAF_ROWS or not self.radius[node]:
                continue
            centres, nearest = [self.centre[node]], np.zeros(len(own), np.int64)
            while len(centres) < BRANCHES and distance.any():
                # the farthest point becomes the next centre
                centres.append(own[distance.argmax()])
                other = np.linalg.norm(lifted[own] - lifted[centres[-1]], axis=1)
                nearest[other < distance] = len(centres) - 1
                distance = np.minimum(distance, other)
            self.order[start:stop] = own[np.argsort(nearest, kind="stable")]
            for centre, size in zip(centres, np.bincount(nearest, minlength=len(centres)).tolist(), strict=True):
                self.children[node].append(len(self.centre))
                waiting.append(len(self.centre))
                self.centre.append(centre)
                self.radius.append(0.0)
                self.range.append((start, start + size))
                self.children.append([])
                start += size
        self.points = points


def best_matches(
    tree: CoverTree, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, asked: dict[str, np.ndarray], same_label: bool, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Question, id and score of the ``most`` best rows for each question.

    ``asked`` holds each question's ``query`` (a row of ``queries``), own ``id`` and ``label``, and
    the least and greatest score wanted (``low``, ``high``).  Ties go to the smaller id.
    """
    query, low, high = asked["query"], asked["low"], asked["high"]
    # rounding may shift a bound by far less than one
    spread = np.linalg.norm(queries, axis=1)[:, None] * np.array(tree.radius) * (1 + 1e-9) + 1
    middle = _product(queries, tree.points[tree.centre])
    above, below = (middle + spread)[query], (middle - spread)[query]
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    least = low.copy()
    waiting = [(0.0, 0)]
    while waiting:
        _, node = heapq.heappop(waiting)
        open_ = np.flatnonzero((above[:, node] >= least) & (below[:, node] <= high))
        if not len(open_):
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(waiting, (-float(np.minimum(above[open_, child], high[open_]).max()), child))
            continue
        rows = tree.order[slice(*tree.range[node])]
        scores = _product(queries, tree.points[rows])[query[open_]]
        hit = (scores >= least[open_, None]) & (scores <= high[open_, None]) & (ids[rows] != asked["id"][open_, None])
        hit &= (labels[rows] == asked["label"][open_, None]) == same_label
        question, place = np.nonzero(hit)
        found = tuple(map(np.append, found, (open_[question], ids[rows[place]], scores[question, place])))
        found = tuple(column[np.lexsort((found[1], -found[2], found[0]))] for column in found)
        rank = np.arange(len(found[0])) - np.searchsorted(found[0], found[0])
        full = rank == most - 1
        least[found[0][full]] = found[2][full]
        found = tuple(column[rank < most] for column in found)
    return found


def _in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """One row for each ``most`` rows of a partition: they follow each other in an Arrow stream."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, waiting[0].schema) as stream:
                stream.write_table(pa.Table.from_batches(waiting).combine_chunks())
            return pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                if waiting and sum(map(len, waiting)) + len(part) > most:
                    yield packed()
                    waiting.clear()
                waiting.append(part)
        if waiting:
            yield packed()

    return rows.mapInArrow(blocks, "block binary")


def _search(candidates: DataFrame, questions: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, match_id, item, score): the best rows of every block of candidates for each question."""

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for rows, block in zip(batch.column(0), batch.column(1), strict=True):
                if rows != last:
                    last, table = rows, pa.ipc.open_stream(rows.as_buffer()).read_all()
                    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
                    tree = CoverTree(matrix(table["vector"]))
                asked = pa.ipc.open_stream(block.as_buffer()).read_all()
                each = asked["items"].combine_chunks()
                query = np.repeat(np.arange(len(asked)), each.value_lengths().to_numpy())
                items = each.flatten()
                question = {"query": query, "id": asked["id"].to_numpy()[query], "label": asked["label"].to_numpy()[query]}
                question |= {name: items.field(name).to_numpy().astype(np.float64) for name in ("low", "high")}
                which, match, score = best_matches(tree, ids, labels, matrix(asked["vector"]), question, same_label, most)
                columns = [question["id"][which], items.field("item").to_numpy()[which], match, np.clip(score, -(2.0**62), 2.0**62).astype(np.int64)]
                yield pa.record_batch(columns, ["anchor_id", "item", "match_id", "score"])

    pairs = _in_blocks(candidates, TREE_ROWS).select(F.col("block").alias("rows")).crossJoin(_in_blocks(questions, QUERIES_AT_ONCE))
    found = pairs.mapInArrow(matches, "anchor_id long, item long, match_id long, score long")
    order = Window.partitionBy("anchor_id", "item").orderBy(F.desc("score"), "match_id")
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best rows of other labels.

    ``is_anchor`` is a condition on ``id``.  A negative scores between the two given percentages of
    the positive's score.
    """
    rows = written(usable_rows(vectors, vec_id, vector, label), "candidate_vectors")
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("item"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    found = _search(rows, anchors.withColumn("items", any_score), True, positives)
    # 64-bit products of the scores and percentages
    low, high = (F.expr(f"cast({way}(cast(score as decimal(20,0)) * {share} / 100) as long)") for way, share in zip(("ceil", "floor"), percent, strict=True))
    item = F.struct(F.col("match_id").alias("item"), low.alias("low"), high.alias("high"), F.col("score").alias("positive_score"))
    best = found.groupBy("anchor_id").agg(F.collect_list(item).alias("items"))
    questions = written(anchors.join(best, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    mined = _search(rows, questions, False, negatives)
    scores = questions.select(F.col("id").alias("anchor"), F.inline("items")).select("anchor", F.col("item").alias("positive_id"), "positive_score")
    joined = mined.join(scores.distinct(), (F.col("anchor_id") == F.col("anchor")) & (F.col("item") == F.col("positive_id")))
    return joined.select("anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
