"""Hard negatives against a comparison of all pairs, on vectors made up for the tests."""

import math

import numpy as np

from reelstat.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, id long, item long, score string, rows string"


def expected(rows, is_anchor):
    """All (anchor, positive, rank, negative, positive score, negative score)."""
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64), label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(vector, other, strict=False))), i, kind) for i, other, kind in usable if i != anchor)
        for positive, i, _ in [row for row in scored if row[2] == label][:5]:
            inside = [row for row in scored if row[2] != label and 30 * -positive <= 100 * -row[0] <= 90 * -positive]
            found |= {(anchor, i, rank, row[1], -positive, -row[0]) for rank, row in enumerate(inside[:10], 1)}
    return found


def mined(spark, rows, condition):
    table = spark.createDataFrame([(*row, 1, 2, "a", "b") for row in rows], COLUMNS)
    found = [tuple(row) for row in hard_negatives.hard_negatives(table, condition).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_same_negatives_as_comparing_all_pairs(spark, monkeypatch):
    """With small blocks and leaves, many equal vectors, and vectors that can't be used."""
    for name, value in (("TREE_ROWS", 150), ("LEAF_ROWS", 8), ("QUERIES_AT_ONCE", 7)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[rng.integers(12)] + rng.normal(size=6) * 0.2).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(1000 + i, rows[3][1], i % 4) for i in range(200)]
    rows += [(2000, None, 1), (2010, [math.nan] * 6, 1), (2020, [math.inf] * 6, 1), (2030, [None, 1.0], 1), (2040, [1.0] * 6, None), (2050, [0.5, 0.5], 2), (2060, [], 3)]
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert mined(spark, rows, "id % 10 = 0") == want


def test_no_rows_and_no_partners(spark):
    assert mined(spark, [], "true") == set()
    assert mined(spark, [(1, [1.0], 0)], "true") == set()
    assert mined(spark, [(1, [1.0], 0), (2, [0.5], 1)], "true") == set()
