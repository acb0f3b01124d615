"""Near duplicates and repeated byte strings against brute force."""

import numpy as np
import pytest

from reelstat.llm.components import connected_components
from reelstat.llm.repeated_spans import repeated_ranges, without_repeats
from reelstat.llm.simhash import fingerprint_components, near_duplicates
from tests.llm.conftest import table


def smallest_reachable(links, vertices):
    label = {vertex: vertex for vertex in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {row.vertex: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable(links[:-1], {v for link in links[:-1] for v in link})


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_fingerprint_groups_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.integers(-(2**62), 2**62, 12)
    values = {0, -1}
    for centre in centres.tolist():
        for _ in range(25):
            bits = rng.choice(64, rng.integers(0, 5), replace=False)
            flipped = np.int64(centre).view(np.uint64) ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64), initial=np.uint64(0))
            values.add(int(flipped.view(np.int64)))
    values = sorted(values)
    near = [(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 4]
    rows = spark.createDataFrame([(value,) for value in values], "fp long")
    found = {row.vertex: row.component for row in fingerprint_components(rows, block_rows=block_rows).collect()}
    expected = smallest_reachable(near, values)
    assert {value: found.get(value, value) for value in values} == expected


def test_copies_and_empty_texts_form_groups(spark, texts):
    rows = {row.doc_id: row for row in near_duplicates(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].component_id for i in (52, 53, 54)] == [0, 1, 2]
    empty = [i for i, text in enumerate(texts) if not (text or "").split()]
    assert {(rows[i].fingerprint, rows[i].component_id) for i in empty} == {("0" * 16, empty[0])}


@pytest.mark.parametrize("block_texts", [20_000, 1])
def test_repeated_ranges_cover_all_strings_found_twice(spark, texts, block_texts):
    data = [(text or "").encode() for text in texts]
    rows = spark.createDataFrame([(i, bytearray(text)) for i, text in enumerate(data)], "row long, text binary")
    found = [set() for _ in data]
    for row in repeated_ranges(rows, 200, 32, block_texts).collect():
        found[row.row].update(range(row.begin, min(row.end, len(data[row.row]))))
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    for text, own in zip(data, found, strict=True):
        assert own == {i + j for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for j in range(200)}


def test_repeated_rows_count_as_copies(spark):
    text = " ".join(map(str, range(200)))
    docs = table(spark, [text]).unionAll(table(spark, [text]))
    assert [(row.n_removed, row.n_spans, bytes(row.kept)) for row in without_repeats(docs).collect()] == [(len(text), 1, b"")] * 2
    assert without_repeats(docs.limit(0)).count() == 0
