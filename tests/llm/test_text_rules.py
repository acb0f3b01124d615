"""Repetition rules, secrets and benchmark passages against plain Python versions."""

import re
from collections import Counter

import pytest

from reelstat.llm import secrets
from reelstat.llm.decontamination import benchmark_hits
from reelstat.llm.repetition import longest_repeats, repetition
from reelstat.llm.secrets import masked, with_secrets
from tests.llm.conftest import sentence, table


def test_longest_repeats_match_all_pairs():
    import random

    import numpy as np

    rng = random.Random(1)
    for _ in range(30):
        symbols = [rng.randrange(3) for _ in range(40)] + [99]
        common = lambda i, j: next(n for n in range(41) if symbols[i + n : i + n + 1] != symbols[j + n : j + n + 1] or j + n > 40)
        expected = [max(common(min(i, j), max(i, j)) for j in range(41) if j != i) for i in range(41)]
        assert longest_repeats(np.array(symbols)).tolist() == expected


def test_repetition_counts_words_in_repeated_windows(spark, texts):
    got = {row.doc_id: row.found for row in table(spark, texts).select("doc_id", repetition("text").alias("found")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        found = got[i]
        assert (found.n_words, found.word_chars, found.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert found.n_dup_lines == len(lines) - len(set(lines))


# invented credentials
SECRETS = [
    (None, []),
    ("", []),
    ("password: token: abcdefgh", []),
    ("🙂 PassWord = 'abcdef12' AKIA" + "A" * 16, [(2, 0, 22), (24, 1, 44)]),
    ("secret:short api_key=longer1 " + "0a" * 12, [(13, 0, 28), (29, 2, 53)]),
    ("aB3dE5gH7jK9mN1pQ3sT5vX7 alone", []),
    ("user: bob at https://db.example.org/x aB3dE5gH7jK9mN1pQ3sT5vX7", [(13, 4, 37), (38, 3, 62)]),
]


def test_secrets_stand_alone_or_need_their_counterparts(spark):
    docs = table(spark, [text for text, _ in SECRETS])
    for row in with_secrets(docs, name="found").withColumn("hidden", masked("text", "found")).collect():
        assert [tuple(span) for span in row.found] == SECRETS[row.doc_id][1]
        if row.found:
            assert row.text[row.found[0].start : row.found[0].end] not in row.hidden
        else:
            assert row.hidden == row.text


def plain_secrets(text):
    """The same rules, comparing every part with every other."""
    spans = lambda pattern, rank, least=0, group=0: [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    strong = spans(secrets.ASSIGN, 0, 6, 2) + spans(secrets.ACCESS, 1) + spans(secrets.HEX, 2)
    near = lambda a, b, reach: max(a[0] - b[2], b[0] - a[2]) < reach
    apart = lambda found: [own for own in found if not any(near(own, other, 0) for other in strong)]
    names, endpoints = spans(secrets.IDENTIFIER, 5), apart(spans(secrets.ENDPOINT, 4))
    reach = secrets.REACH + 1
    by_name = lambda own: any(near(own, other, reach) for other in names)
    by_address = lambda own: not any(near(own, other, 0) for other in spans(secrets.ENDPOINT, 4)) and any(near(own, other, reach) for other in spans(secrets.ENDPOINT, 4))
    values = [own for own in apart(spans(secrets.VALUE, 3)) if by_name(own) or by_address(own)]
    return sorted(strong + values + [own for own in endpoints if any(near(own, other, reach) for other in values)])


def test_linked_parts_equal_a_comparison_of_all(spark):
    """On random texts made of parts of credentials, all invented, and filler."""
    import random

    rng = random.Random(8)
    parts = ["aB3dE5gH7jK9mN1pQ3sT5vX7", "k3j5h2g6f4d8s9a1q7w0", "123e4567-e89b-12d3-a456-426614174000", "user: bob", "client_id=x12", "https://db.example.org/x", "AKIA" + "B7" * 8]
    parts += ["ftp://h/k3j5h2g6f4d8s9a1q7w0", "password=longer12", "0a" * 12, "é🙂", "w " * 140, "w " * 30, "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)] + [" ".join(rng.choices(parts, k=700))]
    hidden = 0
    for row in with_secrets(table(spark, texts), name="found").withColumn("hidden", masked("text", "found")).collect():
        assert [tuple(span) for span in row.found] == plain_secrets(row.text)
        kept, place = "", 0
        for start, _, end in row.found:
            if start >= place:
                kept += row.text[place:start] + secrets.MASK
            place = max(place, end)
        assert row.hidden == kept + row.text[place:]
        hidden += len(row.found)
    assert hidden > 500


def test_a_pair_is_linked_wherever_it_stands(spark):
    pair = "user: bob " + "w " * 140 + "k3j5h2g6f4d8s9a1q7w0"
    docs = table(spark, ["x " * (start // 2) + pair for start in range(0, 700, 20)])
    assert [len(row[0]) for row in with_secrets(docs).select("secrets").collect()] == [1] * 35


@pytest.mark.parametrize("block_bytes", [32 << 20, 500])
def test_benchmark_hits_match_all_windows(spark, texts, block_bytes):
    import random

    rng = random.Random(9)
    items = [" ".join((texts[5] or "").split()[3:33]).upper(), texts[40], sentence(rng, 20), "One", "", None, "w1x w2x", " ".join((texts[8] or "").split()[:13])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    hits = {row.doc_id: row for row in benchmark_hits(table(spark, texts), bench, block_bytes=block_bytes).collect()}
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    lower = lambda text: pattern.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    for i, text in enumerate(texts):
        words, hit, found = lower(text), set(), set()
        for item, other in enumerate(map(lower, items)):
            size = min(13, len(other))
            windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if other else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        assert (hits[i].n_words, hits[i].n_hit, hits[i]["items"]) == (len(words), len(hit), sorted(found))
