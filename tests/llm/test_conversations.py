"""Conversation repair against a plain search over all edits, on turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

from reelstat.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, position string, id string, fragment string"
SPACE = " \t\n\x0b\x0c\r"


def expected(rows):
    """One conversation's report; rows are (turn, role, text)."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    seen, counts, kinds = set(), [0, 0, 0], []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        kind = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(kind)
        if kind is not None:
            counts[kind] += 1
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    # state -> cost, audit, lines; every turn may have turns added before it
    best = {"": (0, "", ())}

    def insert(best):
        for _ in range(2):
            for state, (cost, audit, lines) in list(best.items()):
                for initial, role in (("u", "user"), ("a", "assistant")):
                    if initial in follows[state]:
                        new = cost + 3, audit + "I", (*lines, f"{role}:")
                        best[initial] = min(best.get(initial, new), new)
        return best

    for (_, role, text), kind in zip(rows, kinds, strict=True):
        after = {}
        for state, (cost, audit, lines) in insert(best).items():
            options = [(state, (cost + 4, audit + "D", lines))]
            if kind not in (0, 1):
                broken = 3 * (kind == 2)
                options += [(i, (cost + 3 + broken, audit + "R", (*lines, f"{r}:{text}"))) for i, r in (("u", "user"), ("a", "assistant")) if i in follows[state]]
                if role[:1] and role[0] in follows[state]:
                    options.append((role[0], (cost + broken, audit + "K", (*lines, f"{role}:{text}"))))
            for new, way in options:
                after[new] = min(after.get(new, way), way)
        best = after
    best = insert(best)
    cost, audit, lines = min(best[state] for state in ("", "a") if state in best)
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def report(spark, rows):
    table = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], COLUMNS)
    found = conversations.repair_report(table).collect()
    assert len({row.conv_id for row in found}) == len(found)
    return {row.conv_id: tuple(row)[1:] for row in found}


def test_long_and_short_conversations_get_the_cheapest_repair(spark, monkeypatch):
    """With fragments of a few turns, so that most conversations are cut."""
    monkeypatch.setattr(conversations, "FRAGMENT_TURNS", 7)
    rng = random.Random(2)
    texts = ["a.", "b!", "c?", "d", "", " \n", "e. ", "f.\u00a0", None, *(f"{i}." for i in range(40))]
    rows, turns = [], defaultdict(list)
    for conv_id in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 30])):
            role, text = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts)
            number = None if rng.random() < 0.05 and turn == 0 else turn * rng.choice([1, 1, 2]) * 100 + turn
            rows.append((conv_id, number, role, text))
            turns[conv_id].append((number, " " if role is None else role, " " if text is None else text))
    rng.shuffle(rows)
    assert report(spark, rows) == {conv_id: expected(own) for conv_id, own in turns.items()}


def test_repeated_rows_are_duplicates_and_no_rows_give_none(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")]
    assert report(spark, rows) == {1: expected([row[1:] for row in rows])}
    assert report(spark, rows)[1][1:7] == (0, 1, 0, 1, 4, "KDK")
    assert report(spark, []) == {}
