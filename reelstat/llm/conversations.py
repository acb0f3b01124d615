"""Repair of damaged conversations by the cheapest edits.

A sound conversation may open with a system turn, and then user and assistant take turns, the
assistant last.  Turns are kept, deleted (4), given to user or assistant (3), or added without
text (3).  Blank turns and repetitions must go; a turn that breaks off costs 3 unless it goes.

The states of a conversation (rows read, role last seen) form a lattice with one edge for each
edit.  A search from either end, cheapest first, meets in the middle; once no cheaper or equally
cheap crossing is left, the one whose edits read first in the alphabet is taken.

Rows are numbered across the table and cut into fragments of at most 1,000 turns of one
conversation.  Fragments are searched by themselves, for each state they may begin and end in,
so a conversation that holds much of the table is spread over many tasks.  Only its edits come
together in one row (some 30 bytes a turn), never its texts.

A null role or text counts as one space, and a role without a first letter can't be kept.  Turns
without a number come first, those with the same number in the order of role and text hash.
Rows without ``conv_id`` form one conversation.  A very long text is treated like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from reelstat.llm.text_arrays import written
from reelstat.operators.ranking import global_positions

FRAGMENT_TURNS = 1000
BLANKS = " \t\n\x0b\x0c\r"
#: Role that follows, by the state before: nothing yet, or the last role's initial.
FOLLOWS = {"-": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
STATES, SOUND_ENDS = "-sua", "-a"
DELETE, REROLE, INSERT, BROKEN_OFF = 4, 3, 3, 3
#: Code of a turn: the role's initial (o: none of the three), in capitals if the turn breaks off, as a digit if it must go.
INITIALS, CUT, GONE = "suao", "SUAO", "0123"
ROLES = {"u": "user", "a": "assistant"}

Edge = tuple[str, str, int, str]
INSERTS: list[Edge] = [(state, role, INSERT, "I" + role) for state in STATES for role in "ua" if role in FOLLOWS[state]]


@lru_cache(maxsize=None)
def turn_edges(code: str) -> list[Edge]:
    """State before and after, cost, and edit with the resulting role, for each way to treat a turn."""
    edges = [(state, state, DELETE, "D-") for state in STATES]
    if code in GONE:
        return edges
    extra = BROKEN_OFF if code in CUT else 0
    for state in STATES:
        edges += [(state, role, REROLE + extra, "R" + role) for role in "ua" if role in FOLLOWS[state]]
        if code.lower() in FOLLOWS[state]:
            edges.append((state, code.lower(), extra, "K" + code.lower()))
    return edges


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, begin: str, end: str) -> tuple[int, str] | None:
    """Least cost and edits that lead from state ``begin`` to state ``end`` over all turns in ``codes``.

    Edits are pairs of the edit's initial and the resulting role's initial.  Among equal costs the
    least edits win.  At one place no equally cheap edits are the beginning of others, so the least
    halves make the least whole.
    """
    # by direction: waiting (cost, rows read in that direction, edits, place) and settled places
    waiting = [(0, 0, "", (0, begin))], [(0, 0, "", (len(codes), end))]
    settled: tuple[dict, dict] = {}, {}
    best = None
    while waiting[0] and waiting[1] and (best is None or waiting[0][0][0] + waiting[1][0][0] <= best[0]):
        back = waiting[1][0][0] <= waiting[0][0][0]
        cost, read, edits, place = heappop(waiting[back])
        if place in settled[back]:
            continue
        settled[back][place] = cost, edits
        row, state = place
        at = row - back
        steps = [(row, edge) for edge in INSERTS]
        if 0 <= at < len(codes):
            steps += [(row + (-1 if back else 1), edge) for edge in turn_edges(codes[at])]
        for other_row, (before, after, price, edit) in steps:
            if state != (after if back else before):
                continue
            other = other_row, before if back else after
            longer = edit + edits if back else edits + edit
            if other in settled[not back]:
                other_cost, rest = settled[not back][other]
                whole = cost + price + other_cost, rest + longer if back else longer + rest
                best = whole if best is None else min(best, whole)
            if other not in settled[back]:
                heappush(waiting[back], (cost + price, read + (other_row != row), longer, other))
    return best


WAY = pa.struct([("begin", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
WHOLE_WAY = pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.string()))])


def fragment_edits(codes: pa.Array, cut_before: pa.Array, cut_after: pa.Array) -> pa.Array:
    """Cheapest edits of a fragment for each state it may begin and end in."""
    found = []
    for turns, before, after in zip(codes.to_pylist(), cut_before.to_pylist(), cut_after.to_pylist(), strict=True):
        ways = [(begin, end, cheapest_edits(turns, begin, end)) for begin in (STATES if before else "-") for end in (STATES if after else SOUND_ENDS)]
        found.append([{"begin": begin, "end": end, "cost": way[0], "edits": way[1]} for begin, end, way in ways if way])
    return pa.array(found, pa.list_(WAY))


def joined_edits(fragments: pa.Array) -> pa.Array:
    """Cheapest way through all fragments of a conversation, and the edits for each."""
    found = []
    for ways in fragments.to_pylist():
        best = {"-": (0, [])}
        for options in ways:
            reached: dict[str, tuple[int, list[str]]] = {}
            for way in options:
                if way["begin"] in best:
                    cost, edits = best[way["begin"]]
                    whole = cost + way["cost"], [*edits, way["edits"]]
                    if way["end"] not in reached or _order(whole) < _order(reached[way["end"]]):
                        reached[way["end"]] = whole
            best = reached
        cost, edits = min((best[end] for end in SOUND_ENDS if end in best), key=_order)
        found.append({"cost": cost, "edits": edits})
    return pa.array(found, WHOLE_WAY)


def _order(whole: tuple[int, list[str]]) -> tuple[int, str]:
    return whole[0], "".join(whole[1])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) in order, each with its position in the table and its fragment."""
    filled = conversations.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    # the role's length keeps role and text apart
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = global_positions(filled.withColumn("content", content), ["conv_id", "turn", "role", "content"])
    return written(placed.withColumn("fragment", F.floor(F.col("position") / FRAGMENT_TURNS)), "numbered_turns")


def find_edits(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, cost and cheapest edits, from ``numbered_turns``.

    A row has the first fault of blank, duplicate and truncated that applies.  ``edits`` lists for each
    fragment its number, first position and edits; ``audit`` is all edits' initials.
    """
    first = turns.groupBy("conv_id", "content").agg(F.min("position").alias("position"), F.lit(True).alias("first")).select("position", "first")
    trimmed = F.rtrim("text", F.lit(BLANKS))
    plain = turns.select("conv_id", "turn", "position", "fragment", F.substring("role", 1, 1).alias("initial"), F.right(trimmed, F.lit(1)).alias("last"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    judged = plain.join(first, "position", "left").withColumn("fault", fault)
    kind = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(kind)).when(F.col("fault").isNotNull(), F.translate(kind, INITIALS, GONE)).otherwise(kind)
    names = ("blank", "duplicate", "truncated")
    fragments = judged.groupBy("conv_id", "fragment").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", code.alias("code")))), lambda turn: turn["code"]), "").alias("codes"),
        F.min("position").alias("start"),
        F.max("position").alias("stop"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in names),
    )
    cut_before, cut_after = F.col("start") % FRAGMENT_TURNS == 0, F.col("stop") % FRAGMENT_TURNS == FRAGMENT_TURNS - 1
    search = F.arrow_udf(fragment_edits, from_arrow_type(pa.list_(WAY)))
    searched = fragments.withColumn("ways", search("codes", cut_before, cut_after))
    in_order = F.sort_array(F.collect_list(F.struct("fragment", "start", "codes", "ways")))
    whole = searched.groupBy("conv_id").agg(in_order.alias("parts"), *(F.sum(name).alias(name) for name in names))
    initials = F.translate(F.array_join("parts.codes", ""), CUT + GONE, INITIALS + INITIALS)
    # pairs overlap, so each is looked at without being taken
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    found = whole.withColumn("way", F.arrow_udf(joined_edits, from_arrow_type(WHOLE_WAY))("parts.ways"))
    return found.select(
        "conv_id",
        *names,
        illegal.alias("illegal"),
        F.col("way.cost").alias("cost"),
        F.regexp_replace(F.array_join("way.edits", ""), "(.).", "$1").alias("audit"),
        F.arrays_zip(F.col("parts.fragment").alias("fragment"), F.col("parts.start").alias("start"), F.col("way.edits").alias("edits")).alias("edits"),
    )


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Turns of the repaired conversations, in the order of ``position`` and ``place``."""
    parts = edits.select("conv_id", F.inline("edits")).withColumnRenamed("conv_id", "id")
    joined = turns.join(parts.withColumnsRenamed({"fragment": "part"}), F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("fragment") == F.col("part")))
    # the edits of one turn: those that add turns before it, its own, and after the last turn those that add more
    each = F.regexp_extract_all("edits", F.lit("(?:I.)*[KRD].(?:(?:I.)+$)?"), F.lit(0))
    own = F.element_at(each, (F.col("position") - F.col("start") + 1).cast("int"))
    edited = joined.select("conv_id", "position", "role", "text", F.posexplode(F.regexp_extract_all(own, F.lit(".."), F.lit(0))).alias("place", "edit"))
    kept, new_role = F.col("edit").startswith("K"), F.when(F.col("edit").endswith("u"), ROLES["u"]).otherwise(ROLES["a"])
    return edited.where("edit <> 'D-'").select(
        "conv_id",
        "position",
        "place",
        F.when(kept, F.col("role")).otherwise(new_role).alias("role"),
        F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"),
    )


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines ``role:text``, read turn by turn without gathering them."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, current, digest = False, None, hashlib.sha256()
        for batch in batches:
            ids, sums = [], []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if begun and conv_id == current:
                    digest.update(b"\n" + line)
                    continue
                if begun:
                    ids.append(current)
                    sums.append(digest.hexdigest())
                begun, current, digest = True, conv_id, hashlib.sha256(line)
            yield pa.record_batch([pa.array(ids, id_type), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])
        if begun:
            yield pa.record_batch([pa.array([current], id_type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    id_type = to_arrow_type(turns.schema["conv_id"].dataType)
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "place")
    lines = lines.select("conv_id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its gaps in numbering, faults, cheapest repair, and a digest of the repaired text."""
    turns = numbered_turns(conversations)
    edits = written(find_edits(turns), "conversation_edits")
    numbers = turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    digests = text_digests(repaired_turns(turns, edits))
    report = edits.drop("edits").withColumnRenamed("conv_id", "id")
    for further in (numbers, digests):
        report = report.join(further, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return report.select(F.col("id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
