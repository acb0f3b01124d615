"""Finds credentials in texts, and parts of credentials that only mean something together.

Three patterns are strong enough alone: a value assigned to a name such as ``password``,
access keys that begin with ``AKIA``, and long hexadecimal strings.  Other strings are weak
candidates: random-looking values, and addresses of services.  They are joined by distance, at
most ``REACH`` characters from end to start, and reported only with their counterparts: a value
near an account name or an address, and an address near such a value.  A value that is part of
an address needs an account name.

All work is done within a row by built-in functions, so nothing is shuffled.  Spans are swept in
order, from either side, so the time grows in proportion to the text and its finds.  Null texts
are empty, and each repeated row has its own finds.  Places are counted in code points, the end
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.text_arrays import documents

REACH = 300
MASK = "[secret]"

ASSIGNED_NAME = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]"""
ASSIGN = ASSIGNED_NAME + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds in the order in which spans at one place are listed; the first three stand alone.
KINDS = ("assign", "access", "hex", "value", "endpoint")
STRONG = 3

#: Names an account, so that a value near it may be its secret.
IDENTIFIER = r"""AKIA[A-Z0-9]{12,}|(?i:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+_.-]{3,}"""
#: Long strings of mixed case with digits, lower-case letters and digits without a break, and UUIDs.
VALUE = (
    r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}"
    r"|(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}(?![A-Za-z0-9+/_-])|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![A-Za-z0-9+/_-]))"
)
ENDPOINT = r"""(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+"""

IDENTIFIERS = len(KINDS)
SPAN = "array<struct<start: int, rank: int, end: int>>"
#: Items that are gathered before they are added to the others, which copies them.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def swept(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """State after each item, beginning with ``start``.

    Each step of an aggregation copies its state, so states are gathered in short blocks first.
    """

    def blocks(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.greatest(F.floor((F.size(items) - 1) / BLOCK), F.lit(0)).cast("int"))
        return F.transform(numbers, lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))

    def add(states: Column, item: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), item))

    def close(done: Column, block: Column) -> Column:
        before = F.array(F.element_at(F.element_at(done, -1), -1))
        return F.array_append(done, F.aggregate(block, before, add, lambda states: F.slice(states, F.lit(2), F.size(states) - 1)))

    return F.aggregate(once(items, blocks), F.array(F.array(start)), close, lambda done: F.flatten(F.slice(done, F.lit(2), F.size(done) - 1)))


def spans_of(text: Column, pattern: str, kind: int, least: int = 0, group: int = 0) -> Column:
    """Places of all matches, from left to right without overlap, whose ``group`` has ``least`` characters.

    Spark returns matches without their places, so these come from the lengths of the text
    between the matches.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(between.alias("gap"), found.alias("whole"), checked.alias("group"))

    def step(last: Column, part: Column) -> Column:
        start = last["end"] + F.length(part["gap"])
        return F.struct(start.alias("start"), F.lit(kind).alias("rank"), (start + F.coalesce(F.length(part["whole"]), F.lit(0))).alias("end"))

    none = F.struct(F.lit(0).alias("start"), F.lit(kind).alias("rank"), F.lit(0).alias("end"))
    places = F.arrays_zip(swept(parts, none, step).alias("span"), checked.alias("group"))
    spans = F.filter(places, lambda place: F.length(place["group"]) >= least)["span"]
    # most texts are settled by a simpler search
    likely = text.contains("://") if pattern == ENDPOINT else text.rlike(ASSIGNED_NAME if pattern == ASSIGN else pattern)
    return F.when(likely, spans).otherwise(F.array().cast(SPAN))


#: For some kinds of spans, how far those before a place reach, or where those after it begin.
EDGES = {"strong": range(STRONG), "value": [3], "endpoint": [4], "identifier": [IDENTIFIERS]}
FAR = 1 << 30


def _with_edges(spans: Column) -> Column:
    """Sorted spans, each with the ``last`` end before it and the ``next`` start after it of every kind in ``EDGES``."""
    def edges(items: Column, edge: str, start: int, nearer: Callable[..., Column]) -> Column:
        def step(state: Column, span: Column) -> Column:
            return F.struct(*(F.when(span["rank"].isin(list(ranks)), nearer(state[name], span[edge])).otherwise(state[name]).alias(name) for name, ranks in EDGES.items()))

        return swept(items, F.struct(*(F.lit(start).alias(name) for name in EDGES)), step)

    def both(spans: Column) -> Column:
        after = F.reverse(edges(F.reverse(spans), "start", FAR, F.least))
        return F.arrays_zip(spans.alias("span"), edges(spans, "end", -FAR, F.greatest).alias("last"), after.alias("next"))

    return once(spans, both)


def _within(found: Column, kind: str, reach: int) -> Column:
    """Whether a span of ``kind`` lies less than ``reach`` characters away; 0 asks for an overlap."""
    span = found["span"]
    return (span["start"] - found["last"][kind] < reach) | (found["next"][kind] - span["end"] < reach)


def _linked(spans: Column) -> Column:
    """Values and endpoints among the sorted ``spans`` that have their counterparts."""

    def is_value(found: Column) -> Column:
        alone = ~_within(found, "endpoint", 0)
        return _within(found, "identifier", REACH + 1) | (alone & _within(found, "endpoint", REACH + 1))

    apart = F.filter(_with_edges(spans), lambda found: (found["span"]["rank"] >= STRONG) & ~_within(found, "strong", 0))
    candidates = F.filter(apart, lambda found: (found["span"]["rank"] == 4) | ((found["span"]["rank"] == 3) & is_value(found)))["span"]
    return F.filter(_with_edges(candidates), lambda found: (found["span"]["rank"] == 3) | _within(found, "value", REACH + 1))["span"]


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with the column ``name``: an array of (start, rank, end), in order of the text.

    ``rank`` is the place of the span's kind in ``KINDS``.  Weak candidates that overlap a
    strong find are left out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    strong = F.concat(spans_of(whole, ASSIGN, 0, 6, 2), spans_of(whole, ACCESS, 1), spans_of(whole, HEX, 2))
    parts = F.concat(spans_of(whole, IDENTIFIER, IDENTIFIERS), spans_of(whole, ENDPOINT, 4))
    found = docs.select(F.struct("*").alias("row"), whole.alias("whole"), strong.alias("strong"), parts.alias("parts"))
    # a value needs another part, so texts without any are not searched for values
    found = found.withColumn("values", F.when(F.size("parts") > 0, spans_of(F.col("whole"), VALUE, 3)).otherwise(F.array().cast(SPAN)))
    found = found.withColumn("all", F.when(F.size("values") > 0, F.array_sort(F.concat("strong", "parts", "values"))).otherwise(F.array().cast(SPAN)))
    linked = F.when(F.size("all") > 0, _linked(F.col("all"))).otherwise(F.array().cast(SPAN))
    kept = [F.col("row")[column].alias(column) for column in docs.columns if column != name]
    return found.select(*kept, F.array_sort(F.concat("strong", linked)).alias(name))


#: Length of the pieces that a text is cut into before masking.
CUT = 4096


def _between(chunks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end`` of a text cut into pieces of ``CUT``."""
    first, last = F.floor(start / CUT).cast("int"), F.floor(end / CUT).cast("int")
    head = F.coalesce(F.substring(F.get(chunks, first), start % CUT + 1, F.when(first == last, end - start).otherwise(CUT)), F.lit(""))
    middle = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    tail = F.coalesce(F.substring(F.get(chunks, last), F.lit(1), end % CUT), F.lit(""))
    return F.when(first == last, head).otherwise(F.concat(head, middle, tail))


def masked(text: str, secrets: str, mask: str = MASK) -> Column:
    """The text with each run of overlapping spans replaced by ``mask``; null stays null."""
    ends = swept(F.col(secrets), F.lit(0), lambda end, span: F.greatest(end, span["end"]))
    # finding a place in a string takes time in proportion to it, so the text is cut up once
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))

    def replaced(found: Column) -> Column:
        spans, ends, chunks = found["spans"], found["ends"], found["chunks"]

        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when((span["start"] >= before) | (i == 0), F.concat(_between(chunks, before, span["start"]), F.lit(mask))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""), _between(chunks, F.element_at(ends, -1), F.length(text)))

    parts = F.struct(F.col(secrets).alias("spans"), ends.alias("ends"), cut.alias("chunks"))
    return F.when(F.size(secrets) > 0, once(parts, replaced)).otherwise(F.col(text))


def listed(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(secrets, lambda span: F.concat_ws(":", names[span["rank"]], span["start"], span["end"])), ",")


def run_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of credentials of each kind and where they are."""
    found = with_secrets(documents(spark, data_dir).select("doc_id", "text"))
    ranks = F.col("secrets.rank")
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{KINDS[i]}") for i in range(STRONG)]
    strong = F.filter("secrets", lambda span: span["rank"] < STRONG)
    return found.select("doc_id", *counts, F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
