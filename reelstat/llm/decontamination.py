"""Finds benchmark items inside training texts by winnowing.

A shared passage is found through its windows of ``window`` words.  Every window is
represented by the smallest hash among its ``GRAM`` -word grams, so two texts that share a
window share that hash.  Only windows whose hash a benchmark item also has are compared word
by word, and all that agree add up to the words of the text that are hit: a shared passage of
``window`` words or more is always found, and in full.

An item of fewer words is one window by itself, represented by the hash of all its words.
A-Z count as a-z.  Texts that are null or have no words have no windows, and items without
an id hit words but are not named.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.text_arrays import documents
from reelstat.sources.tables import read_table

WINDOW = 13
#: Words hashed together; ``_hashed`` gets them by doubling twice.
GRAM = 4
CONTAMINATED_SHARE = 20
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes of benchmark windows sent to every executor at once.
BLOCK_BYTES = 32 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; plain ASCII text takes the faster built-in function."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def window_hash(start: Column, length: int, window: int) -> Column:
    """The hash that represents the window of ``length`` words from ``start`` (counted from 0)."""
    if length == window:
        return F.array_min(F.slice("grams", start + 1, window - GRAM + 1))
    return F.xxhash64(F.slice("hashes", start + 1, length))


def window_text(words: Column, start: Column, length: Column | int) -> Column:
    return ascii_lower(F.array_join(F.slice(words, start + 1, length), " "))


def _hashed(table: DataFrame, *columns: Column, text: str) -> DataFrame:
    """``columns`` with a text's words, their hashes, and the hashes of all its four-word grams."""

    def doubled(grams: str, words: int) -> Column:
        """Hashes of strings twice as long, from those of ``words`` words."""
        return F.zip_with(grams, F.slice(grams, words + 1, F.size(grams)), lambda left, right: F.xxhash64(left, right))

    hashed = table.select(*columns, split_words(text).alias("words"))
    hashed = hashed.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(ascii_lower(word))))
    return hashed.withColumn("pairs", doubled("hashes", 1)).withColumn("grams", doubled("pairs", 2)).drop("pairs")


def benchmark_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(length, hash, passage, items): every distinct window with the ids of its items."""
    hashed = _hashed(items, F.col(item_id).cast("string").alias("item"), text=text).where(F.size("words") > 0)
    hashed = hashed.withColumn("length", F.least(F.size("words"), F.lit(window)))
    placed = hashed.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    by_length = [F.when(F.col("length") == n, window_hash(F.col("start"), n, window)) for n in range(1, window + 1)]
    return (
        placed.select("item", "length", F.coalesce(*by_length).alias("hash"), window_text(F.col("words"), F.col("start"), F.col("length")).alias("passage"))
        .groupBy("length", "hash", "passage")
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit`` and ``items``, the sorted ids found.

    The benchmark's windows go to the executors in blocks of bounded size, each against all
    texts, so that no text has to be shuffled.
    """
    windows = benchmark_windows(items, item_id, item_text, window).checkpoint()
    size = F.sum(F.octet_length("passage") + F.octet_length(F.array_join("items", ",")) + 100)
    found = windows.agg(F.collect_set("length"), size).first()
    lengths, blocks = sorted(found[0]) or [window], 1 + (found[1] or 0) // block_bytes

    hashed = _hashed(docs, F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), text=text)
    # place -1 stands for the text as a whole, so that texts without hits stay in the result
    places = F.sequence(F.lit(-1), F.greatest(F.size("words") - lengths[0], F.lit(-1)))
    placed = hashed.select("*", F.explode(places).alias("place")).withColumn("start", F.greatest("place", F.lit(0)))
    fits = {n: (F.col("place") >= 0) & (F.col("place") + n <= F.size("words")) for n in lengths}
    keys = {n: F.when(fits[n], window_hash(F.col("start"), n, window)) for n in lengths}
    if len(lengths) == 1:
        keyed = placed.select("*", F.lit(lengths[0]).alias("n"), keys[lengths[0]].alias("key"))
    else:
        keyed = placed.select("*", F.inline(F.array(*(F.struct(F.lit(n).alias("n"), key.alias("key")) for n, key in keys.items()))))

    def against(block: int) -> DataFrame:
        part = F.broadcast(windows.where(F.pmod("hash", F.lit(blocks)) == block))
        alike = keyed.join(part, (F.col("key") == F.col("hash")) & (F.col("n") == F.col("length")), "left")
        # after the join, so that only windows with a benchmark hash are compared word by word
        same = F.when(F.col("hash").isNotNull(), window_text(F.col("words"), F.col("start"), F.col("n")) == F.col("passage"))
        hit = F.when(F.col("hash").isNotNull(), F.sequence("start", F.col("start") + F.col("n") - 1))
        return alike.where((F.col("place") == -1) | same).select("row", "id", F.size("words").alias("n_words"), hit.alias("hit"), "items")

    hits = reduce(DataFrame.unionAll, [against(block) for block in range(blocks)])
    return (
        hits.groupBy("row")
        .agg(
            F.first("id").alias(doc_id),
            F.first("n_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .drop("row")
    )


def contaminated() -> Column:
    """True if at least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stems from benchmark items, and from which."""
    return benchmark_hits(documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
