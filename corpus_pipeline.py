"""Turns raw documents into tokens for training: five stages, each on what the last one kept.

Every stage takes and returns a table of documents and is written out before the next begins,
so a run can be followed, and resumed, stage by stage.  Rows without an id are treated like
all others; a row that appears several times is a copy of itself.  Documents may have further
columns of any name, which stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.decontamination import benchmark_hits, contaminated
from reelstat.llm.repetition import passes_rules, repetition
from reelstat.llm.secrets import masked, with_secrets
from reelstat.llm.sentence_pieces import encode, model_bytes
from reelstat.llm.simhash import near_duplicates
from reelstat.session import new_workspace
from reelstat.sources.tables import read_table

#: Keys of dropped documents that may be sent to every executor (some twenty bytes each).
MOST_BROADCAST_KEYS = 1_000_000


def _key() -> Column:
    """Identifies a document, also where ids are missing or repeated."""
    return F.struct(F.xxhash64("doc_id", "text").alias("first"), F.hash("text", "doc_id").alias("second"))


def _by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` whose key is in ``keys`` (left_semi) or isn't (left_anti)."""
    keys = keys.toDF("key").distinct().checkpoint()
    few = keys.count() <= MOST_BROADCAST_KEYS
    # as one column, the documents' own columns can't clash with the key
    return docs.select(F.struct("*").alias("document"), _key().alias("key")).join(F.broadcast(keys) if few else keys, "key", how).select("document.*")


def keep_by_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return docs.select(F.struct("*").alias("document"), repetition("text").alias("found")).where(passes_rules("found")).select("document.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    # a missing id counts as larger than all others
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _key().alias("key")).alias("document"), "text")
    groups = near_duplicates(named, text_id="document").checkpoint()
    kept = _by_keys(docs, groups.where("document <> component_id").select("document.key"), "left_anti")
    repeated = groups.groupBy("document").count().where("count > 1").select("document.key").checkpoint()
    if repeated.isEmpty():
        return kept
    # only the repeated rows are shuffled
    same = Window.partitionBy("key").orderBy(F.lit(0))
    copies = _by_keys(kept, repeated, "left_semi").select(F.struct("*").alias("document"), _key().alias("key"))
    one_each = copies.select("document", F.row_number().over(same).alias("copy")).where("copy = 1").select("document.*")
    return _by_keys(kept, repeated, "left_anti").unionAll(one_each)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stems from benchmark items."""
    hits = benchmark_hits(docs.select(_key().alias("key"), "text"), read_table(spark, data_dir, "benchmark"), doc_id="key")
    return _by_keys(docs, hits.where(contaminated()).select("key"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    found = with_secrets(docs.select(F.struct("*").alias("document"), "text")).withColumn("masked", masked("text", "secrets"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("secrets") > 0, F.length("masked").cast("long")).otherwise(F.col("document.n_chars"))
    return found.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, the bytes each token covers, and whether decoding gives the text back."""
    coded = docs.select("doc_id", "text", encode("text", model_bytes()).alias("pieces")).select("doc_id", "text", "pieces.*")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "ends", same.alias("restored"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_by_quality_rules),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def _finished(spark: SparkSession, note: str) -> str | None:
    """Where the table of a finished stage lies, from the note written after it."""
    try:
        row = spark.read.text(note).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row[0]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, each written to the shared folder.

    A run that is given the ``folder`` of an earlier one goes on after its last finished stage.
    """
    docs, folder = read_table(spark, data_dir, "documents"), folder or new_workspace(spark, "corpus")
    for name, stage in STAGES:
        note = f"{folder}/{name}.finished"
        place = _finished(spark, note)
        if not place:
            place = f"{folder}/{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(place)
            spark.createDataFrame([(place,)], "place string").coalesce(1).write.mode("append").text(note)
        docs = spark.read.parquet(place)
    return docs
