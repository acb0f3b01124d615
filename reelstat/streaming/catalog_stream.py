"""Catalogue deliveries applied as they arrive.

Each micro-batch quarantines its rejected lines and writes catalogue version ``batch`` =
version ``batch - 1`` (or the base catalogue for the first batch) merged with the batch's
parsed records.  A replayed batch rebuilds the same version from the same predecessor, so
no delivery is applied twice or skipped across restarts.  Versions keep each record's
delivery time, file and line, and only a later record replaces it, so the order in which
delivery files are read does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstat import schemas
from reelstat.plans.catalog import merge_records
from reelstat.sources.feeds import movie_feed_rejects, parse_movie_feed
from reelstat.streaming import changelog

CATALOG = T.StructType(
    [
        *schemas.MOVIES.fields,
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
FEED_REJECTS = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _apply_batch(base_movies: DataFrame, root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changelog.write_batch(movie_feed_rejects(batch), f"{root}/quarantine", batch_id)
        if batch_id == 0:
            previous = base_movies
        else:
            previous = spark.read.schema(CATALOG).parquet(changelog.batch_path(f"{root}/catalog", batch_id - 1))
        merged = merge_records(previous, parse_movie_feed(batch))
        changelog.write_batch(merged, f"{root}/catalog", batch_id)

    return process


def start_catalog_stream(feed: DataFrame, base_movies: DataFrame, root: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(_apply_batch(base_movies, root)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_catalog(spark: SparkSession, root: str, base_movies: DataFrame) -> DataFrame:
    """The latest catalogue version (the base catalogue before the first delivery)."""
    versions = changelog.read_all(spark, f"{root}/catalog", CATALOG)
    last = versions.select(F.max("batch")).first()[0]
    if last is None:
        return base_movies.withColumn("updated_at", F.lit(None).cast("timestamp"))
    return spark.read.schema(CATALOG).parquet(changelog.batch_path(f"{root}/catalog", last)).drop("feed_file", "line_no")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return changelog.read_all(spark, f"{root}/quarantine", FEED_REJECTS).drop("batch")
