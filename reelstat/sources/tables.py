"""Parquet scans of the named tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` with its fixed schema; unknown names are read as stored."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_genres")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movie_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_feed")


def rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")
