"""Streams over folder tables, half-finished writes, replayed batches and very late messages."""

import pytest
from pyspark.sql import functions as F
from reelstat.sources import tables
from reelstat.sources.csv_io import read_csv_strings, read_csv_typed, write_csv


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The tables as folders of several part files."""
    root = tmp_path_factory.mktemp("parts")
    for name in ("ratings", "rating_feed", "movie_feed", "movies", "movie_genres"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_csv_without_text_columns_splits_and_quotes_survive(spark, tmp_path):
    rows = spark.createDataFrame([("a \"b\", c\nd", 1)], "text string, n long")
    write_csv(rows, f"{tmp_path}/text")
    assert read_csv_typed(spark, f"{tmp_path}/text", rows.schema).first().text == rows.first().text
    assert read_csv_strings(spark, f"{tmp_path}/text").first()[0] == rows.first().text
    numbers = spark.range(200_000).select("id")
    write_csv(numbers, f"{tmp_path}/numbers", single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        read = read_csv_typed(spark, f"{tmp_path}/numbers", numbers.schema)
        assert read.rdd.getNumPartitions() > 3 and read.agg(F.sum("id")).first()[0] == 199_999 * 100_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
