"""Aggregations whose rows are dealt out, so that no task gathers a popular movie or too many rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from reelstat.operators.relational import deal_out
from reelstat.plans.quality import clean_ratings
from reelstat.plans.reviewers import counted_rows, user_genre_best_worst
from reelstat.sources import csv_io

DAY = datetime.datetime(2020, 1, 1)


def _one_movie(spark):
    """Invented ratings of a single movie by 400 users, in several parts, each row twice."""
    users = spark.range(400, numPartitions=4).withColumnRenamed("id", "user_id").select(
        "user_id", F.lit(1).cast("bigint").alias("movie_id"), F.lit(4.0).alias("rating"), F.lit(DAY).alias("rated_at"),
        F.lit(DAY).alias("loaded_at"),
    )
    movies = spark.createDataFrame([(1, "A", 2.0)], "movie_id BIGINT, title STRING, popularity DOUBLE")
    genres = spark.createDataFrame([(1, "Drama"), (1, "Comedy")], "movie_id BIGINT, genre STRING")
    return users.unionByName(users), movies, genres


def test_parts_grow_in_number_not_in_size(spark):
    dealt = deal_out(spark.range(5000), ["id"], 5000, rows_per_task=50)
    assert dealt.rdd.getNumPartitions() == 100


def test_clean_ratings_of_one_movie_are_spread(spark):
    ratings, movies, _ = _one_movie(spark)
    clean = clean_ratings(ratings, movies.hint("merge"))
    parts = clean.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert parts.sum() == 400
    assert parts.max() < 200


def test_counted_rows_of_a_user_and_genre_are_in_one_part(spark):
    data = _one_movie(spark)
    placed = counted_rows(*data).withColumn("part", F.spark_partition_id()).toPandas()
    assert len(placed) == 1600
    assert placed.part.nunique() > 1
    assert (placed.groupby(["genre", "user_id"]).part.nunique() == 1).all()


def test_best_and_worst_are_aggregated_after_one_shuffle(spark):
    ratings, movies, genres = _one_movie(spark)
    found = user_genre_best_worst(ratings, movies, genres)
    assert {tuple(row) for row in found.select("num_ratings", "best_movie_id", "worst_movie_id").collect()} == {(2, 1, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(genre") == 1 and "REPARTITION_BY_NUM" in plan


def test_long_deliveries_are_profiled_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "TEXT_PER_TASK", 1000)
    (tmp_path / "long.csv").write_text("".join(f'{i},"line\n{i}"\n' for i in range(500)))
    text = csv_io.read_csv_strings(spark, str(tmp_path))
    assert text.rdd.getNumPartitions() == 1
    parts = csv_io.spread_text(spark, str(tmp_path), text)
    assert parts.rdd.getNumPartitions() >= 7
    assert [tuple(row) for row in sorted(csv_io.column_profile(parts).collect())] == [(0, "int", 500, 500), (1, "string", 500, 500)]
