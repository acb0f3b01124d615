"""Distinct raters, rating quantiles and most-rated movies per genre, sized for very large histories.

* Distinct raters: one mergeable HLL sketch of user ids per movie, unioned per genre, so
  the genre join happens at movie granularity and a hot movie is a single sketch.
* Quantiles: ratings take few distinct values, so (genre, value) counts are exact and
  small; the quantile is read off their running totals (a value present in the genre).
* Most-rated movies: per-movie counts are partially aggregated, then a top-k merge.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.relational import rated
from reelstat.sources import tables

HLL_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error


def approx_distinct_raters_per_genre(ratings: DataFrame, genres: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per label: estimated number of distinct users with a non-null rating of its movies."""
    per_movie = rated(ratings).groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
    joined = genres.select("movie_id", "genre").join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("bigint").alias("raters")
    )


APPROX_DISTINCT_RATERS_EXACT_SQL = """
SELECT genre, count(DISTINCT user_id) AS raters
FROM ratings JOIN movie_genres USING (movie_id) WHERE rating IS NOT NULL GROUP BY genre
"""


def rating_quantiles_per_genre(ratings: DataFrame, genres: DataFrame, probs: tuple[float, ...] = (0.5, 0.9)
                               ) -> DataFrame:
    """Per label: n joined ratings, and per probability p the smallest value whose running
    count reaches p * n (an exact rank-based quantile)."""
    per_value = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_c"))
    counts = genres.select("movie_id", "genre").join(per_value, "movie_id").groupBy("genre", "rating").agg(
        F.sum("_c").alias("_c")
    )
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "n", F.sum("_c").over(Window.partitionBy("genre"))
    )
    # running count >= p * n, compared in decimals so float rounding never moves the rank
    picks = [F.min(F.when(F.col("_cum") >= F.col("n") * F.lit(Decimal(str(p))), F.col("rating"))).alias(f"q{i}")
             for i, p in enumerate(probs)]
    return running.groupBy("genre").agg(F.max("n").cast("bigint").alias("n"), *picks)


def approx_rating_quantiles_per_genre(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    q = rating_quantiles_per_genre(ratings, genres, (0.5, 0.9))
    return q.select("genre", "n", F.col("q0").alias("median"), F.col("q1").alias("p90"))


APPROX_RATING_QUANTILES_PER_GENRE_SQL = """
WITH c AS (
  SELECT genre, rating, count(*) AS c FROM ratings JOIN movie_genres USING (movie_id)
  WHERE rating IS NOT NULL GROUP BY genre, rating
), r AS (
  SELECT genre, rating, sum(c) OVER (PARTITION BY genre ORDER BY rating ROWS UNBOUNDED PRECEDING) AS cum,
         sum(c) OVER (PARTITION BY genre) AS n
  FROM c
)
SELECT genre, CAST(max(n) AS BIGINT) AS n, min(rating) FILTER (WHERE cum >= n * 0.5) AS median,
       min(rating) FILTER (WHERE cum >= n * 0.9) AS p90
FROM r GROUP BY genre
"""


def approx_top_movies(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The k movies with most rating rows (null ratings and repeats count), largest first."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("movie_id")).limit(k)


APPROX_TOP_MOVIES_EXACT_SQL = """
SELECT movie_id, count(*) AS est_count FROM ratings GROUP BY movie_id ORDER BY est_count DESC, movie_id LIMIT 100
"""


def run_approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters_per_genre(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_approx_rating_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_quantiles_per_genre(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_movies(tables.ratings(spark, data_dir))
