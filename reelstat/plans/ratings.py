"""Rating-history statistics per user and per movie."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import exact_sum, percentage, release_year, utc_year
from reelstat.operators.relational import rated, top_k_per_group
from reelstat.sources import tables

HALF_STEPS = [i / 2 for i in range(1, 11)]


def user_sums(ratings: DataFrame) -> DataFrame:
    """Per user with a rating: exact (decimal) rating sum and row count."""
    return rated(ratings).groupBy("user_id").agg(
        exact_sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n")
    )


def _reaches(threshold: float) -> F.Column:
    # sum >= t * count, compared in decimals so no rounding decides the boundary
    return F.col("rating_sum") >= F.lit(Decimal(str(threshold))) * F.col("n")


def pct_users_avg_at_least(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Percentage of users whose mean rating is at least ``threshold`` (one row; null if no users)."""
    counts = user_sums(ratings).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(_reaches(threshold)).alias("generous")
    )
    return counts.select(percentage("generous", "users").alias("pct_users"))


PCT_USERS_AVG_AT_LEAST_SQL = """
WITH u AS (
  SELECT user_id, sum(CAST(rating AS DECIMAL(18,6))) AS s, count(*) AS n
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
)
SELECT CASE WHEN count(*) > 0 THEN CAST(100 * count_if(s >= 3 * n) AS DOUBLE) / count(*) END AS pct_users FROM u
"""


def pct_users_threshold_sweep(ratings: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """The generous-user percentage for every threshold, from one pass over the user means."""
    ts = thresholds or HALF_STEPS
    counts = user_sums(ratings).agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(_reaches(t)).alias(f"_g{i}") for i, t in enumerate(ts)],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_g{i}").alias("generous"))
                  for i, t in enumerate(ts)])
    ).alias("_r")
    return counts.select("users", rows).select(
        F.col("_r.threshold").alias("threshold"), percentage("_r.generous", "users").alias("pct_users")
    )


PCT_USERS_THRESHOLD_SWEEP_SQL = """
WITH u AS (
  SELECT user_id, sum(CAST(rating AS DECIMAL(18,6))) AS s, count(*) AS n
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
), t AS (SELECT CAST(i AS DOUBLE) / 2 AS threshold FROM range(1, 11) r(i))
SELECT threshold,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(100 * count_if(s >= threshold * n) AS DOUBLE) / count(*) END FROM u)
         AS pct_users
FROM t
"""


def user_rating_drift(ratings: DataFrame, edge: int = 10) -> DataFrame:
    """Per user, the mean of their first and last ``edge`` ratings and how far the two lie apart.

    Ratings are ordered by time, then movie, then value.  A user with fewer than ``edge``
    ratings has both means over all of them; up to twice as many, the two overlap.  Null and
    NaN ratings are ignored.  Spark keeps at most ``edge`` rows per user and task before it
    shuffles, so a very active user makes no large group.
    """
    rows = rated(ratings).where(~F.isnan("rating")).select("user_id", "rated_at", "movie_id", "rating")
    order = ("rated_at", "movie_id", "rating")
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    first = top_k_per_group(rows, ["user_id"], [F.asc(c) for c in order], edge)
    last = top_k_per_group(rows, ["user_id"], [F.desc(c) for c in order], edge)
    first = first.groupBy("user_id").agg(F.avg("rating").alias("first_avg"))
    last = last.groupBy("user_id").agg(F.avg("rating").alias("last_avg"))
    drift = F.round(F.col("last_avg") - F.col("first_avg"), 6).alias("drift")
    return counts.join(first, "user_id").join(last, "user_id").select("user_id", "num_ratings", "first_avg", "last_avg", drift)


USER_RATING_DRIFT_SQL = """
WITH r AS (
  SELECT user_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS i,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
), m AS (
  SELECT user_id, count(*) AS num_ratings, avg(rating) FILTER (i <= 10) AS first_avg, avg(rating) FILTER (i > n - 10) AS last_avg
  FROM r GROUP BY user_id
)
SELECT *, round(last_avg - first_avg, 6) AS drift FROM m
"""


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    """Every user in the history: non-null rating count and mean (null when none)."""
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )


USER_MEAN_RATING_SQL = """
SELECT user_id, count(rating) AS num_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY user_id
"""


def movie_mean_rating(ratings: DataFrame) -> DataFrame:
    """Every movie id in the history, known to the catalogue or not: count and mean."""
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )


MOVIE_MEAN_RATING_SQL = """
SELECT movie_id, count(rating) AS num_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
"""


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating and first and last rating time.

    Two aggregation levels (user and movie, then user) give the distinct count without
    expanding the rows.
    """
    per_pair = rated(ratings).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
        F.min("rated_at").alias("_first"), F.max("rated_at").alias("_last"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("_n").alias("num_ratings"),
        F.count(F.lit(1)).alias("num_movies"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
        F.min("_first").alias("first_rated_at"),
        F.max("_last").alias("last_rated_at"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def movie_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie, rated or not: title, year, count, distinct raters, mean, min, max."""
    per_pair = rated(ratings).groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
        F.min("rating").alias("_lo"), F.max("rating").alias("_hi"),
    )
    stats = per_pair.groupBy("movie_id").agg(
        F.sum("_n").alias("num_ratings"), F.count(F.lit(1)).alias("num_users"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"), F.min("_lo").alias("min_rating"),
        F.max("_hi").alias("max_rating"),
    )
    base = movies.select("movie_id", "title", release_year("release_date").alias("year"))
    return base.join(stats, "movie_id", "left").select(
        "movie_id", "title", "year",
        F.coalesce("num_ratings", F.lit(0)).cast("bigint").alias("num_ratings"),
        F.coalesce("num_users", F.lit(0)).cast("bigint").alias("num_users"),
        "avg_rating", "min_rating", "max_rating",
    )


MOVIE_RATING_SUMMARY_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS u, avg(rating) AS a, min(rating) AS lo, max(rating) AS hi
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT m.movie_id, m.title,
       CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
            THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year,
       coalesce(n, 0) AS num_ratings, coalesce(u, 0) AS num_users, a AS avg_rating, lo AS min_rating, hi AS max_rating
FROM movies m LEFT JOIN s USING (movie_id)
"""


def movie_rating_trend_yearly(ratings: DataFrame) -> DataFrame:
    """Per movie id and UTC calendar year of rating: count and mean."""
    return rated(ratings).groupBy("movie_id", utc_year("rated_at").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )


MOVIE_RATING_TREND_YEARLY_SQL = """
SELECT movie_id, CAST(year(timezone('UTC', rated_at)) AS INTEGER) AS rating_year,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
"""


def most_rated_movies_per_year(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per release year, the k catalogue movies with most ratings (ties to the smaller id)."""
    counts = rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    dated = movies.select("movie_id", "title", release_year("release_date").alias("year")).where(
        F.col("year").isNotNull()
    )
    ranked = top_k_per_group(
        dated.join(counts, "movie_id"), ["year"], [F.col("num_ratings").desc(), F.col("movie_id")], k
    )
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "num_ratings")


MOST_RATED_MOVIES_PER_YEAR_SQL = """
WITH c AS (SELECT movie_id, count(*) AS num_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
m AS (
  SELECT movie_id, title, CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
                               THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies
), r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY num_ratings DESC, movie_id) AS INTEGER) AS rank,
         movie_id, title, num_ratings
  FROM m JOIN c USING (movie_id) WHERE year IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""


def run_pct_users_avg_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    return pct_users_avg_at_least(tables.ratings(spark, data_dir))


def run_pct_users_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return pct_users_threshold_sweep(tables.ratings(spark, data_dir))


def run_user_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_drift(tables.ratings(spark, data_dir))


def run_user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_mean_rating(tables.ratings(spark, data_dir))


def run_movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_mean_rating(tables.ratings(spark, data_dir))


def run_user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_summary(tables.ratings(spark, data_dir))


def run_movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_summary(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def run_movie_rating_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_trend_yearly(tables.ratings(spark, data_dir))


def run_most_rated_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated_movies_per_year(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
