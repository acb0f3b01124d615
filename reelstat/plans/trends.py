"""How ratings and raters change over time: surges of single movies, users who stay, and their tastes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.expressions import utc_date, utc_month
from reelstat.operators.relational import rated
from reelstat.plans.genres import run_user_genre_share
from reelstat.sources import tables

PRIOR_DAYS = 28
SEGMENTS = 8


def movie_rating_surges(ratings: DataFrame, prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Per movie and UTC day with ratings: that day's figures against those of the days before.

    ``surge`` compares the day's number of ratings with the daily number over ``prior_days``
    calendar days, days without ratings included; it is null if there were none.  Ratings are
    added up per day first, so a movie with very many ratings has no more rows than days.
    """
    rows = rated(ratings).where(~F.isnan("rating"))
    days = rows.groupBy("movie_id", utc_date("rated_at").alias("day")).agg(F.count(F.lit(1)).alias("num_ratings"), F.sum("rating").alias("total"))
    before = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-prior_days, -1)
    prior = F.coalesce(F.sum("num_ratings").over(before), F.lit(0))
    compared = days.select("*", prior.alias("prior_ratings"), F.sum("total").over(before).alias("prior_total"))
    return compared.select(
        "movie_id",
        "day",
        "num_ratings",
        (F.col("total") / F.col("num_ratings")).alias("avg_rating"),
        "prior_ratings",
        F.when(F.col("prior_ratings") > 0, F.col("prior_total") / F.col("prior_ratings")).alias("prior_avg"),
        F.when(F.col("prior_ratings") > 0, F.col("num_ratings") / (F.col("prior_ratings") / F.lit(prior_days))).alias("surge"),
    )


MOVIE_RATING_SURGES_SQL = """
WITH days AS (
  SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS num_ratings, sum(rating) AS total
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2
), compared AS (
  SELECT a.movie_id, a.day, a.num_ratings, a.total / a.num_ratings AS avg_rating,
         CAST(coalesce(sum(b.num_ratings), 0) AS BIGINT) AS prior_ratings, sum(b.total) / sum(b.num_ratings) AS prior_avg
  FROM days a LEFT JOIN days b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 28 AND a.day - 1
  GROUP BY a.movie_id, a.day, a.num_ratings, a.total
)
SELECT *, CASE WHEN prior_ratings > 0 THEN num_ratings / (prior_ratings / 28) END AS surge FROM compared
"""


def user_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Of the users who began in each UTC month (``cohort``), how many rated in each later month.

    A user's months are gathered as a set, which stays as short as the history is long.
    """
    months = rated(ratings).groupBy("user_id").agg(F.collect_set(utc_month("rated_at")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month")
    active = active.agg(F.count(F.lit(1)).alias("active"))
    users = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "month", users.alias("users"), "active").withColumn("share", F.col("active") / F.col("users"))


USER_RETENTION_COHORTS_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month FROM ratings WHERE rating IS NOT NULL
), begun AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS users FROM begun GROUP BY cohort)
SELECT cohort, month, users, count(*) AS active, count(*) / users AS share
FROM months JOIN begun USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, users
"""


def taste_segments(shares: DataFrame, segments: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Divide users into ``segments`` groups with similar shares of genres, by k-means.

    ``shares`` has one row per user_id and genre with the genre's share of the user's ratings.
    """
    genres = [row.genre for row in shares.select("genre").distinct().orderBy("genre").collect()]
    by_genre = F.map_from_entries(F.collect_list(F.struct("genre", "share")))
    profile = F.array(*(F.coalesce(F.try_element_at("by_genre", F.lit(genre)), F.lit(0.0)) for genre in genres))
    users = shares.groupBy("user_id").agg(by_genre.alias("by_genre")).select("user_id", array_to_vector(profile).alias("features")).persist()
    try:
        model = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6).fit(users)
    finally:
        users.unpersist()
    return model.transform(users).select("user_id", F.col("prediction").alias("segment"))


def run_movie_rating_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_surges(tables.ratings(spark, data_dir))


def run_user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_retention_cohorts(tables.ratings(spark, data_dir))


def run_user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return taste_segments(run_user_genre_share(spark, data_dir).select("user_id", "genre", "share"))
