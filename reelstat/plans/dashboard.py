"""Figures behind a ratings dashboard, with every subtotal it can show."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import five_year_period, release_year, utc_year
from reelstat.operators.joins import broadcast_join, is_at_most, split_hot_join
from reelstat.operators.relational import deal_out, rated
from reelstat.session import ensure_checkpoint_dir
from reelstat.sources import tables

LEVEL = ["genre", "period", "rating_year"]
SUBTOTALS = [LEVEL, ["genre", "period"], ["genre", "rating_year"], ["genre"]]


def _movie_levels(rated_movies: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per rated movie, one row for each of its labels and one with a null label, which stands for all."""
    periods = movies.select("movie_id", five_year_period(release_year("release_date")).alias("period"))
    known = rated_movies.join(periods, "movie_id", "left").select("movie_id", F.coalesce("period", F.lit(0)).alias("period"))
    labelled = known.join(genres.select("movie_id", "genre").distinct(), "movie_id")
    return labelled.unionByName(known.withColumn("genre", F.lit(None).cast("string")))


def rating_dashboard_cube(ratings: DataFrame, movies: DataFrame, genres: DataFrame, max_map_side: int = 1_000_000) -> DataFrame:
    """Ratings, users, movies and mean per genre, release period and rating year, with all subtotals.

    Null in one of the three columns means all its values.  A rating counts once for each label of
    its movie, and once where the genre is null.  Period 0 holds movies outside the periods and
    ids missing from the catalogue.  Null and NaN ratings are ignored; ``rated_at`` must be set.

    Counts, sums and distinct movies come from one row per movie and year.  Only the distinct
    users need the single ratings, dealt out by user and reduced to one row per user and level
    before they are counted, so no level gathers its users in one task.
    """
    rows = rated(ratings).where(~F.isnan("rating")).withColumn("rating_year", utc_year("rated_at"))
    by_movie = rows.groupBy("movie_id", "rating_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    levels = _movie_levels(by_movie.select("movie_id").distinct(), movies, genres)

    of_movies = deal_out(by_movie.join(levels, "movie_id"), ["movie_id"], ratings.count())
    figures = of_movies.groupingSets(SUBTOTALS, *LEVEL).agg(
        F.sum("n").alias("num_ratings"), F.count_distinct("movie_id").alias("movies"), F.sum("total").alias("total")
    )
    pairs = rows.select("user_id", "movie_id", "rating_year")
    if is_at_most(levels, max_map_side):
        placed = broadcast_join(pairs, levels, "movie_id")
    else:
        placed = split_hot_join(pairs, levels, "movie_id")
    ensure_checkpoint_dir(ratings.sparkSession)
    # written once for all levels; all rows of a user are in one part, so the users of every level are told apart without another shuffle
    seen = deal_out(placed.select("user_id", *LEVEL), ["user_id"], ratings.count()).distinct().checkpoint()
    levels_seen = [seen.select("user_id", *s).distinct().groupBy(*s).agg(F.count(F.lit(1)).alias("users")) for s in SUBTOTALS]
    users = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels_seen)

    # grouping matches the nulls of both sides, which a join on the columns would not
    both = figures.unionByName(users, allowMissingColumns=True).groupBy(*LEVEL)
    merged = both.agg(*[F.max(c).alias(c) for c in ("num_ratings", "users", "movies", "total")])
    return merged.select(*LEVEL, "num_ratings", "users", "movies", (F.col("total") / F.col("num_ratings")).alias("avg_rating"))


RATING_DASHBOARD_CUBE_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rating, CAST(year(timezone('UTC', rated_at)) AS INTEGER) AS rating_year,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$') AND substr(release_date, 1, 4) BETWEEN '2000' AND '2019'
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) // 5 * 5 ELSE 0 END AS period
  FROM ratings LEFT JOIN movies USING (movie_id) WHERE rating IS NOT NULL AND NOT isnan(rating)
), g AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT genre, CAST(period AS INTEGER) AS period, rating_year, count(*) AS num_ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating
FROM r JOIN g USING (movie_id)
GROUP BY GROUPING SETS ((genre, period, rating_year), (genre, period), (genre, rating_year), (genre))
UNION ALL
SELECT NULL, CAST(period AS INTEGER), rating_year, count(*), count(DISTINCT user_id), count(DISTINCT movie_id), avg(rating)
FROM r GROUP BY CUBE (period, rating_year)
"""


def run_rating_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_dashboard_cube(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir)
    )
