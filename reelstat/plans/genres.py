"""Genre analytics over the rating history.

Where a result only needs per-movie figures, the ratings are aggregated per movie (or per
movie and value) before the join to the genre bridge, so the hot movie that holds a large
share of all ratings reaches the join as a handful of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import exact_sum, percentage, release_year, utc_month
from reelstat.operators.joins import split_hot_join
from reelstat.operators.relational import deal_out, rated, top_k_per_group
from reelstat.session import ensure_checkpoint_dir
from reelstat.sources import tables


def genre_rating_stats(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per label: unweighted mean of the movie means, and the number of rated movies' genre rows.

    Movies are not consulted; repeated genre rows count twice; labels are taken as stored.
    """
    movie_means = rated(ratings).groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    joined = genres.select("movie_id", "genre").join(movie_means, "movie_id")
    return (
        joined.groupBy("genre")
        .agg(F.avg("movie_mean").alias("avg_rating"), F.count(F.lit(1)).alias("num_movies"))
        .orderBy("genre")
    )


GENRE_RATING_STATS_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, avg(mean) AS avg_rating, count(*) AS num_movies
FROM movie_genres JOIN m USING (movie_id) GROUP BY genre ORDER BY genre
"""


def genre_rating_histogram(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (label, rating value): how many ratings took the value (genre rows fan out)."""
    per_value = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    joined = genres.select("movie_id", "genre").join(per_value, "movie_id")
    return joined.groupBy("genre", "rating").agg(F.sum("_n").alias("num_ratings"))


GENRE_RATING_HISTOGRAM_SQL = """
SELECT genre, rating, count(*) AS num_ratings
FROM ratings JOIN movie_genres USING (movie_id) WHERE rating IS NOT NULL GROUP BY genre, rating
"""


def monthly_genre_ratings(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (label, UTC month of rating): count and mean rating."""
    per_month = rated(ratings).groupBy("movie_id", utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    joined = genres.select("movie_id", "genre").join(per_month, "movie_id")
    return joined.groupBy("genre", "month").agg(
        F.sum("_n").alias("num_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating")
    )


MONTHLY_GENRE_RATINGS_SQL = """
SELECT genre, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM ratings JOIN movie_genres USING (movie_id) WHERE rating IS NOT NULL GROUP BY 1, 2
"""


def genre_pair_counts(genres: DataFrame) -> DataFrame:
    """Per unordered pair of different labels: movies carrying both.

    Movies are first collapsed to their label sets and counted per distinct set; pairs are
    expanded once per distinct set (weighted by its movie count), not once per movie.
    """
    sets = genres.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("labels"))
    weighted = sets.groupBy("labels").agg(F.count(F.lit(1)).alias("_movies"))
    pairs = F.flatten(
        F.transform(
            "labels",
            lambda a, i: F.transform(
                F.slice("labels", i + 2, F.greatest(F.size("labels") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = weighted.select(F.explode(pairs).alias("_p"), "_movies")
    return exploded.groupBy(F.col("_p.genre_a").alias("genre_a"), F.col("_p.genre_b").alias("genre_b")).agg(
        F.sum("_movies").alias("movies")
    )


GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""


def user_genre_share(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (user, label): ratings in the label and their share of the user's genre-tagged ratings."""
    pairs = genres.select("movie_id", "genre").distinct()
    ensure_checkpoint_dir(ratings.sparkSession)
    # used three times below: the ratings are read and counted once
    per_movie = rated(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    tagged = pairs.select("movie_id").distinct()
    base = per_movie.join(tagged, "movie_id", "left_semi").groupBy("user_id").agg(F.sum("_n").alias("_base"))
    placed = deal_out(split_hot_join(per_movie, pairs, "movie_id"), ["user_id", "genre"], ratings.count())
    counts = placed.groupBy("user_id", "genre").agg(
        F.sum("_n").alias("num_ratings")
    )
    return counts.join(base, "user_id").select(
        "user_id", "genre", "num_ratings", (F.col("num_ratings") / F.col("_base")).alias("share")
    )


USER_GENRE_SHARE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
r AS (SELECT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
b AS (SELECT user_id, count(*) AS base FROM r WHERE movie_id IN (SELECT movie_id FROM g) GROUP BY user_id),
c AS (SELECT user_id, genre, count(*) AS num_ratings FROM r JOIN g USING (movie_id) GROUP BY 1, 2)
SELECT user_id, genre, num_ratings, CAST(num_ratings AS DOUBLE) / base AS share FROM c JOIN b USING (user_id)
"""


def generous_users_by_genre(ratings: DataFrame, genres: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per label: raters, raters whose mean within the label is at least ``threshold``, and their %."""
    pairs = genres.select("movie_id", "genre").distinct()
    placed = split_hot_join(rated(ratings).select("user_id", "movie_id", "rating"), pairs, "movie_id")
    per_user = (
        deal_out(placed, ["genre", "user_id"], ratings.count())
        .groupBy("genre", "user_id")
        .agg(exact_sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    out = per_user.groupBy("genre").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_s") >= F.lit(Decimal(str(threshold))) * F.col("_n")).alias("generous"),
    )
    return out.withColumn("pct_users", percentage("generous", "users"))


GENEROUS_USERS_BY_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
u AS (
  SELECT genre, user_id, sum(CAST(rating AS DECIMAL(18,6))) AS s, count(*) AS n
  FROM ratings JOIN g USING (movie_id) WHERE rating IS NOT NULL GROUP BY 1, 2
)
SELECT genre, count(*) AS users, count_if(s >= 3 * n) AS generous,
       CAST(100 * count_if(s >= 3 * n) AS DOUBLE) / count(*) AS pct_users
FROM u GROUP BY genre
"""


def top_rated_movies_per_genre(movies: DataFrame, ratings: DataFrame, genres: DataFrame, k: int = 10,
                               min_ratings: int = 50) -> DataFrame:
    """Per label, the k catalogue movies with the best mean among those with enough ratings.

    Ranked by mean descending, then more ratings, then the smaller movie_id.
    """
    stats = rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")
    ).where(F.col("num_ratings") >= min_ratings)
    qualifying = movies.select("movie_id", "title").join(stats, "movie_id")
    pairs = genres.select("movie_id", "genre").distinct()
    ranked = top_k_per_group(
        pairs.join(qualifying, "movie_id"),
        ["genre"],
        [F.col("avg_rating").desc(), F.col("num_ratings").desc(), F.col("movie_id")],
        k,
    )
    return ranked.select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "num_ratings", "avg_rating"
    )


TOP_RATED_MOVIES_PER_GENRE_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 50
), g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
r AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, num_ratings DESC, movie_id)
                     AS INTEGER) AS rank,
         movie_id, title, num_ratings, avg_rating
  FROM g JOIN s USING (movie_id) JOIN movies USING (movie_id)
)
SELECT * FROM r WHERE rank <= 10
"""


def genre_rating_stats_by_year(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (label, release year): mean of the movie means and the number of rated movies' genre rows.

    Like :func:`genre_rating_stats`, split by the catalogue release year, to see whether a
    genre's reception changes over time.  Movies without a year are left out.
    """
    movie_means = rated(ratings).groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    dated = movies.select("movie_id", release_year("release_date").alias("year")).where(F.col("year").isNotNull())
    joined = genres.select("movie_id", "genre").join(dated, "movie_id").join(movie_means, "movie_id")
    return joined.groupBy("genre", "year").agg(
        F.avg("movie_mean").alias("avg_rating"), F.count(F.lit(1)).alias("num_movies")
    )


GENRE_RATING_STATS_BY_YEAR_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
y AS (
  SELECT movie_id, CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
                        THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies
)
SELECT genre, year, avg(mean) AS avg_rating, count(*) AS num_movies
FROM movie_genres JOIN y USING (movie_id) JOIN m USING (movie_id) WHERE year IS NOT NULL GROUP BY genre, year
"""


def run_genre_rating_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_stats_by_year(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir)
    )


def run_genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_stats(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_histogram(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_monthly_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_genre_ratings(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_pair_counts(tables.movie_genres(spark, data_dir))


def run_user_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_genre_share(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_generous_users_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return generous_users_by_genre(tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_top_rated_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies_per_genre(
        tables.movies(spark, data_dir), tables.ratings(spark, data_dir), tables.movie_genres(spark, data_dir)
    )
