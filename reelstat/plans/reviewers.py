"""Who rates each genre most, and their best and worst movies there.

The two dimensions (genre bridge and catalogue) are joined first.  While their combination is
small, every rating meets it map-side.  Beyond that the rating history is shuffled by movie_id;
ratings of hot movies (each holding at least 1% of the rows) skip that shuffle.  The joined rows
are dealt out by genre and user into parts of bounded size.  Winners are found from the counts; the
best/worst picks are ``min_by`` aggregates over only the winners' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import broadcast_join, is_at_most, split_hot_join
from reelstat.operators.relational import best_and_worst, deal_out, pick_first, rated, rows_at_group_max
from reelstat.session import ensure_checkpoint_dir
from reelstat.sources import tables

MAX_MAP_SIDE_ROWS = 1_000_000

def movie_genre_dimension(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per genre row of a catalogue movie, with its title and popularity."""
    return genres.select("movie_id", "genre").join(movies.select("movie_id", "title", "popularity"), "movie_id")


def counted_rows(ratings: DataFrame, movies: DataFrame, genres: DataFrame, max_map_side: int = MAX_MAP_SIDE_ROWS) -> DataFrame:
    """Non-null ratings of catalogue movies, one row per genre row of the movie, without titles.

    The genre rows are joined map-side if they number at most ``max_map_side`` and are small in bytes.
    The rows are dealt out by genre and user, for aggregations on both.
    """
    facts = rated(ratings).select("user_id", "movie_id", "rating")
    dimension = movie_genre_dimension(movies, genres).drop("title")
    if is_at_most(dimension, max_map_side):
        rows = broadcast_join(facts, dimension, "movie_id")
    else:
        rows = split_hot_join(facts, dimension, "movie_id")
    return deal_out(rows, ["genre", "user_id"], ratings.count())


def genre_user_rating_counts(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (label, user): counted rating rows."""
    return counted_rows(ratings, movies, genres).groupBy("genre", "user_id").agg(
        F.count(F.lit(1)).alias("num_ratings")
    )


GENRE_USER_RATING_COUNTS_SQL = """
SELECT genre, user_id, count(*) AS num_ratings
FROM ratings r JOIN movies m USING (movie_id) JOIN movie_genres g USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY genre, user_id
"""


def user_genre_best_worst(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (label, user): count, best and worst movie id and rating."""
    return best_and_worst(counted_rows(ratings, movies, genres), ["genre", "user_id"])


USER_GENRE_BEST_WORST_SQL = """
WITH c AS (
  SELECT genre, user_id, movie_id, rating, coalesce(popularity, '-inf'::DOUBLE) AS pop
  FROM ratings r JOIN movies m USING (movie_id) JOIN movie_genres g USING (movie_id)
  WHERE r.rating IS NOT NULL
)
SELECT genre, user_id, count(*) AS num_ratings,
       arg_min(movie_id, (-rating, -pop, movie_id)) AS best_movie_id, max(rating) AS best_rating,
       arg_min(movie_id, (rating, -pop, movie_id)) AS worst_movie_id, min(rating) AS worst_rating
FROM c GROUP BY genre, user_id
"""


def genre_top_reviewer(ratings: DataFrame, movies: DataFrame, genres: DataFrame, ties: str = "first") -> DataFrame:
    """Per label, the user with most counted ratings, with their best and worst movie titles.

    ``ties="first"`` keeps the smallest tied user_id (one row per label); ``ties="all"``
    keeps every tied user with their own picks.  Sorted by genre (then user_id).
    """
    rows = counted_rows(ratings, movies, genres)
    counts = rows.groupBy("genre", "user_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    if ties == "first":
        winners = pick_first(counts, ["genre"], ["user_id", "num_ratings"],
                             [-F.col("num_ratings"), F.col("user_id")])
    elif ties == "all":
        winners = rows_at_group_max(counts, ["genre"], "num_ratings")
    else:
        raise ValueError("ties must be 'first' or 'all'")
    # a few rows per label, used twice below: written once, so the counts aren't taken again
    ensure_checkpoint_dir(ratings.sparkSession)
    winners = winners.checkpoint()
    pairs, winner_users = winners.select("genre", "user_id"), winners.select("user_id").distinct()
    if is_at_most(pairs, MAX_MAP_SIDE_ROWS):
        pairs, winner_users = F.broadcast(pairs), F.broadcast(winner_users)
    winner_rows = (
        rated(ratings)
        .select("user_id", "movie_id", "rating")
        .join(winner_users, "user_id", "left_semi")
        .join(movie_genre_dimension(movies, genres), "movie_id")
        .join(pairs, ["genre", "user_id"], "left_semi")
    )
    picks = best_and_worst(winner_rows, ["genre", "user_id"], extra=("title",))
    return picks.select(
        "genre",
        "user_id",
        "num_ratings",
        F.col("best_title").alias("best_movie"),
        "best_rating",
        F.col("worst_title").alias("worst_movie"),
        "worst_rating",
    ).orderBy("genre", "user_id")


_TOP_REVIEWER_BASE = """
WITH c AS (
  SELECT genre, user_id, movie_id, title, rating, coalesce(popularity, '-inf'::DOUBLE) AS pop
  FROM ratings r JOIN movies m USING (movie_id) JOIN movie_genres g USING (movie_id)
  WHERE r.rating IS NOT NULL
), n AS (SELECT genre, user_id, count(*) AS num_ratings FROM c GROUP BY genre, user_id),
w AS (
  SELECT genre, user_id, num_ratings,
         rank() OVER (PARTITION BY genre ORDER BY num_ratings DESC) AS rk,
         row_number() OVER (PARTITION BY genre ORDER BY num_ratings DESC, user_id) AS rn
  FROM n
), p AS (
  SELECT genre, user_id,
         arg_min(title, (-rating, -pop, movie_id)) AS best_movie, max(rating) AS best_rating,
         arg_min(title, (rating, -pop, movie_id)) AS worst_movie, min(rating) AS worst_rating
  FROM c GROUP BY genre, user_id
)
SELECT w.genre, w.user_id, w.num_ratings, best_movie, best_rating, worst_movie, worst_rating
FROM w JOIN p USING (genre, user_id)
"""

GENRE_TOP_REVIEWER_SQL = _TOP_REVIEWER_BASE + "WHERE rn = 1 ORDER BY genre\n"

GENRE_TOP_REVIEWER_ALL_TIES_SQL = _TOP_REVIEWER_BASE + "WHERE rk = 1 ORDER BY genre, user_id\n"


def review_details(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Every rating (null ratings too) with its catalogue movie and each of its genre rows."""
    return split_hot_join(ratings, movie_genre_dimension(movies, genres), "movie_id").select(
        "user_id", "movie_id", "rating", "rated_at", "genre", "title", "popularity"
    )


REVIEW_DETAILS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, g.genre, m.title, m.popularity
FROM ratings r JOIN movies m USING (movie_id) JOIN movie_genres g USING (movie_id)
"""


def _three(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir)


def run_genre_user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_user_rating_counts(*_three(spark, data_dir))


def run_user_genre_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_genre_best_worst(*_three(spark, data_dir))


def run_genre_top_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_top_reviewer(*_three(spark, data_dir), ties="first")


def run_genre_top_reviewer_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_top_reviewer(*_three(spark, data_dir), ties="all")


def run_review_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_details(*_three(spark, data_dir))
