"""Genre-row samples, their joins to the rating history, and per-movie lists.

The sample is the first ``n`` genre rows in (movie_id, genre) order, planned as a
per-partition top-n followed by a merge of the partial top-n lists.  Because its size is
fixed by ``n``, joining it by broadcast is safe at any table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import join_with_strategy, size_aware_join
from reelstat.operators.relational import counts_to_sorted_list, rated
from reelstat.session import new_workspace
from reelstat.sources import tables


def genre_sample(genres: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` genre rows in (movie_id, genre) order (identical rows interchangeable)."""
    return genres.select("movie_id", "genre").orderBy("movie_id", "genre").limit(n)


def sampled_genre_ratings(genres: DataFrame, ratings: DataFrame, n: int = 100, strategy: str = "broadcast",
                          max_rows: int = 500) -> DataFrame:
    """Join the genre sample to every rating of its movies, keeping all columns.

    ``strategy`` is ``broadcast`` (the sample is bounded by ``n``), ``auto``, ``repartition``,
    ``shuffle_hash`` or ``size`` (broadcast a side only if it has at most ``max_rows`` rows).
    The rows are the same under every strategy.
    """
    sample = genre_sample(genres, n)
    cols = ["movie_id", "genre", "user_id", "rating", "rated_at", "loaded_at"]
    if strategy == "size":
        return size_aware_join(sample, ratings, "movie_id", max_rows).select(*cols)
    return join_with_strategy(ratings, sample, "movie_id", strategy).select(*cols)


SAMPLED_GENRE_RATINGS_SQL = """
WITH s AS (SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre LIMIT 100)
SELECT s.movie_id, s.genre, r.user_id, r.rating, r.rated_at, r.loaded_at FROM s JOIN ratings r USING (movie_id)
"""


def genre_rating_rows(genres: DataFrame, ratings: DataFrame, strategy: str = "split") -> DataFrame:
    """Every genre row paired with every rating of the same movie (null ratings kept).

    ``split`` (default) joins the ratings of hot movies map-side and shuffles the rest;
    ``auto`` leaves the choice to Catalyst and adaptive execution; see
    :func:`reelstat.operators.joins.join_with_strategy` for the others.  All give the same rows.
    """
    joined = join_with_strategy(ratings, genres.select("movie_id", "genre"), "movie_id", strategy)
    return joined.select("movie_id", "genre", "user_id", "rating", "rated_at")


GENRE_RATING_ROWS_SQL = """
SELECT g.movie_id, g.genre, r.user_id, r.rating, r.rated_at FROM movie_genres g JOIN ratings r USING (movie_id)
"""


def movie_genre_rating_lists(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie with genre rows and non-null ratings: all its labels and all its ratings, ascending."""
    labels = counts_to_sorted_list(genres.select("movie_id", "genre"), ["movie_id"], "genre", "genres")
    values = counts_to_sorted_list(rated(ratings).select("movie_id", "rating"), ["movie_id"], "rating", "ratings")
    return labels.join(values, "movie_id")


MOVIE_GENRE_RATING_LISTS_SQL = """
WITH g AS (SELECT movie_id, list_sort(list(genre)) AS genres FROM movie_genres GROUP BY movie_id),
r AS (SELECT movie_id, list_sort(list(rating)) AS ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT movie_id, genres, ratings FROM g JOIN r USING (movie_id)
"""


def movie_report(genres: DataFrame, ratings: DataFrame, n: int = 100) -> DataFrame:
    """One line per sampled movie with ratings: ``Movie ID 1: Genres: [a,b] Ratings: [1.0,4.5]``.

    Genres are the movie's sample rows, ratings all its non-null ratings; both ascending,
    repeats kept, joined by commas without spaces.
    """
    sample = genre_sample(genres, n)
    labels = counts_to_sorted_list(sample, ["movie_id"], "genre", "genres")
    sampled_ratings = rated(ratings).select("movie_id", "rating").join(
        F.broadcast(sample.select("movie_id").distinct()), "movie_id", "left_semi"
    )
    values = counts_to_sorted_list(sampled_ratings, ["movie_id"], "rating", "ratings")
    line = F.format_string(
        "Movie ID %s: Genres: [%s] Ratings: [%s]",
        F.col("movie_id").cast("string"),
        F.array_join("genres", ","),
        F.array_join(F.transform("ratings", lambda r: r.cast("string")), ","),
    )
    return labels.join(values, "movie_id").select("movie_id", line.alias("line"))


MOVIE_REPORT_LINES_SQL = """
WITH s AS (SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre LIMIT 100),
g AS (SELECT movie_id, string_agg(genre, ',' ORDER BY genre) AS labels FROM s GROUP BY movie_id),
r AS (
  SELECT movie_id, string_agg(CAST(rating AS VARCHAR), ',' ORDER BY rating) AS values
  FROM ratings WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM s) GROUP BY movie_id
)
SELECT movie_id, 'Movie ID ' || movie_id || ': Genres: [' || labels || '] Ratings: [' || values || ']' AS line
FROM g JOIN r USING (movie_id)
"""


def write_lines(df: DataFrame, path: str) -> None:
    """Write one text line per row; fails if ``path`` already exists."""
    df.select("line").write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as (movie_id, line)."""
    text = spark.read.text(path)
    return text.select(
        F.regexp_extract("value", r"^Movie ID (-?[0-9]+):", 1).cast("bigint").alias("movie_id"),
        F.col("value").alias("line"),
    )


def write_genre_sample_csv(genres: DataFrame, path: str, n: int = 100) -> None:
    """Write the genre sample as one headerless CSV file, replacing earlier output.

    Leading and trailing spaces of labels are kept (Spark trims them on write by default).
    """
    (
        genre_sample(genres, n)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_genre_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema("movie_id BIGINT, genre STRING")
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


GENRE_SAMPLE_CSV_SQL = """
SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre LIMIT 100
"""


def run_sampled_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_genre_ratings(tables.movie_genres(spark, data_dir), tables.ratings(spark, data_dir))


def run_genre_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_rows(tables.movie_genres(spark, data_dir), tables.ratings(spark, data_dir))


def run_movie_genre_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_genre_rating_lists(tables.movie_genres(spark, data_dir), tables.ratings(spark, data_dir))


def run_movie_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to a new folder under the checkpoint folder and read it back."""
    path = new_workspace(spark, "movie_report_lines")
    write_lines(movie_report(tables.movie_genres(spark, data_dir), tables.ratings(spark, data_dir)), path)
    return read_report(spark, path)


def run_genre_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_workspace(spark, "genre_sample_csv")
    write_genre_sample_csv(tables.movie_genres(spark, data_dir), path)
    return read_genre_csv(spark, path)
