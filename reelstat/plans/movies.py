"""Catalogue jobs: profit per year, derived fields, summary length, duplicates, deciles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import five_year_period, profit_pct, release_year, word_count
from reelstat.functions.sql_functions import register_sql_functions
from reelstat.operators.ranking import global_positions
from reelstat.operators.relational import pick_first, rated, rows_at_group_max
from reelstat.sources import tables


def _money(movies: DataFrame) -> DataFrame:
    return movies.select(
        "movie_id",
        "title",
        release_year("release_date").alias("year"),
        profit_pct("revenue", "cost").alias("profit"),
    )


def top_profit_per_year(movies: DataFrame, min_year: int = 2000, ties: str = "all") -> DataFrame:
    """Most profitable movie of each release year from ``min_year`` on (no upper bound).

    Profit is ``(revenue - cost) * 100 / cost``; movies with unknown (null or zero) money
    or no year are left out, losses stay.  ``ties="all"`` keeps every movie at the year's
    maximum; ``ties="first"`` keeps only the smallest movie_id.  Sorted by year, movie_id.
    """
    qualifying = _money(movies).where((F.col("year") >= min_year) & F.col("profit").isNotNull())
    if ties == "all":
        winners = rows_at_group_max(qualifying, ["year"], "profit")
    elif ties == "first":
        winners = pick_first(
            qualifying, ["year"], ["movie_id", "title", "profit"], [-F.col("profit"), F.col("movie_id")]
        )
    else:
        raise ValueError("ties must be 'all' or 'first'")
    return winners.select("year", "movie_id", "title", "profit").orderBy("year", "movie_id")


TOP_PROFIT_PER_YEAR_SQL = """
WITH m AS (
  SELECT movie_id, title,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year,
         CAST((CAST(revenue AS HUGEINT) - cost) * 100 AS DOUBLE) / CAST(cost AS DOUBLE) AS profit
  FROM movies WHERE cost <> 0 AND revenue <> 0
), q AS (SELECT * FROM m WHERE year >= 2000)
SELECT year, movie_id, title, profit FROM q
WHERE profit = (SELECT max(profit) FROM q q2 WHERE q2.year = q.year)
ORDER BY year, movie_id
"""

TOP_PROFIT_PER_YEAR_SINGLE_SQL = """
WITH m AS (
  SELECT movie_id, title,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year,
         CAST((CAST(revenue AS HUGEINT) - cost) * 100 AS DOUBLE) / CAST(cost AS DOUBLE) AS profit
  FROM movies WHERE cost <> 0 AND revenue <> 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit DESC, movie_id) AS rn
  FROM m WHERE year >= 2000
)
SELECT year, movie_id, title, profit FROM r WHERE rn = 1 ORDER BY year
"""


def derived_fields(movies: DataFrame) -> DataFrame:
    """Per movie: release year, five-year period (0 outside 2000-2019), word count, profit %."""
    year = release_year("release_date")
    return movies.select(
        "movie_id",
        year.alias("year"),
        five_year_period(year, later="zero", earlier="zero").alias("period"),
        word_count("summary").alias("words"),
        profit_pct("revenue", "cost").alias("profit_pct"),
    )


def derived_fields_sql(spark: SparkSession, movies: DataFrame) -> DataFrame:
    """The same fields computed in SQL through the registered functions."""
    register_sql_functions(spark)
    view = f"movies_{uuid.uuid4().hex}"
    movies.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT movie_id,
               release_year(release_date) AS year,
               five_year_period(release_year(release_date)) AS period,
               word_count(summary) AS words,
               profit_pct(revenue, cost) AS profit_pct
        FROM {view}
        """
    )


MOVIE_DERIVED_FIELDS_SQL = """
WITH y AS (
  SELECT *, CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
                 THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies
)
SELECT movie_id, year,
       CASE WHEN year BETWEEN 2000 AND 2019 THEN year - year % 5 WHEN year IS NOT NULL THEN 0 END AS period,
       CAST(len(string_split(summary, ' ')) AS INTEGER) AS words,
       CASE WHEN cost <> 0 AND revenue <> 0
            THEN CAST((CAST(revenue AS HUGEINT) - cost) * 100 AS DOUBLE) / CAST(cost AS DOUBLE) END AS profit_pct
FROM y
"""


def genre_profit_by_year(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (genre, release year): movies with known money, their total cost and revenue, and
    the overall profit percentage.  A repeated genre row counts once."""
    known = (
        movies.select("movie_id", release_year("release_date").alias("year"), "cost", "revenue")
        .where(F.col("year").isNotNull() & profit_pct("revenue", "cost").isNotNull())
    )
    pairs = genres.select("movie_id", "genre").distinct()
    totals = pairs.join(known, "movie_id").groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("cost").cast("bigint").alias("total_cost"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
    )
    return totals.withColumn("profit_pct", profit_pct("total_revenue", "total_cost"))


GENRE_PROFIT_BY_YEAR_SQL = """
WITH m AS (
  SELECT movie_id, cost, revenue,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies WHERE cost <> 0 AND revenue <> 0
), g AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT genre, year, count(*) AS movies, CAST(sum(cost) AS BIGINT) AS total_cost,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       CAST((sum(revenue) - sum(cost)) * 100 AS DOUBLE) / CAST(sum(cost) AS DOUBLE) AS profit_pct
FROM g JOIN m USING (movie_id) WHERE year IS NOT NULL
GROUP BY genre, year
"""


def _summaries(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("summary").isNotNull() & (F.col("summary") != "")).select(
        "movie_id", release_year("release_date").alias("year"), word_count("summary").alias("words")
    )


def summary_length_by_period(movies: DataFrame, genres: DataFrame, genre: str | None = "Drama",
                             out_of_range: str = "drop") -> DataFrame:
    """Mean summary length in words per five-year release period.

    A movie counts once per genre row equal to ``genre`` (case-sensitive, untrimmed); with
    ``genre=None`` every row counts and the result is per (genre, period).  Only movies in
    the catalogue with a non-empty summary count.  ``out_of_range="zero"`` keeps years after
    2019 in a catch-all period 0 (years before 2000 never count).
    """
    later = "zero" if out_of_range == "zero" else "drop"
    rows = _summaries(movies).withColumn("period", five_year_period("year", later=later))
    rows = rows.where(F.col("period").isNotNull())
    keys = ["period"]
    g = genres.select("movie_id", "genre")
    if genre is not None:
        g = g.where(F.col("genre") == genre).select("movie_id")
    else:
        keys = ["genre", "period"]
    joined = g.join(rows, "movie_id")
    out = joined.groupBy(*keys).agg(F.avg("words").alias("avg_words"), F.count(F.lit(1)).alias("num_movies"))
    if genre is not None:
        return out.select("period", "avg_words").orderBy("period")
    return out


DRAMA_SUMMARY_LENGTH_BY_PERIOD_SQL = """
WITH m AS (
  SELECT movie_id, CAST(len(string_split(summary, ' ')) AS DOUBLE) AS words,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies WHERE summary IS NOT NULL AND summary <> ''
)
SELECT CAST(year - year % 5 AS INTEGER) AS period, avg(words) AS avg_words
FROM movie_genres g JOIN m USING (movie_id)
WHERE g.genre = 'Drama' AND year BETWEEN 2000 AND 2019
GROUP BY 1 ORDER BY 1
"""

DRAMA_SUMMARY_LENGTH_OTHER_BUCKET_SQL = """
WITH m AS (
  SELECT movie_id, CAST(len(string_split(summary, ' ')) AS DOUBLE) AS words,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies WHERE summary IS NOT NULL AND summary <> ''
)
SELECT CAST(CASE WHEN year > 2019 THEN 0 ELSE year - year % 5 END AS INTEGER) AS period, avg(words) AS avg_words
FROM movie_genres g JOIN m USING (movie_id)
WHERE g.genre = 'Drama' AND year >= 2000
GROUP BY 1 ORDER BY 1
"""

GENRE_SUMMARY_LENGTH_BY_PERIOD_SQL = """
WITH m AS (
  SELECT movie_id, CAST(len(string_split(summary, ' ')) AS DOUBLE) AS words,
         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year
  FROM movies WHERE summary IS NOT NULL AND summary <> ''
)
SELECT genre, CAST(year - year % 5 AS INTEGER) AS period, avg(words) AS avg_words, count(*) AS num_movies
FROM movie_genres g JOIN m USING (movie_id)
WHERE year BETWEEN 2000 AND 2019
GROUP BY 1, 2
"""


def title_duplicates(movies: DataFrame) -> DataFrame:
    """Titles (compared exactly) held by two or more movies, with their ids ascending."""
    return (
        movies.groupBy("title")
        .agg(F.count(F.lit(1)).alias("num_movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("num_movies") >= 2)
    )


TITLE_DUPLICATES_SQL = """
SELECT title, count(*) AS num_movies, list_sort(list(movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(*) >= 2
"""


def popularity_decile_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean movie rating per popularity decile.

    Movies with a popularity are ordered by (popularity, movie_id); position p of n falls in
    decile ceil(10 p / n).  Per decile: movies, popularity range, rated movies and the plain
    mean of the rated movies' mean ratings.
    """
    pop = movies.where(F.col("popularity").isNotNull()).select("movie_id", "popularity")
    positioned = global_positions(pop, ["popularity", "movie_id"])
    total = pop.count()
    with_decile = positioned.withColumn(
        "decile", F.ceil(F.col("position") * 10 / F.lit(max(total, 1))).cast("int")
    )
    means = rated(ratings).groupBy("movie_id").agg(F.avg("rating").alias("_mean"))
    joined = with_decile.join(means, "movie_id", "left")
    return joined.groupBy("decile").agg(
        F.count(F.lit(1)).alias("movies"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.count("_mean").alias("rated_movies"),
        F.avg("_mean").alias("avg_movie_rating"),
    )


POPULARITY_DECILE_RATINGS_SQL = """
WITH p AS (
  SELECT movie_id, popularity,
         CAST(ceil(10.0 * row_number() OVER (ORDER BY popularity, movie_id) / count(*) OVER ()) AS INTEGER) AS decile
  FROM movies WHERE popularity IS NOT NULL
), r AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT decile, count(*) AS movies, min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       count(mean) AS rated_movies, avg(mean) AS avg_movie_rating
FROM p LEFT JOIN r USING (movie_id) GROUP BY decile
"""


def run_top_profit_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_profit_per_year(tables.movies(spark, data_dir), ties="all")


def run_top_profit_per_year_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_profit_per_year(tables.movies(spark, data_dir), ties="first")


def run_movie_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_fields_sql(spark, tables.movies(spark, data_dir))


def run_genre_profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_profit_by_year(tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_drama_summary_length_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_length_by_period(tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir))


def run_drama_summary_length_other_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_length_by_period(
        tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir), out_of_range="zero"
    )


def run_genre_summary_length_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_length_by_period(
        tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir), genre=None
    )


def run_title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_duplicates(tables.movies(spark, data_dir))


def run_popularity_decile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_decile_ratings(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
