"""The core analyses written in Spark SQL over named views.

``sql_over_views`` registers DataFrames under names (session-scoped temporary views) and
runs a query over them; the statements below give the same results as the DataFrame
forms in ``plans.movies``, ``plans.ratings``, ``plans.genres`` and ``plans.reviewers``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelstat.functions.sql_functions import register_sql_functions


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_sql_functions(spark)
    return spark.sql(sql)


TOP_PROFIT_PER_YEAR = """
WITH m AS (
  SELECT movie_id, title, release_year(release_date) AS year, profit_pct(revenue, cost) AS profit FROM movies
), q AS (SELECT * FROM m WHERE year >= 2000 AND profit IS NOT NULL),
best AS (SELECT year, max(profit) AS profit FROM q GROUP BY year)
SELECT q.year, q.movie_id, q.title, q.profit FROM q JOIN best ON q.year = best.year AND q.profit = best.profit
ORDER BY year, movie_id
"""

PCT_USERS_AVG_AT_LEAST = """
WITH u AS (
  SELECT user_id, sum(CAST(rating AS DECIMAL(28,17))) AS s, count(*) AS n
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
)
SELECT CASE WHEN count(*) > 0 THEN CAST(100 * count_if(s >= 3 * n) AS DOUBLE) / count(*) END AS pct_users FROM u
"""

GENRE_RATING_STATS = """
WITH m AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, avg(mean) AS avg_rating, count(*) AS num_movies
FROM movie_genres JOIN m USING (movie_id) GROUP BY genre ORDER BY genre
"""

DRAMA_SUMMARY_LENGTH_BY_PERIOD = """
WITH m AS (
  SELECT movie_id, word_count(summary) AS words, release_year(release_date) AS year
  FROM movies WHERE summary IS NOT NULL AND summary <> ''
)
SELECT five_year_period(year) AS period, avg(words) AS avg_words
FROM movie_genres g JOIN m USING (movie_id)
WHERE g.genre = 'Drama' AND year BETWEEN 2000 AND 2019
GROUP BY 1 ORDER BY 1
"""

GENRE_TOP_REVIEWER = """
WITH c AS (
  SELECT g.genre, r.user_id, r.movie_id, m.title, r.rating, coalesce(m.popularity, CAST('-inf' AS DOUBLE)) AS pop
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id JOIN movie_genres g ON r.movie_id = g.movie_id
  WHERE r.rating IS NOT NULL
), n AS (SELECT genre, user_id, count(*) AS num_ratings FROM c GROUP BY genre, user_id),
w AS (SELECT genre, min_by(user_id, named_struct('n', -num_ratings, 'u', user_id)) AS user_id,
             max(num_ratings) AS num_ratings FROM n GROUP BY genre),
p AS (
  SELECT c.genre, c.user_id,
         min_by(named_struct('t', title, 'r', rating), named_struct('r', -rating, 'p', -pop, 'm', movie_id)) AS best,
         min_by(named_struct('t', title, 'r', rating), named_struct('r', rating, 'p', -pop, 'm', movie_id)) AS worst
  FROM c JOIN w ON c.genre = w.genre AND c.user_id = w.user_id GROUP BY c.genre, c.user_id
)
SELECT w.genre, w.user_id, w.num_ratings, p.best.t AS best_movie, p.best.r AS best_rating,
       p.worst.t AS worst_movie, p.worst.r AS worst_rating
FROM w JOIN p ON w.genre = p.genre AND w.user_id = p.user_id ORDER BY genre
"""
