"""Refresh of the warehouse: new catalogue, new current ratings, and the yearly report on both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import profit_pct, release_year
from reelstat.plans.catalog import CURRENT_RATINGS_UPSERT_SQL, MOVIE_CATALOG_UPSERT_SQL, current_ratings, merge_catalog, write_table
from reelstat.session import new_workspace
from reelstat.sources import tables
from reelstat.sources.feeds import movie_feed_rejects, parse_movie_feed, rating_feed_rejects


def yearly_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year: movies, rated movies, ratings, mean of the movies' means, and best profit."""
    means = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    dated = movies.select("movie_id", release_year("release_date").alias("year"), profit_pct("revenue", "cost").alias("profit"))
    return (
        dated.where(F.col("year").isNotNull())
        .join(means, "movie_id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.count("n").alias("rated_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("num_ratings"),
            F.avg("mean").alias("avg_rating"),
            F.max("profit").alias("top_profit"),
        )
    )


def refresh_warehouse(movies: DataFrame, ratings: DataFrame, movie_feed: DataFrame, rating_feed: DataFrame, folder: str) -> DataFrame:
    """Write the renewed tables, both quarantines and the report under ``folder``; return the report.

    ``folder`` is one version of the warehouse and must be new.  All winners are chosen by a
    total order, so a second version from the same input holds the same rows.
    """
    write_table(movie_feed_rejects(movie_feed), f"{folder}/movie_feed_quarantine")
    write_table(rating_feed_rejects(rating_feed), f"{folder}/rating_feed_quarantine")
    catalog = write_table(merge_catalog(movies, parse_movie_feed(movie_feed)), f"{folder}/movies")
    current = write_table(current_ratings(ratings, rating_feed), f"{folder}/current_ratings")
    return write_table(yearly_report(catalog, current), f"{folder}/yearly_report")


WAREHOUSE_REFRESH_SQL = f"""
WITH catalog AS ({MOVIE_CATALOG_UPSERT_SQL}), current AS ({CURRENT_RATINGS_UPSERT_SQL}),
means AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM current GROUP BY movie_id),
dated AS (
  SELECT movie_id, CAST(substr(release_date, 1, 4) AS INTEGER) AS year,
         CASE WHEN cost <> 0 AND revenue <> 0
              THEN CAST((CAST(revenue AS HUGEINT) - cost) * 100 AS DOUBLE) / CAST(cost AS DOUBLE) END AS profit
  FROM catalog WHERE regexp_full_match(substr(release_date, 1, 4), '[0-9]{{4}}')
)
SELECT year, count(*) AS movies, count(n) AS rated_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS num_ratings,
       avg(mean) AS avg_rating, max(profit) AS top_profit
FROM dated LEFT JOIN means USING (movie_id) GROUP BY year
"""


def run_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    read = (tables.movies, tables.ratings, tables.movie_feed, tables.rating_feed)
    return refresh_warehouse(*(table(spark, data_dir) for table in read), new_workspace(spark, "warehouse"))
