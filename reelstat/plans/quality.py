"""Data-quality audits, quarantine and the clean rating table.

Audits are single-pass aggregations: the rating history is first grouped by its full row
(counting exact repeats), then by (user, movie), then summed, so the whole audit costs two
shuffles of partially aggregated rows plus one join to the catalogue ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import MICROS_PER_HOUR, hours_between, is_valid_rating, utc_date
from reelstat.operators.relational import deal_out
from reelstat.plans.catalog import write_table
from reelstat.session import new_workspace
from reelstat.sources import tables

LATE_AFTER_MICROS = 48 * MICROS_PER_HOUR
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]


def _late(loaded: str = "loaded_at", rated: str = "rated_at"):
    return (F.unix_micros(F.col(loaded)) - F.unix_micros(F.col(rated))) > F.lit(LATE_AFTER_MICROS)


def _known_movies(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.lit(True).alias("_known"))


def ratings_quality_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row counting each kind of defect in the rating history (a row may count twice)."""
    rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(F.col("rating").isNull()).alias("null_rating"),
        weighted(F.col("rating").isNotNull() & ~is_valid_rating("rating")).alias("bad_rating"),
        weighted(_late()).alias("late_rows"),
        weighted(F.col("loaded_at") < F.col("rated_at")).alias("clock_skew"),
    )
    flagged = pairs.join(_known_movies(movies), "movie_id", "left")
    return flagged.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("null_rating").cast("bigint").alias("null_rating"),
        F.sum("bad_rating").cast("bigint").alias("bad_rating"),
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("unknown_movie"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("rows") >= 2).cast("bigint").alias("repeated_pairs"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("clock_skew").cast("bigint").alias("clock_skew"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "rows", "null_rating", "bad_rating", "unknown_movie", "repeated_rows", "repeated_pairs", "late_rows",
        "clock_skew")])


_VALID_SQL = "(rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))"

RATINGS_QUALITY_AUDIT_SQL = f"""
SELECT
  (SELECT count(*) FROM ratings) AS rows,
  (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_rating,
  (SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND NOT {_VALID_SQL}) AS bad_rating,
  (SELECT count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
  (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT user_id, movie_id FROM ratings GROUP BY 1, 2 HAVING count(*) >= 2)) AS repeated_pairs,
  (SELECT count(*) FROM ratings WHERE loaded_at > rated_at + INTERVAL 2 DAY) AS late_rows,
  (SELECT count(*) FROM ratings WHERE loaded_at < rated_at) AS clock_skew
"""


def rating_rejects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every failing rating row (repeats kept) with the first failed rule."""
    flagged = ratings.join(_known_movies(movies), "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_valid_rating("rating"), F.lit("bad_rating"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
        .when(F.col("loaded_at") < F.col("rated_at"), F.lit("clock_skew"))
    )
    return flagged.select(*RATING_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


RATINGS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, loaded_at,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT {_VALID_SQL} THEN 'bad_rating'
              WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
              WHEN loaded_at < rated_at THEN 'clock_skew' END AS reason
  FROM ratings
) WHERE reason IS NOT NULL
"""


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Passing rating rows (valid rating, known movie, not loaded before rated), repeats collapsed.

    Repeats are collapsed where whole rows were dealt out, not where the join put the movies:
    there, all ratings of a popular movie would meet in one task.
    """
    passing = ratings.where(is_valid_rating("rating") & (F.col("loaded_at") >= F.col("rated_at")))
    known = passing.join(movies.select("movie_id"), "movie_id", "left_semi").select(*RATING_COLUMNS)
    return deal_out(known, RATING_COLUMNS, ratings.count()).distinct()


RATINGS_CLEAN_SQL = f"""
SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings
WHERE {_VALID_SQL} AND movie_id IN (SELECT movie_id FROM movies) AND loaded_at >= rated_at
"""


def movies_quality_audit(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row counting missing and suspicious catalogue values."""
    genre_ids = genres.select("movie_id").distinct().withColumn("_has_genre", F.lit(True))
    rating_ids = ratings.select("movie_id").distinct().withColumn("_has_rating", F.lit(True))
    shared = movies.groupBy("title").agg(F.count(F.lit(1)).alias("_title_n"))
    m = (
        movies.join(genre_ids, "movie_id", "left")
        .join(rating_ids, "movie_id", "left")
        .join(shared, "title", "left")
    )
    head = F.substring("release_date", 1, 4)
    return m.agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(F.col("summary").isNull() | (F.trim(F.regexp_replace("summary", r"\s", " ")) == "")).alias("no_summary"),
        F.count_if(F.col("release_date").isNull() | ~head.rlike("^[0-9]{4}$")).alias("no_year"),
        F.count_if(F.col("cost").isNull() | (F.col("cost") == 0)).alias("unknown_cost"),
        F.count_if(F.col("revenue").isNull() | (F.col("revenue") == 0)).alias("unknown_revenue"),
        F.count_if(F.col("revenue") > 2147483647).alias("revenue_over_int"),
        F.count_if(F.col("_has_genre").isNull()).alias("no_genre"),
        F.count_if(F.col("_has_rating").isNull()).alias("no_rating"),
        F.count_if(F.col("_title_n") >= 2).alias("shared_title"),
    )


MOVIES_QUALITY_AUDIT_SQL = """
SELECT count(*) AS movies,
       count_if(summary IS NULL OR trim(regexp_replace(summary, '\\s', ' ', 'g')) = '') AS no_summary,
       count_if(release_date IS NULL OR NOT regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')) AS no_year,
       count_if(cost IS NULL OR cost = 0) AS unknown_cost,
       count_if(revenue IS NULL OR revenue = 0) AS unknown_revenue,
       count_if(revenue > 2147483647) AS revenue_over_int,
       count_if(movie_id NOT IN (SELECT movie_id FROM movie_genres)) AS no_genre,
       count_if(movie_id NOT IN (SELECT movie_id FROM ratings)) AS no_rating,
       count_if(title IN (SELECT title FROM movies GROUP BY title HAVING count(*) >= 2)) AS shared_title
FROM movies
"""


def genre_label_audit(genres: DataFrame) -> DataFrame:
    """Each raw label with its canonical spelling (most frequent raw label of its
    trimmed, case-folded group; ties to the smallest), rows and distinct movies."""
    per_label = (
        genres.groupBy("genre", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("genre").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("movies"))
    )
    keyed = per_label.withColumn("_group", F.lower(F.regexp_replace("genre", r"^\s+|\s+$", "")))
    canonical = keyed.groupBy("_group").agg(
        F.min_by("genre", F.struct(-F.col("rows"), F.col("genre"))).alias("canonical")
    )
    return keyed.join(canonical, "_group").select("genre", "canonical", F.col("rows").cast("bigint"),
                                                  F.col("movies").cast("bigint"))


GENRE_LABEL_AUDIT_SQL = """
WITH l AS (
  SELECT genre, count(*) AS rows, count(DISTINCT movie_id) AS movies,
         lower(regexp_replace(genre, '^\\s+|\\s+$', '', 'g')) AS grp
  FROM movie_genres GROUP BY genre
), c AS (SELECT grp, arg_min(genre, (-rows, genre)) AS canonical FROM l GROUP BY grp)
SELECT genre, canonical, rows, movies FROM l JOIN c USING (grp)
"""


def orphan_references(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie ids referenced by ratings or genre rows but missing from the catalogue, with row counts."""
    ids = movies.select("movie_id")

    def orphans(df: DataFrame, source: str) -> DataFrame:
        counts = df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(ids, "movie_id", "left_anti").select(F.lit(source).alias("source"), "movie_id", "rows")

    return orphans(ratings, "ratings").unionByName(orphans(genres, "movie_genres"))


ORPHAN_REFERENCES_SQL = """
SELECT 'ratings' AS source, movie_id, count(*) AS rows FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
UNION ALL
SELECT 'movie_genres', movie_id, count(*) FROM movie_genres
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""


def movies_without_activity(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies lacking a genre row or a rating row."""
    genre_ids = genres.select("movie_id").distinct().withColumn("has_genre", F.lit(True))
    rating_ids = ratings.select("movie_id").distinct().withColumn("has_rating", F.lit(True))
    m = movies.select("movie_id", "title").join(genre_ids, "movie_id", "left").join(rating_ids, "movie_id", "left")
    out = m.select(
        "movie_id", "title",
        F.coalesce("has_genre", F.lit(False)).alias("has_genre"),
        F.coalesce("has_rating", F.lit(False)).alias("has_rating"),
    )
    return out.where(~(F.col("has_genre") & F.col("has_rating")))


MOVIES_WITHOUT_ACTIVITY_SQL = """
SELECT * FROM (
  SELECT movie_id, title, movie_id IN (SELECT movie_id FROM movie_genres) AS has_genre,
         movie_id IN (SELECT movie_id FROM ratings) AS has_rating
  FROM movies
) WHERE NOT (has_genre AND has_rating)
"""


def repeat_ratings(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rows: rows, distinct non-null values, time span."""
    per_value = ratings.groupBy("user_id", "movie_id", "rating").agg(
        F.count(F.lit(1)).alias("_n"), F.min("rated_at").alias("_first"), F.max("rated_at").alias("_last")
    )
    per_pair = per_value.groupBy("user_id", "movie_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("rating").alias("distinct_ratings"),
        F.min("_first").alias("first_rated_at"),
        F.max("_last").alias("last_rated_at"),
    )
    return per_pair.where(F.col("rows") >= 2)


REPEAT_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS rows, count(DISTINCT rating) AS distinct_ratings,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def load_lag_by_day(ratings: DataFrame) -> DataFrame:
    """Per UTC load date: rows, rows loaded more than 2 days after rating, largest lag in hours."""
    return (
        ratings.groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_late()).alias("late_rows"),
            F.max(hours_between("loaded_at", "rated_at")).alias("max_lag_hours"),
        )
        .orderBy("load_date")
    )


LOAD_LAG_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS rows,
       count_if(loaded_at > rated_at + INTERVAL 2 DAY) AS late_rows,
       max(CAST(epoch_us(loaded_at) - epoch_us(rated_at) AS DOUBLE) / 3600000000) AS max_lag_hours
FROM ratings GROUP BY 1 ORDER BY 1
"""


def _rm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.ratings(spark, data_dir), tables.movies(spark, data_dir)


def run_ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_quality_audit(*_rm(spark, data_dir))


def run_ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failing rows to a quarantine table and return it."""
    return write_table(rating_rejects(*_rm(spark, data_dir)), new_workspace(spark, "ratings_quarantine"))


def run_ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rating table and return it."""
    return write_table(clean_ratings(*_rm(spark, data_dir)), new_workspace(spark, "ratings_clean"))


def _mgr(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir), tables.ratings(spark, data_dir)


def run_movies_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_quality_audit(*_mgr(spark, data_dir))


def run_genre_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_label_audit(tables.movie_genres(spark, data_dir))


def run_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_references(*_mgr(spark, data_dir))


def run_movies_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_without_activity(*_mgr(spark, data_dir))


def run_repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_ratings(tables.ratings(spark, data_dir))


def run_load_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lag_by_day(tables.ratings(spark, data_dir))
