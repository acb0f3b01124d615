"""Words that characterise a movie's summary, by how often they occur in it and how rarely elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import split_hot_join
from reelstat.operators.relational import deal_out, top_k_per_group
from reelstat.session import ensure_checkpoint_dir
from reelstat.sources import tables

#: Letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Characters that a word takes up, and words that one task counts, for the number of parts.
WORD_LENGTH = 5
WORDS_PER_TASK = 500_000
#: Share of all words of summaries from which on a word's weight is broadcast: at most 100,000 words.
COMMON_SHARE = 0.00001


def summary_keywords(movies: DataFrame, k: int = 5) -> DataFrame:
    """Per movie, the ``k`` words of its summary with the highest weight, whatever their case.

    A word's weight is its occurrences in the summary times ln(summaries / summaries with the
    word), rounded to six decimals; ties go to the smaller word.  Summaries are dealt out by movie
    before they are split, as their text is much smaller than rows of words.  Common words are
    weighted where they are, so that few rows of each movie travel on.
    """
    ensure_checkpoint_dir(movies.sparkSession)
    texts = movies.select("movie_id", F.lower("summary").alias("text")).where(F.col("text").rlike(WORD))
    per_movie = texts.groupBy("movie_id").agg(F.sum(F.length("text")).alias("length"))
    summaries, length = per_movie.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    words = F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")
    found = deal_out(texts, ["movie_id"], length // WORD_LENGTH, WORDS_PER_TASK).select("movie_id", words)
    found = found.groupBy("movie_id", "word").agg(F.count(F.lit(1)).alias("occurrences")).checkpoint()
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("summaries")).checkpoint()
    rows = spread.agg(F.sum("summaries")).first()[0] or 0
    common = spread.where(F.col("summaries") >= max(1.0, rows * COMMON_SHARE)).select("word")
    weight = F.round(F.col("occurrences") * F.ln(F.lit(summaries) / F.col("summaries")), 6)
    weighed = split_hot_join(found, spread, "word", common).select("movie_id", "word", weight.alias("weight"))
    best = top_k_per_group(weighed, ["movie_id"], [F.col("weight").desc(), F.col("word")], k)
    return best.select("movie_id", F.col("rank").cast("int").alias("rank"), "word", "weight")


MOVIE_SUMMARY_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT movie_id, unnest(regexp_extract_all(lower(summary), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM movies
), found AS (SELECT movie_id, word, count(*) AS n FROM words GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS d FROM found GROUP BY word),
weighed AS (
  SELECT movie_id, word, round(n * ln((SELECT count(DISTINCT movie_id) FROM found) / d), 6) AS weight
  FROM found JOIN spread USING (word)
), ranked AS (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, word) AS INTEGER) AS rank, word, weight
  FROM weighed
)
SELECT * FROM ranked WHERE rank <= 5
"""


def run_movie_summary_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_keywords(tables.movies(spark, data_dir))
