"""Parsers for the raw catalogue and rating deliveries, as native column expressions.

Catalogue lines are headerless CSV records: a field that starts with a double quote runs
to its closing quote, a doubled quote inside standing for one.  Rating messages are
``user_id,movie_id,rating,epoch_seconds`` with optional trailing fields and spaces.

Both parsers classify every line: good lines become typed rows, the rest get the first
reason that applies, so parse output and quarantine together cover every input line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.expressions import is_valid_rating

# One CSV field: quoted (doubled quotes inside), unquoted (not starting with a quote), or
# empty.  Possessive quantifiers keep the regex engine from recursing per character on
# long summaries.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
CSV_RECORD = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+$"
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
BLANK = r"^\s*$"

MOVIE_COLUMNS = ["movie_id", "title", "summary", "release_date", "extra", "cost", "revenue", "popularity"]


def _observed(df: DataFrame, name: str) -> DataFrame:
    """Record line and reject counts as observed metrics of the query.

    The observation node also keeps later filters on ``reason`` from being pushed below the
    parsing projections, which would copy every parsing expression into the filter.
    """
    return df.observe(
        f"{name}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def int64_or_null(text: Column) -> Column:
    """The text as a 64-bit integer when it is an optional minus sign and digits in range."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def decimal_or_null(text: Column) -> Column:
    """The text as a double when it is a plain decimal number (no exponent, NaN or spaces)."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value != "", value)


def classify_movie_lines(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a good line) and the eight typed movie fields to each feed line.

    The work is staged in three projections (split, unquote, type) so each expression is
    computed once per line and the generated code stays small.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(rf",({CSV_FIELD})"), 1)
    split = feed.select(
        *feed.columns, F.when(F.col("line").rlike(CSV_RECORD), fields).alias("_fields"),
        F.col("line").rlike(BLANK).alias("_blank"),
    )
    unquoted = split.select(
        *feed.columns, "_blank", F.size("_fields").alias("_nf"),
        *[_unquote(F.get(F.col("_fields"), i)).alias(f"_v{i}") for i in range(8)],
    )
    typed = unquoted.select(
        *feed.columns, "_blank", "_nf", "_v5", "_v6", "_v7",
        int64_or_null(F.col("_v0")).alias("movie_id"),
        F.col("_v1").alias("title"),
        F.col("_v2").alias("summary"),
        F.col("_v3").alias("release_date"),
        F.col("_v4").alias("extra"),
        int64_or_null(F.col("_v5")).alias("cost"),
        int64_or_null(F.col("_v6")).alias("revenue"),
        decimal_or_null(F.col("_v7")).alias("popularity"),
    )
    numbers_ok = (
        F.col("movie_id").isNotNull()
        & (F.col("_v5").isNull() | F.col("cost").isNotNull())
        & (F.col("_v6").isNull() | F.col("revenue").isNotNull())
        & (F.col("_v7").isNull() | F.col("popularity").isNotNull())
    )
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(F.col("_nf") < 0, F.lit("bad_quote"))
        .when(F.col("_nf").isNull(), F.lit("bad_quote"))
        .when(F.col("_nf") != 8, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    classified = typed.withColumn("reason", reason)
    return _observed(classified.select(
        *feed.columns, "reason", *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in MOVIE_COLUMNS]
    ), "movie_feed_lines")


def parse_movie_feed(feed: DataFrame) -> DataFrame:
    """One typed movie record per good feed line, with its file, line number and delivery time."""
    return classify_movie_lines(feed).where(F.col("reason").isNull()).select(
        "feed_file", "line_no", "delivered_at", *MOVIE_COLUMNS
    )


def movie_feed_rejects(feed: DataFrame) -> DataFrame:
    """Every feed line that is not good, unchanged, with the first failing reason."""
    return classify_movie_lines(feed).where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "line", "reason"
    )


def classify_rating_messages(feed: DataFrame) -> DataFrame:
    """Add the parsed fields (null when the message does not parse) and ``reason``.

    ``reason`` is ``malformed`` (fewer than 4 fields, non-integer ids or time, rating not a
    finite decimal), ``bad_rating`` (parses, but not a half step from 0.5 to 5.0), or null.
    """
    parts = F.split(_strip(F.col("line")), ",", -1)
    field = [_strip(F.get(parts, i)) for i in range(4)]
    user_id, movie_id, epoch = int64_or_null(field[0]), int64_or_null(field[1]), int64_or_null(field[3])
    # an event time outside the timestamp range (years 1-9999) can't be stored: malformed
    epoch = F.when(epoch.between(-62135596800, 253402300799), epoch)
    rating = decimal_or_null(field[2])
    parses = (F.size(parts) >= 4) & user_id.isNotNull() & movie_id.isNotNull() & epoch.isNotNull() & rating.isNotNull()
    staged = feed.select(
        *feed.columns,
        F.when(parses, user_id).alias("user_id"),
        F.when(parses, movie_id).alias("movie_id"),
        F.when(parses, rating).alias("rating"),
        F.when(parses, F.timestamp_seconds(epoch)).alias("rated_at"),
    )
    reason = F.when(F.col("user_id").isNull(), F.lit("malformed")).when(
        ~is_valid_rating("rating"), F.lit("bad_rating")
    )
    return _observed(staged.withColumn("reason", reason), "rating_feed_messages")


def parse_rating_feed(feed: DataFrame) -> DataFrame:
    """Typed rows of every message that parses (re-sent copies and off-scale ratings included)."""
    return classify_rating_messages(feed).where(F.col("user_id").isNotNull()).select(
        "msg_id", "arrived_at", "user_id", "movie_id", "rating", "rated_at"
    )


def rating_feed_rejects(feed: DataFrame) -> DataFrame:
    """Messages that do not parse (``malformed``) or carry a bad rating (``bad_rating``)."""
    return classify_rating_messages(feed).where(F.col("reason").isNotNull()).select(
        "msg_id", "arrived_at", "line", "reason"
    )


DEDUP_KEY = ["user_id", "movie_id", "rated_at", "rating"]


def accepted_messages(feed: DataFrame) -> DataFrame:
    """Valid messages, each (user, movie, rated_at, rating) kept once: the earliest arrival
    (then smallest msg_id).  Partial aggregation per key, so no key gathers in one task."""
    valid = classify_rating_messages(feed).where(F.col("reason").isNull())
    first = F.min_by(F.struct("msg_id", "arrived_at"), F.struct("arrived_at", "msg_id")).alias("_first")
    kept = valid.groupBy(*DEDUP_KEY).agg(first)
    return kept.select(
        F.col("_first.msg_id").alias("msg_id"), "user_id", "movie_id", "rating", "rated_at",
        F.col("_first.arrived_at").alias("arrived_at"),
    )


# Reference SQL (DuckDB) for the two parsers, used as common table expressions by the
# feed queries' reference SQL.  ``rating_messages`` has one row per message with its
# parsed fields and reason; ``movie_lines`` one row per catalogue line.
RATING_MESSAGES_SQL = r"""
rating_split AS (
  SELECT msg_id, arrived_at, line,
         list_transform(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ','),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM rating_feed
), rating_typed AS (
  SELECT msg_id, arrived_at, line, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS m,
         CASE WHEN regexp_full_match(f[3], '-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS e
  FROM rating_split
), rating_messages AS (
  SELECT msg_id, arrived_at, line, p AS parses,
         CASE WHEN p THEN u END AS user_id, CASE WHEN p THEN m END AS movie_id,
         CASE WHEN p THEN r END AS rating, CASE WHEN p THEN to_timestamp(e) END AS rated_at,
         CASE WHEN NOT p THEN 'malformed'
              WHEN NOT (r BETWEEN 0.5 AND 5.0 AND r * 2 = floor(r * 2)) THEN 'bad_rating' END AS reason
  FROM (SELECT *, coalesce(nf >= 4 AND u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL AND e IS NOT NULL, false) AS p
        FROM rating_typed)
), accepted_messages AS (
  SELECT arg_min(msg_id, (arrived_at, msg_id)) AS msg_id, user_id, movie_id, rating, rated_at,
         min(arrived_at) AS arrived_at
  FROM rating_messages WHERE reason IS NULL GROUP BY user_id, movie_id, rated_at, rating
)
"""

MOVIE_LINES_SQL = r"""
movie_split AS (
  SELECT feed_file, line_no, delivered_at, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS quoted_ok,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v
  FROM movie_feed
), movie_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(v[6], '-?[0-9]+') THEN TRY_CAST(v[6] AS BIGINT) END AS c,
         CASE WHEN regexp_full_match(v[7], '-?[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS rv,
         CASE WHEN regexp_full_match(v[8], '-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v[8] AS DOUBLE) END AS pop
  FROM movie_split
), movie_lines AS (
  SELECT feed_file, line_no, delivered_at, line,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'empty'
              WHEN NOT quoted_ok THEN 'bad_quote'
              WHEN len(v) <> 8 THEN 'field_count'
              WHEN id IS NULL OR (v[6] IS NOT NULL AND c IS NULL) OR (v[7] IS NOT NULL AND rv IS NULL)
                   OR (v[8] IS NOT NULL AND pop IS NULL) THEN 'bad_number' END AS reason,
         id AS movie_id, v[2] AS title, v[3] AS summary, v[4] AS release_date, v[5] AS extra,
         c AS cost, rv AS revenue, pop AS popularity
  FROM movie_typed
)
"""
