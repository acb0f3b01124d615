"""Fixed schemas of the tables the jobs read.

Scans always pass these schemas, so a job never depends on inference and Parquet
scans read only the columns a plan needs.
"""

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("extra", T.StringType()),
        T.StructField("cost", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MOVIE_FEED = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "movies": MOVIES,
    "movie_genres": MOVIE_GENRES,
    "ratings": RATINGS,
    "movie_feed": MOVIE_FEED,
    "rating_feed": RATING_FEED,
}
