"""Operators and jobs on small hand-built rows, including odd ones (ties, nulls, quotes, orphans)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.functions.expressions import five_year_period, profit_pct, release_year, word_count
from reelstat.functions.sql_functions import register_sql_functions
from reelstat.operators import filters, relational
from reelstat.operators.ranking import global_positions
from reelstat.plans import genres as G
from reelstat.plans import movies as M
from reelstat.plans import ratings as R
from reelstat.plans import reviewers as RV
from reelstat.plans import samples as S
from reelstat.plans import sql_views
from reelstat.sources import csv_io

UTC = dt.timezone.utc

# Invented catalogue rows: quoting, doubled and trailing spaces, a New Year offset, a profit
# tie, zeros, a large revenue, a loss, missing values and the period boundaries.
MOVIES = [
    (1, "Alpha, Part I", "one two  three", "2000-01-01T00:00:00.000+02:00", None, 100, 300, 5.0),
    (2, "Beta", 'say "hi", ok', "2000-06-01T00:00:00.000+03:00", None, 50, 150, 9.0),
    (3, "Gamma", None, "2004-12-31T00:00:00.000+02:00", None, 0, 500, 9.0),
    (4, "Δέλτα", "a b ", "2005-01-01T00:00:00.000+02:00", None, 1000000, 3000000000, 1.0),
    (5, "Epsilon", "old film", "1999-12-31T00:00:00.000+02:00", None, 10, 1000, 2.0),
    (6, "Zeta", "no date", None, None, 10, 1000, 3.0),
    (7, "Eta", "late", "2021-03-01T00:00:00.000+02:00", None, 200, 100, 4.0),
    (8, "Theta", "x y", "2019-12-31T00:00:00.000+02:00", None, 10, 0, 0.5),
]
GENRES = [(1, "Drama"), (1, "Comedy"), (2, "Drama"), (3, "Drama"), (4, "Drama"), (5, "Comedy"),
          (6, "Drama"), (7, "Drama"), (8, "Drama"), (99, "Comedy")]
T0 = dt.datetime(2020, 1, 1, tzinfo=UTC)
RATINGS = [(u, m, r, T0, T0) for u, m, r in [
    (10, 1, 5.0), (10, 2, 5.0), (10, 3, 5.0), (20, 1, 1.0), (20, 2, 1.0), (20, 4, 4.0),
    (30, 5, 2.0), (30, 99, 4.0), (40, 99, 0.5)]]


@pytest.fixture(scope="module")
def frames(spark):
    movies = spark.createDataFrame(MOVIES, schemas.MOVIES)
    genres = spark.createDataFrame(GENRES, schemas.MOVIE_GENRES)
    ratings = spark.createDataFrame(RATINGS, schemas.RATINGS)
    return movies, genres, ratings


def test_expressions(spark):
    df = spark.createDataFrame(
        [("2000-01-01T00:00:00.000+02:00", "a  b ", 100, 300), ("19x9-01-01", "", 0, 5), (None, None, None, 5),
         ("2021-05-05", "tab\tsep", 3, 1)],
        "d STRING, s STRING, c BIGINT, r BIGINT",
    )
    got = df.select(
        release_year("d").alias("y"), five_year_period(release_year("d"), later="zero").alias("p"),
        word_count("s").alias("w"), profit_pct("r", "c").alias("pp"),
    ).collect()
    assert [tuple(r) for r in got] == [(2000, 2000, 4, 200.0), (None, None, 1, None), (None, None, None, None),
                                        (2021, 0, 1, -200 / 3)]


def test_sql_functions_match_expressions(spark, frames):
    movies, _, _ = frames
    register_sql_functions(spark)
    via_sql = M.derived_fields_sql(spark, movies).orderBy("movie_id").collect()
    via_df = M.derived_fields(movies).orderBy("movie_id").collect()
    assert via_sql == via_df


def test_top_profit_ties(frames):
    movies, _, _ = frames
    rows = [tuple(r) for r in M.top_profit_per_year(movies).collect()]
    assert rows == [(2000, 1, "Alpha, Part I", 200.0), (2000, 2, "Beta", 200.0), (2005, 4, "Δέλτα", 299900.0),
                    (2021, 7, "Eta", -50.0)]
    single = [r["movie_id"] for r in M.top_profit_per_year(movies, ties="first").collect()]
    assert single == [1, 4, 7]


def test_pct_users_counts_equal_mean(frames):
    _, _, ratings = frames
    assert R.pct_users_avg_at_least(ratings).first()["pct_users"] == 50.0


def test_means_just_below_a_threshold_do_not_reach_it(spark):
    ratings = spark.createDataFrame([(1, 2.9999999), (2, 3.0), (3, 2.5), (3, 3.5)], "user_id long, rating double")
    assert R.pct_users_avg_at_least(ratings).first()[0] == 100 * 2 / 3
    assert [row.user_id for row in filters.groups_with_mean_at_least(ratings, ["user_id"], "rating", 3.0).sort("user_id").collect()] == [2, 3]


def test_pct_users_empty_is_null(spark):
    empty = spark.createDataFrame([], schemas.RATINGS)
    assert R.pct_users_avg_at_least(empty).first()["pct_users"] is None


def test_genre_stats_mean_of_means(frames):
    _, genres, ratings = frames
    rows = {r["genre"]: (round(r["avg_rating"], 6), r["num_movies"]) for r in G.genre_rating_stats(ratings, genres).collect()}
    assert rows == {"Comedy": (2.416667, 3), "Drama": (3.75, 4)}


def test_drama_summary_periods(frames):
    movies, genres, _ = frames
    drop = [tuple(r) for r in M.summary_length_by_period(movies, genres).collect()]
    assert drop == [(2000, 3.5), (2005, 3.0), (2015, 2.0)]
    zero = [tuple(r) for r in M.summary_length_by_period(movies, genres, out_of_range="zero").collect()]
    assert zero == [(0, 1.0), (2000, 3.5), (2005, 3.0), (2015, 2.0)]


def test_top_reviewer_and_ties(frames):
    movies, genres, ratings = frames
    first = [tuple(r) for r in RV.genre_top_reviewer(ratings, movies, genres).collect()]
    assert first == [("Comedy", 10, 1, "Alpha, Part I", 5.0, "Alpha, Part I", 5.0),
                     ("Drama", 10, 3, "Beta", 5.0, "Beta", 5.0)]
    every = [tuple(r) for r in RV.genre_top_reviewer(ratings, movies, genres, ties="all").collect()]
    assert len(every) == 5
    assert ("Drama", 20, 3, "Δέλτα", 4.0, "Beta", 1.0) in every


def test_report_lines(frames):
    _, genres, ratings = frames
    lines = sorted(r["line"] for r in S.movie_report(genres, ratings).collect())
    assert len(lines) == 6
    assert lines[0] == "Movie ID 1: Genres: [Comedy,Drama] Ratings: [1.0,5.0]"


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "repartition", "shuffle_hash", "size"])
def test_join_strategies_give_same_rows(frames, strategy):
    _, genres, ratings = frames
    rows = S.sampled_genre_ratings(genres, ratings, strategy=strategy).collect()
    assert len(rows) == 11


def test_global_positions_are_exact(spark):
    df = spark.createDataFrame([(i % 7 * 1.0, i) for i in range(1000)], "p DOUBLE, id BIGINT")
    got = global_positions(df, ["p", "id"], partitions=5).orderBy("position").collect()
    expected = sorted((r["p"], r["id"]) for r in df.collect())
    assert [(r["p"], r["id"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, 1001))


def test_filters(spark):
    df = spark.createDataFrame([(1, "", 0), (2, "x", 5), (3, None, 7)], "id INT, s STRING, n INT")
    assert [r["id"] for r in filters.filter_present(df, ["s"]).collect()] == [2]
    assert [r["id"] for r in filters.filter_nonzero(df, ["n"]).collect()] == [2, 3]
    typed = filters.project_typed(df, {"name": ("s", "string"), "num": ("n", "bigint")})
    assert typed.dtypes == [("name", "string"), ("num", "bigint")]


def test_best_worst_tie_rules(spark):
    rows = spark.createDataFrame(
        [(1, 10, 5.0, 1.0), (1, 11, 5.0, 3.0), (1, 12, 1.0, None), (1, 13, 1.0, 2.0), (2, 14, 3.0, None)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, popularity DOUBLE",
    )
    got = {r["user_id"]: tuple(r) for r in relational.best_and_worst(rows, ["user_id"]).collect()}
    assert got[1] == (1, 4, 11, 5.0, 13, 1.0)
    assert got[2] == (2, 1, 14, 3.0, 14, 3.0)


def test_sql_forms_equal_dataframe_forms(spark, frames):
    movies, genres, ratings = frames
    views = {"movies": movies, "movie_genres": genres, "ratings": ratings}
    pairs = [
        (sql_views.TOP_PROFIT_PER_YEAR, M.top_profit_per_year(movies)),
        (sql_views.PCT_USERS_AVG_AT_LEAST, R.pct_users_avg_at_least(ratings)),
        (sql_views.GENRE_RATING_STATS, G.genre_rating_stats(ratings, genres)),
        (sql_views.DRAMA_SUMMARY_LENGTH_BY_PERIOD, M.summary_length_by_period(movies, genres)),
        (sql_views.GENRE_TOP_REVIEWER, RV.genre_top_reviewer(ratings, movies, genres)),
    ]
    for sql, df in pairs:
        via_sql = [tuple(r) for r in sql_views.sql_over_views(spark, views, sql).collect()]
        assert via_sql == [tuple(r) for r in df.collect()]


def test_csv_round_trip_keeps_odd_text(spark):
    # made-up rows with commas, doubled quotes, newlines, tabs, spaces and non-ASCII text
    rows = [(1, ' lead and trail ', 'say "hi", ok\nnext line', "2000-01-01", "\t", 5, None, 1.5),
            (2, "Δέλτα 映画", "", None, None, None, 3000000000, None)]
    df = spark.createDataFrame(rows, schemas.MOVIES)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "movies.csv")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_typed(spark, path, schemas.MOVIES).orderBy("movie_id").collect()
    assert back[0] == df.collect()[0]
    assert back[1]["title"] == "Δέλτα 映画" and back[1]["summary"] is None and back[1]["revenue"] == 3000000000


def test_delimited_lines_tolerate_trailing_fields(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lines-"), "r.txt")
    with open(path, "w") as f:
        f.write("1,2,4.5,extra\n3,x,1.0\n")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                           T.StructField("rating", T.DoubleType())])
    got = [tuple(r) for r in csv_io.read_delimited_lines(spark, path, schema).collect()]
    assert got == [(1, 2, 4.5), (3, None, 1.0)]


def test_feed_parsers_classify_every_line(spark):
    from reelstat.sources import feeds

    # invented delivery lines: short, long, blank, header, broken quote, bad numbers, good ones
    lines = [
        "1,T,S,2000-01-01,,5,6,1.5",
        '2,"A, ""quoted"" title",,,,,,',
        "3,short,line",
        "4,a,b,c,d,e,f,g,h",
        "   ",
        "id,title,summary,release_date,extra,cost,revenue,popularity",
        '5,"unclosed,s,d,e,1,2,3',
        "6,t,s,d,e,12.5M,2,3",
        "",
    ]
    feed = spark.createDataFrame(
        [("f.csv", i + 1, dt.datetime(2021, 1, 1, tzinfo=UTC), line) for i, line in enumerate(lines)],
        schemas.MOVIE_FEED,
    )
    reasons = {r["line_no"]: r["reason"] for r in feeds.classify_movie_lines(feed).collect()}
    assert reasons == {1: None, 2: None, 3: "field_count", 4: "field_count", 5: "empty", 6: "bad_number",
                       7: "bad_quote", 8: "bad_number", 9: "empty"}
    good = {r["movie_id"]: r for r in feeds.parse_movie_feed(feed).collect()}
    assert good[2]["title"] == 'A, "quoted" title' and good[2]["summary"] is None and good[1]["popularity"] == 1.5

    messages = ["1,2,4.5,1609459200", " 1 , 2 , 4 , 1609459200 ,web", "1;2;3;4", "1,2", "1,2,NaN,5", "1,2,7.0,5",
                "", "x,2,3,4"]
    msgs = spark.createDataFrame(
        [(i, dt.datetime(2021, 1, 1, tzinfo=UTC), m) for i, m in enumerate(messages)], schemas.RATING_FEED
    )
    got = {r["msg_id"]: r["reason"] for r in feeds.classify_rating_messages(msgs).collect()}
    assert got == {0: None, 1: None, 2: "malformed", 3: "malformed", 4: "malformed", 5: "bad_rating",
                   6: "malformed", 7: "malformed"}


def test_small_relational_helpers(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 3.0), ("a", 2, 5.0), ("b", 3, None), ("b", 3, 2.0)], "g STRING, m INT, v DOUBLE"
    )
    means = {r["g"]: (r["avg_rating"], r["num_movies"]) for r in relational.mean_of_means(df, ["g"], ["m"], "v").collect()}
    assert means == {"a": (3.5, 2), "b": (2.0, 1)}
    assert {r["g"]: r["num_ratings"] for r in relational.group_count(df, ["g"]).collect()} == {"a": 3, "b": 2}
    assert [tuple(r) for r in relational.group_min_max(df, ["g"], "v").orderBy("g").collect()] == [
        ("a", 1.0, 5.0), ("b", 2.0, 2.0)]
    assert tuple(relational.count_matching(df, F.col("v") >= 3).first()) == (5, 2)
    assert tuple(relational.first_of(df.where(F.col("m") == 2), ["g", "v"]).first()) == ("a", 5.0)
    assert [r["m"] for r in relational.first_n(df, 2, ["m", "v"]).collect()] == [1, 1]


def test_report_folder_is_never_overwritten(spark, frames):
    _, genres, ratings = frames
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    S.write_lines(S.movie_report(genres, ratings), path)
    back = sorted(r["line"] for r in S.read_report(spark, path).collect())
    assert back == sorted(r["line"] for r in S.movie_report(genres, ratings).collect())
    with pytest.raises(Exception):
        S.write_lines(S.movie_report(genres, ratings), path)
