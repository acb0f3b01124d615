"""Physical plans: requested join operators appear, core plans stay on the JVM, CSV input equals Parquet input."""

from __future__ import annotations

import pytest

from reelstat import schemas
from reelstat.plans import genres, movies, ratings, reviewers, samples
from reelstat.session import new_workspace
from reelstat.sources import csv_io, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "strategy, operator",
    [("broadcast", "BroadcastHashJoin"), ("repartition", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")],
)
def test_join_strategy_operator(spark, sf0001, strategy, operator):
    df = samples.sampled_genre_ratings(tables.movie_genres(spark, sf0001), tables.ratings(spark, sf0001),
                                       strategy=strategy)
    assert operator in _physical(df)


def _core(spark, data_dir=None, frames=None):
    if frames is None:
        frames = {name: tables.read_table(spark, data_dir, name) for name in ("movies", "movie_genres", "ratings")}
    m, g, r = frames["movies"], frames["movie_genres"], frames["ratings"]
    return {
        "top_profit_per_year": movies.top_profit_per_year(m),
        "pct_users_avg_at_least": ratings.pct_users_avg_at_least(r),
        "genre_rating_stats": genres.genre_rating_stats(r, g),
        "drama_summary_length_by_period": movies.summary_length_by_period(m, g),
        "genre_top_reviewer": reviewers.genre_top_reviewer(r, m, g),
        "movie_report": samples.movie_report(g, r),
    }


def test_core_plans_have_no_python_evaluation(spark, sf0001):
    for name, df in _core(spark, sf0001).items():
        plan = _physical(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, sf0001):
    df = ratings.pct_users_avg_at_least(tables.ratings(spark, sf0001))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert scan and all("rated_at" not in line and "loaded_at" not in line for line in scan)


def test_csv_input_gives_the_parquet_results(spark, sf001):
    work = new_workspace(spark, "csv_equivalence")
    frames = {}
    for name in ("movies", "movie_genres", "ratings"):
        path = f"{work}/{name}.csv"
        csv_io.write_csv(tables.read_table(spark, sf001, name), path)
        frames[name] = csv_io.read_csv_typed(spark, path, schemas.TABLES[name])
    from_csv = _core(spark, frames=frames)
    from_parquet = _core(spark, sf001)
    for name in from_parquet:
        a = sorted(tuple(r) for r in from_csv[name].collect())
        b = sorted(tuple(r) for r in from_parquet[name].collect())
        assert len(a) == len(b), name
        for x, y in zip(a, b):
            assert all(u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(v)))
                       for u, v in zip(x, y)), (name, x, y)


def test_drift_of_short_and_overlapping_histories(spark):
    from reelstat.plans.ratings import user_rating_drift

    rows = [(1, m, 2.0, m) for m in range(9)] + [(2, m, float(m), m) for m in range(12)] + [(3, 1, 4.0, 1), (3, 1, 2.0, 1)]
    data = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, t long").selectExpr(
        "user_id", "movie_id", "rating", "timestamp_seconds(t) AS rated_at"
    )
    got = sorted(map(tuple, user_rating_drift(data).collect()))
    assert got == [(1, 9, 2.0, 2.0, 0.0), (2, 12, 4.5, 6.5, 2.0), (3, 2, 3.0, 3.0, 0.0)]


def test_genre_rows_joined_map_side_or_shuffled_give_the_same_rows(spark, sf0001):
    data = tables.ratings(spark, sf0001), tables.movies(spark, sf0001), tables.movie_genres(spark, sf0001)
    map_side, shuffled = reviewers.counted_rows(*data), reviewers.counted_rows(*data, max_map_side=10)
    assert map_side.count() > 0
    assert map_side.exceptAll(shuffled.select(map_side.columns)).isEmpty()
    assert shuffled.select(map_side.columns).exceptAll(map_side).isEmpty()
