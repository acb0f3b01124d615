"""The dashboard cube on an empty history, and with levels too many to join map-side."""

from __future__ import annotations

from reelstat.plans.dashboard import rating_dashboard_cube
from reelstat.sources import tables
from tests.compare import assert_same_rows


def test_cube_is_the_same_without_map_side_join(spark, sf0001):
    data = tables.ratings(spark, sf0001), tables.movies(spark, sf0001), tables.movie_genres(spark, sf0001)
    cube = rating_dashboard_cube(*data).toPandas()
    assert_same_rows(rating_dashboard_cube(*data, max_map_side=5).toPandas(), cube)
    total = cube[cube.genre.isna() & cube.period.isna() & cube.rating_year.isna()]
    assert total.num_ratings.tolist() == [data[0].where("rating IS NOT NULL AND NOT isnan(rating)").count()]


def test_cube_of_no_ratings_has_no_rows(spark, sf0001):
    ratings = tables.ratings(spark, sf0001).where("false")
    assert rating_dashboard_cube(ratings, tables.movies(spark, sf0001), tables.movie_genres(spark, sf0001)).isEmpty()
