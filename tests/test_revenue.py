import math
from statistics import median

from reelstat.plans.revenue import movie_revenue_estimates, run_movie_revenue_estimates
from reelstat.sources import tables


def test_estimates_beat_the_median_and_cover_every_movie_with_a_cost(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = run_movie_revenue_estimates(spark, folder).collect()
    assert len(rows) == tables.movies(spark, folder).where("cost > 0").count() == len({row.movie_id for row in rows})
    assert all(row.estimate > 0 for row in rows)
    known = [row for row in rows if row.revenue]
    middle = median(row.revenue for row in known)
    assert median(abs(math.log(row.estimate / row.revenue)) for row in known) <= 0.85 * median(abs(math.log(middle / row.revenue)) for row in known)


def test_own_revenue_has_no_influence(spark, sf001):
    """Another revenue changes the estimates of others, but not the movie's own."""
    movies, genres = tables.movies(spark, sf001), tables.movie_genres(spark, sf001)
    chosen = movies.where("cost > 0 and revenue > 0").agg({"movie_id": "min"}).first()[0]
    changed = movies.selectExpr("* except (revenue)", f"if(movie_id = {chosen}, 7, revenue) as revenue")
    before, after = ({row.movie_id: row.estimate for row in movie_revenue_estimates(table, genres).collect()} for table in (movies, changed))
    assert math.isclose(before[chosen], after[chosen], rel_tol=1e-6)
    assert sum(not math.isclose(before[i], after[i], rel_tol=1e-6) for i in before) > len(before) / 2


def test_missing_values_and_empty_tables(spark, odd):
    movies, genres = tables.movies(spark, odd), tables.movie_genres(spark, odd)
    assert movie_revenue_estimates(movies, genres).count() == movies.where("cost > 0").count()
    assert movie_revenue_estimates(movies, genres.where("false")).where("estimate > 0").count() == movies.where("cost > 0").count()
    assert movie_revenue_estimates(movies.where("false"), genres).count() == 0
