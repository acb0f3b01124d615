"""Approximate statistics checked against exact answers within their stated error bounds."""

from __future__ import annotations

import numpy as np

from reelstat.plans import approx
from tests.compare import duck


def test_distinct_raters_within_five_percent(spark, sf001):
    got = {r["genre"]: r["raters"] for r in approx.run_approx_distinct_raters_per_genre(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(approx.APPROX_DISTINCT_RATERS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n, (genre, got[genre], n)


def test_quantiles_rank_within_one_percent(spark, sf001):
    rows = duck(sf001).sql(
        "SELECT genre, rating FROM ratings JOIN movie_genres USING (movie_id) WHERE rating IS NOT NULL"
    ).df()
    got = approx.run_approx_rating_quantiles_per_genre(spark, sf001).collect()
    assert {r["genre"] for r in got} == set(rows["genre"])
    for r in got:
        values = np.sort(rows.loc[rows["genre"] == r["genre"], "rating"].to_numpy())
        n = len(values)
        assert r["n"] == n
        for value, p in ((r["median"], 0.5), (r["p90"], 0.9)):
            lo = np.searchsorted(values, value, "left") + 1
            hi = np.searchsorted(values, value, "right")
            assert lo <= hi, "quantile must be a value present in the genre"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_movies_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(con.sql("SELECT movie_id, count(*) FROM ratings GROUP BY movie_id").fetchall())
    total = sum(counts.values())
    got = {r["movie_id"]: r["est_count"] for r in approx.run_approx_top_movies(spark, sf001).collect()}
    assert len(got) <= 100
    for m, c in got.items():
        assert abs(c - counts[m]) <= total / 1000
    heavy = {m for m, c in counts.items() if c >= total / 100}
    assert heavy <= set(got)
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert all(counts[m] >= hundredth - total / 500 for m in got)
