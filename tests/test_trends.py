"""Taste segments, and catalogue deliveries merged in any order."""

import numpy as np

from reelstat.plans import genres, trends
from reelstat.sources.feeds import parse_movie_feed


def test_taste_segments_settle_and_separate(spark, sf001):
    shares = genres.run_user_genre_share(spark, sf001).select("user_id", "genre", "share").toPandas()
    profiles = shares.pivot(index="user_id", columns="genre", values="share").fillna(0.0)
    found = trends.taste_segments(spark.createDataFrame(shares)).toPandas().set_index("user_id").segment
    assert len(found) == len(profiles) and set(found) == set(range(8))
    points, segment = profiles.to_numpy(), found.loc[profiles.index].to_numpy()
    centres = np.stack([points[segment == i].mean(axis=0) for i in range(8)])
    distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    own = distance[np.arange(len(points)), segment]
    assert (distance.min(axis=1) < own - 1e-12).mean() <= 0.02
    assert own.sum() <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()
