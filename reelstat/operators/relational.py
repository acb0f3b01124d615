"""Grouping, ranking and arg-max building blocks.

All of them aggregate with partial (map-side) aggregation before the shuffle, so a key
holding a third of the rows costs one partial buffer per task, not one huge task.
Per-group winners are found with ``min_by`` over an ordering struct instead of a
window over the raw rows, for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEG_INF = float("-inf")


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that carry a rating (null ratings are ignored by the analyses)."""
    return ratings.where(F.col("rating").isNotNull())


ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Shuffle ``df``, of about ``rows`` rows, by ``keys`` into parts of about ``rows_per_task``.

    An aggregation on ``keys`` then needs no other shuffle, and its memory per task stays the
    same however large the input is.  For keys with few rows each, where sums taken before the shuffle
    would save little and hold almost every row.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    return df.repartition(parts, *keys)


def group_mean(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "num_ratings",
               mean_name: str = "avg_rating") -> DataFrame:
    """Row count and mean of ``value`` per key (sum and count combined map-side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def mean_of_means(df: DataFrame, outer: Sequence[str], inner: Sequence[str], value: str) -> DataFrame:
    """Unweighted mean over ``outer`` of the per-``inner`` means, and the number of inner groups."""
    inner_means = df.groupBy(*outer, *inner).agg(F.avg(value).alias("_inner_mean"))
    return inner_means.groupBy(*outer).agg(
        F.avg("_inner_mean").alias("avg_rating"), F.count(F.lit(1)).alias("num_movies")
    )


def pick_first(df: DataFrame, keys: Sequence[str], payload: Sequence[str], order: Sequence[Column],
               prefix: str = "") -> DataFrame:
    """Per key, the payload of the row that sorts first by ``order`` (exactly one row per key).

    ``order`` must end in a unique column so the pick is deterministic.
    """
    pick = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(f"{prefix}{c}") for c in payload])


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """All rows whose ``value`` equals the maximum of their group (ties kept, nulls never win).

    The group maxima are a partial aggregation; the join back is on (keys, value), so a
    large group is spread over many join partitions instead of one.
    """
    maxima = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(maxima, [*keys, value], "inner")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a unique ordering), with their rank.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the shuffle, so
    each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def best_and_worst(rows: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Per key: row count, best and worst (movie_id, rating, *extra).

    Best is the highest rating, worst the lowest; both ties go to the more popular movie
    (null popularity lowest), then to the smaller movie_id.  One movie may be both.
    ``rows`` needs movie_id, rating, popularity and the ``extra`` columns.
    """
    pop = F.coalesce(F.col("popularity"), F.lit(NEG_INF))
    payload = F.struct(F.col("movie_id"), F.col("rating"), *[F.col(c) for c in extra])
    best = F.min_by(payload, F.struct(-F.col("rating"), -pop, F.col("movie_id")))
    worst = F.min_by(payload, F.struct(F.col("rating"), -pop, F.col("movie_id")))
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_ratings"), best.alias("_best"), worst.alias("_worst")
    )
    return out.select(
        *keys,
        "num_ratings",
        *[F.col(f"_best.{c}").alias(f"best_{c}") for c in ("movie_id", "rating", *extra)],
        *[F.col(f"_worst.{c}").alias(f"worst_{c}") for c in ("movie_id", "rating", *extra)],
    )


def counts_to_sorted_list(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per key, every ``value`` (repeats kept) as an ascending array.

    Values are first counted per (key, value) with partial aggregation; only the distinct
    values of a key travel to its final task, and the array is expanded from the counts.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_pairs"))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p[value], p["_n"].cast("int"))))
    return pairs.select(*keys, expanded.alias(out))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "num_ratings") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_min_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Smallest and largest ``value`` per key (nulls ignored)."""
    return df.groupBy(*keys).agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))


def count_matching(df: DataFrame, predicate: Column, name: str = "matching") -> DataFrame:
    """One row: all rows and the rows where ``predicate`` holds, side by side (one aggregation)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(predicate).alias(name))


def first_of(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Collapse a relation known to have one row to its scalars (deterministic only for one row)."""
    return df.agg(*[F.first(c).alias(c) for c in cols])


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort (range-partitioned, so no single task sorts everything)."""
    return df.orderBy(*keys)


def first_n(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a per-partition top-n merged into one."""
    return df.orderBy(*order_by).limit(n)
