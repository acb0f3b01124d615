"""Estimates of a movie's box office from its catalogue record."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.expressions import release_year, word_count
from reelstat.sources import tables

#: Genre labels share so many columns, by hash, whatever labels there are.
GENRE_COLUMNS = 32
#: Pull of every weight but the constant towards zero, in movies.
RIDGE = 2.0


def _features(labels: Column) -> Column:
    """What an estimate rests on; missing values have a column of their own or count as usual."""
    year, cost = release_year("release_date"), F.log(F.col("cost").cast("double")) - 16
    plain = [
        F.lit(1.0),
        cost,
        cost * cost / 10,
        F.when(F.col("popularity") > 0, F.log("popularity")).otherwise(0.0),
        F.when(year.isNull(), 1.0).otherwise(0.0),
        F.coalesce((year - 1990) / 20, F.lit(0.0)),
        F.log1p(F.coalesce(word_count("summary"), F.lit(0))) / 10,
    ]
    genres = (F.when(F.array_contains(labels, i), 1.0).otherwise(0.0) for i in range(GENRE_COLUMNS))
    return F.array(*plain, *genres)


def movie_revenue_estimates(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """movie_id, revenue as stored and estimate, for every movie with a cost.

    Ridge regression on the logarithm of known revenues.  One pass adds up the products of all
    features; taking a movie's own share out of these sums gives, in closed form, the estimate
    that a fit without that movie would make.  So no revenue influences its own estimate.
    """
    label = F.pmod(F.xxhash64(F.lower(F.trim("genre"))), F.lit(GENRE_COLUMNS)).cast("int")
    labels = genres.groupBy("movie_id").agg(F.collect_set(label).alias("labels"))
    target = F.when(F.col("revenue") > 0, F.log(F.col("revenue").cast("double")))
    rows = movies.where("cost > 0").join(labels, "movie_id", "left").select(
        "movie_id", "revenue", _features(F.coalesce("labels", F.array().cast("array<int>"))).alias("features"), target.alias("target")
    )

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            known = np.column_stack([_matrix(batch.column(0)), batch.column(1).to_numpy()])
            total = total + known.T @ known
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "total"])

    known = rows.where(F.col("target").isNotNull()).select("features", "target")
    sums = known.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).sort("place").toPandas()
    size = 7 + GENRE_COLUMNS + 1
    whole = sums["total"].to_numpy().reshape(size, size) if len(sums) else np.zeros((size, size))
    pull = np.full(size - 1, RIDGE)
    pull[0] = 1e-6
    inverse = np.linalg.inv(whole[:-1, :-1] + np.diag(pull))
    weights = inverse @ whole[:-1, -1]

    def estimate(features: pa.Array, target: pa.Array) -> pa.Array:
        own = _matrix(features)
        fitted, known = own @ weights, target.to_numpy(zero_copy_only=False).astype(float)
        share = np.einsum("ij,jk,ik->i", own, inverse, own)
        without = (fitted - share * np.nan_to_num(known)) / np.maximum(1 - share, 1e-9)
        return pa.array(np.exp(np.clip(np.where(np.isnan(known), fitted, without), 0, 50)))

    return rows.select("movie_id", "revenue", F.arrow_udf(estimate, "double")("features", "target").alias("estimate"))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def run_movie_revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_revenue_estimates(tables.movies(spark, data_dir), tables.movie_genres(spark, data_dir))
