"""Projections and row filters used by the analyses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.functions.expressions import exact_sum, release_year


def project_typed(df: DataFrame, mapping: Mapping[str, tuple[str, T.DataType | str]]) -> DataFrame:
    """Pick, rename and cast columns: ``{new_name: (source_column, type)}``.  Casts that fail give null."""
    return df.select(*[F.col(src).try_cast(t).alias(name) for name, (src, t) in mapping.items()])


def filter_nonzero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is non-null and non-zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    return df.where(cond)


def filter_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column is non-null, and string columns are also non-empty."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types[c] == "string":
            cond = cond & (F.col(c) != "")
    return df.where(cond)


def filter_years(df: DataFrame, col: str, lo: int, hi: int | None = None, raw_text: bool = True) -> DataFrame:
    """Rows whose year (of raw release text, or of a date/timestamp) lies in [lo, hi]."""
    year: Column = release_year(col) if raw_text else F.year(col)
    cond = year >= lo
    if hi is not None:
        cond = cond & (year <= hi)
    return df.where(cond)


def filter_genre(genres: DataFrame, genre: str) -> DataFrame:
    """Genre rows equal to ``genre`` (case-sensitive, untrimmed)."""
    return genres.where(F.col("genre") == genre)


def groups_with_mean_at_least(df: DataFrame, keys: Sequence[str], value: str, threshold: float) -> DataFrame:
    """Groups whose mean of ``value`` is at least ``threshold`` (sum compared with threshold * count)."""
    sums = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        exact_sum(value).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return sums.where(F.col("_s") >= F.lit(Decimal(str(threshold))) * F.col("_n")).select(
        *keys, (F.col("_s").cast("double") / F.col("_n")).alias(f"avg_{value}")
    )
