"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex in ``links`` (a, b); component is its smallest vertex.

    Each step hangs the neighbours of every vertex below the smallest of them, alternately
    the larger and the smaller neighbours, until all components are stars (in about log n
    steps).  Neighbours are only ever reduced to their minimum, so a vertex with very many
    links needs no large group in one task.  Null ends and self-links are ignored.
    """
    links = _directed(links.select("a", "b")).checkpoint()
    state = _summary(links)
    while state[0]:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        before, state = state, _summary(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionAll(roots)


def _directed(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller end, each once."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return _directed(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(moved.unionAll(lowest.select("a", F.col("low").alias("b"))))


def _summary(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
