"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.store import stored_once


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in the edges ``(a, b)``; ``root`` is the smallest id connected to it.

    Each pass ties every vertex's larger neighbours, and then its smaller ones, to the smallest
    vertex that it knows, until no edge changes. The number of passes grows with the logarithm of
    the longest chain. All state is in tables; only a count and a checksum reach the driver.
    """
    def with_least(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "a")

    now = stored_once(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before, state = None, (0, 0)
    while state != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = with_least(larger)
        now = stored_once(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").unionByName(
            smaller.select("a", F.col("least").alias("b"))).distinct(), "edges")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
