"""Joins that hot keys cannot overload, and connected components built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def spread_join(rows: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner",
                salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one narrow row for each key, on the column ``on``.

    One key may hold a large share of ``rows``. Every key's rows are therefore dealt over
    ``salts`` tasks by a hash of ``spread_by``, and each lookup row is sent to all of them.
    Adaptive execution can split the tasks further.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [on, "_salt"], how).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and loops don't matter.
    Each round hangs all larger neighbours of a node below its smallest neighbour, then does the
    same for the smaller ones, until every component is a star around its smallest node. The
    number of rounds grows with the logarithm of the components' size. Rounds are cut off from
    their history by checkpoints in the shared folder.
    """
    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a != b").distinct().checkpoint())
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of a node, and the node itself, go below its smallest neighbour.
        large = spread_join(both.where("b > a"), lowest, "a", "b").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = lowest.select("a", F.col("low").alias("b"))
        stars = large.unionByName(own).where("a != b").distinct()
        # Smaller neighbours of a node go below the smallest of them.
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        small = spread_join(stars, lowest, "a", "b").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = (small.unionByName(lowest.select("a", F.col("low").alias("b")))
                   .where("a != b").distinct().checkpoint())
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
