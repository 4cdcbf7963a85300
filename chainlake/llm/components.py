"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.text import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest neighbour, then its smaller ones.  Each step is a minimum per node and a
    join, so a node with very many neighbours is never gathered in one place, and the
    number of rounds grows with the logarithm of the graph's size.
    """
    now = stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(larger)
        smaller = (larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                   .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = stored(spark, smaller, "components")
        before, state = state, _state(now)
        if state == before:
            break
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
