"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.frames import checkpointed


def _smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``low``, the smallest node among ``a`` and all its ``b``."""
    lows = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lows, "a").withColumn("low", F.least("a", "low"))


def components(edges: DataFrame) -> DataFrame:
    """Smallest connected node (``root``) of every ``node`` of ``edges`` (a, b), roots excluded.

    Alternates two steps: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows, until only stars around the
    roots are left.  Both are a minimum per node and a join, so a node with
    very many neighbours is pre-aggregated and its join can be split.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").distinct()
        low = _smallest(down.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        ends = F.explode(F.array("a", "b"))
        edges = checkpointed(low.select(ends.alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
