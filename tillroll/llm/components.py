"""Connected components of links between nodes, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in the links ``a``, ``b``.

    The root is the smallest node that can be reached. Each step hangs all
    neighbours of a node on the smallest of them, first those above the node,
    then those below; minima are combined before any shuffle, so a node with
    very many links is no hot spot. Links are checkpointed after each step and
    the loop ends when a step changes nothing. Null nodes are ignored; repeated
    links and links to oneself are allowed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    every = links.where(a.isNotNull() & b.isNotNull())
    now = (every.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .distinct().checkpoint())
    before = None
    while before != (seen := tuple(now.agg(
            F.count(a), F.sum(F.xxhash64(a, b).cast("decimal(38,0)"))).first())):
        before = seen
        both = now.union(now.select(b, a))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (both.join(lowest, "a").where(b > a)
                .select(b.alias("a"), F.least(a, "low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        now = (hung.join(lowest, "a")
               .select(F.explode(F.array(F.struct(a, F.col("low").alias("b")),
                                         F.struct(b.alias("a"), F.col("low").alias("b")))).alias("x"))
               .select("x.*").where(a != b).distinct().checkpoint())
    rooted = now.select(a.alias("node"), b.alias("root"))
    return rooted.union(rooted.select("root", "root").distinct())
