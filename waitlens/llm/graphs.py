"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links ``a``-``b`` lead to.

    Each step hangs every node's neighbours on its smallest neighbour, first
    the larger ones, then the smaller ones, until only stars are left.  A hub
    costs no more than its links, whose number never grows.
    """
    now = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(),
        "links",
    )
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        now = (
            both.join(least, "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        hung = now.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = stored(hung.filter("a > b").distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    tops = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
