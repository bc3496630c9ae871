"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a``, ``b``) can reach, as ``node``, ``root``.

    Alternates two rewrites until nothing changes: every node first hands its larger neighbours to its
    smallest one, then its smaller ones. Both keep components whole, and the edges end as stars around the
    smallest nodes. A node's neighbours are only ever reduced to their minimum, so a node with very many is no
    hot spot. Edges with a null end and loops are ignored.
    """
    pair = F.col("a") != F.col("b")
    stars = stage(edges.filter(pair).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter(F.col("b") > F.col("a")).join(least, "a")
        handed = stage(larger.select(F.col("b").alias("a"), F.col("least").alias("b")).filter(pair).distinct())

        least = handed.groupBy("a").agg(F.min("b").alias("least"))
        smaller = handed.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stage(smaller.unionAll(least.select("a", F.col("least").alias("b"))).filter(pair).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
