"""Connected groups in large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.sinks import scratch_dir


def _written(df: DataFrame) -> DataFrame:
    """``df`` read back from a new scratch folder, so that rounds don't repeat the work of earlier ones."""
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every linked node the smallest node that it can reach, itself included, as ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` in any direction; links with a null end and loops are ignored. Every node points to
    a smaller one or itself. A round follows each pointer twice, so chains halve, and then lets the ends of every link
    hand the smaller of their roots to the larger root. Only minima are taken per node, which merge before the shuffle, so a node with
    very many links is no burden to one task. Links whose ends already share a root are dropped from later rounds.
    """
    left = _written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    ends = left.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(left.select("b", "b"))
    roots = _written(ends.groupBy("node").agg(F.min("root").alias("root")))
    while True:
        roots = _shortened(roots)
        at_a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        at_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        apart = left.join(at_a, "a").join(at_b, "b").filter("root_a != root_b")
        left = _written(apart.select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct())
        if left.isEmpty():
            return roots
        handed = left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("lower"))
        roots = _written(roots.join(handed, "node", "left").select("node", F.least("root", "lower").alias("root")))


def _shortened(roots: DataFrame) -> DataFrame:
    """Follow pointers until every node points to a node that points to itself."""
    while True:
        above = roots.filter("node != root").select(F.col("node").alias("root"), F.col("root").alias("higher"))
        followed = roots.join(above, "root", "left").select("node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved"))
        followed = _written(followed)
        roots = followed.select("node", "root")
        if followed.filter("moved").isEmpty():
            return roots
