"""Relational helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.sources.sinks import scratch_dir


# Rows of a part; grouping them by nearly unique values takes a task about 100 MB.
PART_ROWS = 250_000


def dealt(df: DataFrame, key: str, rows: int = PART_ROWS) -> DataFrame:
    """Deal the rows by ``key`` into parts of about ``rows`` rows, so that a task's memory does not follow the size of input files.

    Rows of one key share a part, and groupings whose keys include ``key`` need no further shuffle. The rows are counted first, so
    ``df`` should be cheap to read. ``key`` should tell most rows apart.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / rows))
    return df.repartition(parts, key)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3, ... in ``order`` without moving them to one task.

    Rows are range-partitioned and sorted by ``order``, numbered within their partition, and
    shifted by the number of rows in all earlier partitions. The numbered partitions are written
    once and read for both the counts and the rows: partition bounds are sampled, so two runs of
    the same plan may cut the rows at different places. Only the counts, one row per partition,
    are gathered for the offsets. Ties get distinct consecutive numbers.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn(
        "_part", F.spark_partition_id()
    )
    numbered = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    path = scratch_dir(df.sparkSession)
    numbered.write.parquet(path)
    local = df.sparkSession.read.schema(numbered.schema).parquet(path)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def running_totals(df: DataFrame, group: str, order: Sequence[Column], amount: str) -> DataFrame:
    """Number the rows of every group in ``order`` and add up ``amount`` before each, however large a group is.

    Adds ``position`` (from 1), ``before`` (the sum over earlier rows of the group) and ``total`` (over the whole group). Rows are
    range-partitioned by group and order, so a group that holds most of the table lies over many partitions. Each
    partition numbers and sums its own rows, and what earlier partitions hold of the group is added from their totals, at most one
    row per partition and group. The order must be total; an exact type of ``amount`` makes the sums independent of the partitions.
    """
    part = df.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id())
    path = scratch_dir(df.sparkSession)
    part.write.parquet(path)
    dealt = df.sparkSession.read.schema(part.schema).parquet(path)
    local = Window.partitionBy("_part", group).orderBy(*order)
    exact = df.schema[amount].dataType
    numbered = dealt.withColumns(
        {
            "_position": F.row_number().over(local),
            "_sum": F.sum(amount).over(local.rowsBetween(Window.unboundedPreceding, 0)).cast(exact) - F.col(amount),
        }
    )
    parts = dealt.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).cast(exact).alias("_amount"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        group,
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).cast(exact).alias("_amount_before"),
        F.sum("_amount").over(Window.partitionBy(group)).cast(exact).alias("total"),
    )
    return numbered.join(offsets, ["_part", group]).select(
        *df.columns,
        (F.col("_position") + F.col("_rows_before")).alias("position"),
        (F.col("_sum") + F.col("_amount_before")).cast(exact).alias("before"),
        "total",
    )
