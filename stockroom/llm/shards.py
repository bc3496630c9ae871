"""Contiguous shards of a corpus with nearly equal numbers of bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import read, stage

# What a document takes in a shard besides its text.
RECORD_BYTES = 8


def _sizes(docs: DataFrame, doc_id: str, text: Column) -> DataFrame:
    """Id, size and checksum of every document, and its place in the table as a tie-breaker."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    checksum = F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    return docs.select(
        F.col(doc_id).alias("id"), size.alias("size"), checksum.alias("text_crc32"), F.monotonically_increasing_id().alias("place")
    )


def balanced_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the documents, in order of their ids, into ``shards`` runs of nearly equal size.

    A document's size is that of its UTF-8 text and of its record. The global order comes from range partitions: each
    sums its own sizes, the totals of all partitions give each its offset, and a document belongs to the shard
    in which the middle of its bytes falls. So a shard differs from an equal share by at most the largest document.

    Only ids, sizes and checksums are shuffled, never texts. Ties between equal ids are broken by place in the table, so
    an id that fills a large part of the table is spread over many partitions.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the place in the shard, from 0 without gaps.
    Null ids come first, null and empty texts count with their record, repeated rows are placed each on their own,
    and an empty table gives no rows. Shards may stay empty where there are few documents. Other columns are ignored.
    """
    order = [F.col("id").asc_nulls_first(), F.col("place")]
    # Range bounds are drawn from a sample, so the dealt rows are written once and read by every later step.
    sized = stage(_sizes(docs, doc_id, F.col(text)))
    dealt = stage(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    # One row per partition; their number is a setting, not a matter of the table's size.
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    local = Window.partitionBy("part").orderBy(*order)
    start = F.col("bytes_before") + F.sum("size").over(local) - F.col("size")
    middle = 2 * start + F.col("size")
    placed = stage(
        dealt.join(F.broadcast(offsets), "part")
        .withColumns({"twice_middle": middle, "row": F.col("rows_before") + F.row_number().over(local)})
        .withColumn("shard", F.expr(f"int(twice_middle * {shards} div (2 * all_bytes))"))
        .select("id", "size", "text_crc32", "shard", "row")
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))  # at most one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(doc_id), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size; the law of placement is ``bytes``, so no shard can be grown alone."""
    placed = balanced_shards(read(spark, tables_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
