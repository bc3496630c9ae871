"""Removal of lines that many documents share, such as menus, footers and licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import SPACES, ascii_lower, read, stage


def _line_hash(line: Column) -> Column:
    """Hash of a line's key: white space stripped at both ends, A-Z lower-cased; null for a short key."""
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    Lines are exploded to one hash per document and distinct key, documents are counted per hash, and
    each document drops the hashes over the threshold from its lines in their order. Only hashes
    are shuffled for the counts, with partial sums, so a line that half of all documents carry is
    no hot spot; the text moves once, to meet its document's list of hashes.

    Returns ``docs`` with ``text`` replaced and ``n_lines`` (before) and ``n_dropped`` added; columns
    of these names are replaced. A null or empty text is one empty line and comes back empty. Keys
    shorter than ``min_chars`` code points stay. Every row counts as a document; rows with equal or
    null ids are cleaned alike. An empty table gives an empty result. Keys are told apart by 64-bit hashes.
    """
    hashes = F.transform(
        F.filter(_lines(ascii_lower(F.col(text))), lambda line: F.length(F.btrim(line, F.lit(SPACES))) >= min_chars), _line_hash
    )
    keys = stage(docs.select(F.col(doc_id).alias("__id"), F.explode(F.array_distinct(hashes)).alias("__hash")))
    shared = stage(keys.groupBy("__hash").count().filter(F.col("count") >= min_docs).select("__hash"))
    drops = keys.join(shared, "__hash").groupBy("__id").agg(F.collect_set("__hash").alias("__drops"))
    lines = _lines(F.col(text))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("__drops"), _line_hash(ascii_lower(line))))
    joined = docs.drop("n_lines", "n_dropped").join(drops, docs[doc_id].eqNullSafe(drops["__id"]), "left")
    cleaned = joined.withColumn("__kept", F.when(F.col("__drops").isNotNull(), kept))
    return cleaned.withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.when(F.col("__kept").isNull(), 0).otherwise(F.size(lines) - F.size("__kept")).cast("long"),
            text: F.when(F.col("__kept").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join("__kept", "\n")),
        }
    ).drop("__id", "__drops", "__kept")


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after shared lines are dropped from all documents, with a digest of each kept text."""
    cleaned = drop_shared_lines(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
