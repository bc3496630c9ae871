"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), where docs is what the stage before it kept, and all but the last return the
columns of docs. ``run`` applies them in order to the documents table and stores the result of each, so a stage reads
files and a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import read, stage
from stockroom.llm.line_dedup import drop_shared_lines
from stockroom.llm.packing import sequence_pieces
from stockroom.llm.quality_rules import apply_quality_rules
from stockroom.llm.simhash import keep_one_of_each, near_duplicates
from stockroom.llm.toxicity import fit, held_out, score_toxicity

MAX_TOXICITY = 0.3


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the length of the changed texts where they have one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    kept = apply_quality_rules(docs).filter("kept")
    return _same_columns(kept.withColumn("text", F.col("clean_text")), docs)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as not toxic, by a model trained on the labelled ones among them."""
    labels = read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return docs.filter(score_toxicity(docs, fit(docs, labels)) < MAX_TOXICITY)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return _same_columns(drop_shared_lines(docs), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, near_duplicates(docs))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return sequence_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, tables_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir))
    return docs
