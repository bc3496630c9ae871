"""Maintain the before-cleaning quality counts while stock lines arrive.

Each batch is reduced to counts per raw key and written to a folder of its own, which a replay after a
restart writes again. The totals come from these folders, so lines and keys always cover the same batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators.quality import METRICS, key_counts, total_counts
from stockroom.sources import table_stream
from stockroom.sources.sinks import source_output_dir
from stockroom.streaming.common import run_until_caught_up


def batch_counts(lines: DataFrame) -> DataFrame:
    """Counts per raw key, which is kept as a 128-bit hash; null and empty values differ."""
    key = F.unhex(F.md5(F.to_json(F.struct(*config.KEY_COLUMNS))))
    return key_counts(lines.select(key.alias("key"), *config.QUANTITIES), ["key"])


def stream_qa_metrics(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream stock lines into the eight quality counts until caught up; return ``(metric, value)``."""
    root = source_output_dir(spark, "stream_qa_metrics", tables_dir, out_dir)
    counts = f"{root}/key_counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch_counts(batch).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")

    source = table_stream(spark, tables_dir, "stock_lines", max_files_per_batch)
    run_until_caught_up(source, "stream_qa_metrics", f"{root}/_checkpoint", apply)
    per_key = spark.read.parquet(counts).groupBy("key").agg(*[F.sum(c).alias(c) for c in ["_n", *METRICS[2:]]])
    return total_counts(per_key).unpivot([], METRICS, "metric", "value")
