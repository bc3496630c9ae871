"""Keep the clean stock table current while stock lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources import table_stream
from stockroom.sources.sinks import source_output_dir
from stockroom.streaming.clean_table import add_batch, merge_batches, read_clean_table
from stockroom.streaming.common import run_until_caught_up


def stream_clean_stock(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_batch: int | None = None, merge_every: int = 1
) -> DataFrame:
    """Stream stock lines into the clean table until caught up; return the table.

    Each batch is merged into the months it touches, so the written table has one row per key after every batch. With many small
    batches, ``merge_every`` lets some of them wait and be merged together; what still waits at the end is merged then. Progress lives
    in a checkpoint folder next to the table: a later call resumes after the last finished batch, and one that runs again is
    recognised by its number.
    """
    root = source_output_dir(spark, "stream_clean_stock", tables_dir, out_dir)
    table = f"{root}/clean_stock"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if len(add_batch(batch, table, batch_id).waiting) >= merge_every:
            merge_batches(spark, table)

    source = table_stream(spark, tables_dir, "stock_lines", max_files_per_batch)
    run_until_caught_up(source, "stream_clean_stock", f"{root}/_checkpoint", apply)
    merge_batches(spark, table)
    return read_clean_table(spark, table)
