"""Maintain monthly turnover and DIO while stock lines arrive.

A late line can replace the line that de-duplication kept. Spark's state store holds, for each key, the kept line and its amounts.
A line that takes its place subtracts the old amounts from the month and adds its own, so a batch looks up only the keys that it
brings and their neighbours in the store, and the order of batches does not matter. Each batch leaves one row of changes per month.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockroom import config
from stockroom.functions import guarded_ratio
from stockroom.operators.cleaning import blank_code_as_null, clean_values
from stockroom.operators.kpi import line_measures
from stockroom.sources import table_stream
from stockroom.sources.sinks import source_output_dir
from stockroom.streaming.common import run_until_caught_up

# The functions below run on executors; shipped by value, they do not need this package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES = "mese_n int, consumo double, stock_avg double, lines long"
KEY = ["h1", "h2"]
KEPT = np.dtype([("h1", "i8"), ("h2", "i8"), ("line_id", "i8"), ("mese_n", "i4"), ("consumo", "f8"), ("stock_avg", "f8")])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_lines(rows: pd.DataFrame) -> pd.DataFrame:
    """The line with the smallest id of every key."""
    return rows.sort_values("line_id", kind="stable").drop_duplicates(KEY)


def corrections(_bucket: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new lines change in the sums of their months.

    Keys share state by bucket, which saves a call per key. New keys add their amounts; lines that take the place of a kept one
    add theirs and subtract its.
    """
    names = list(KEPT.names)
    old = pd.DataFrame.from_records(np.frombuffer(state.get[0] if state.exists else b"", dtype=KEPT), columns=names)
    kept = old.assign(known=True)
    for part in parts:
        kept = first_lines(pd.concat([kept, part[names].assign(known=False)], ignore_index=True))
    added = kept[~kept["known"]]
    if added.empty:
        return
    state.update((kept[names].to_records(index=False, column_dtypes={n: KEPT[n] for n in names}).tobytes(),))
    replaced = old.merge(added[KEY], on=KEY)
    amounts = ["consumo", "stock_avg"]
    changes = pd.concat([added.assign(lines=1), replaced.assign(lines=-1, **{c: -replaced[c] for c in amounts})])
    yield changes.groupby("mese_n", as_index=False)[[*amounts, "lines"]].sum()


def monthly_from_changes(changes: DataFrame) -> DataFrame:
    """Monthly turnover and DIO from all changes so far."""
    month = F.element_at(F.array(*[F.lit(m) for m in config.MONTHS]), F.col("mese_n")).alias("mese_rif")
    sums = changes.groupBy(month, "mese_n").agg(
        F.sum("consumo").alias("consumo_tot"), (F.sum("stock_avg") / F.sum("lines")).alias("stock_med")
    )
    return (
        sums.withColumn("turnover_m", guarded_ratio(F.col("consumo_tot"), F.col("stock_med"), 0.0))
        .withColumn("turnover_annuo", F.col("turnover_m") * config.PERIODS_PER_YEAR)
        .withColumn("DIO", guarded_ratio(F.lit(float(config.DAYS_PER_YEAR)), F.col("turnover_annuo"), None))
        .select("mese_rif", "mese_n", "consumo_tot", "stock_med", "turnover_m", "turnover_annuo", "DIO")
    )


def stream_monthly_turnover(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_batch: int | None = None, buckets: int = 4096
) -> DataFrame:
    """Stream stock lines into monthly turnover and DIO until caught up; return the monthly table.

    Keys are kept as 128-bit hashes, 48 bytes each, in a state store on disk. ``buckets`` should leave some thousand keys in each
    and cannot change for a table that has state. Lines are reduced to the first of their key where they are read, so
    a key that many lines share is no burden to its bucket.
    """
    root = source_output_dir(spark, "stream_monthly_turnover", tables_dir, out_dir)
    changes = f"{root}/changes"
    lines = clean_values(table_stream(spark, tables_dir, "stock_lines", max_files_per_batch).drop("uom"))
    key = F.to_json(F.struct(*config.KEY_COLUMNS))
    hashed = lines.withColumns({"h1": F.xxhash64(key), "h2": F.xxhash64(F.lit(1), key)})
    measures = line_measures(blank_code_as_null(hashed), keep=KEY).select(*KEPT.names)
    firsts = measures.mapInPandas(lambda batches: map(first_lines, batches), measures.schema)
    bucketed = firsts.withColumn("bucket", F.pmod("h1", F.lit(buckets))).groupBy("bucket")
    found = bucketed.applyInPandasWithState(corrections, CHANGES, "kept binary", "append", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("mese_n").agg(*[F.sum(c).alias(c) for c in ("consumo", "stock_avg", "lines")])
        sums.coalesce(1).write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        run_until_caught_up(found, "stream_monthly_turnover", f"{root}/_checkpoint", apply)
    finally:
        spark.conf.set(STATE_STORE, store)
    return monthly_from_changes(spark.read.schema(CHANGES).parquet(changes))
