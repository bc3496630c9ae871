"""What one task holds follows the number of rows, not the size of input files or the number of batches."""

from datetime import datetime

from pyspark.sql import functions as F

from stockroom.operators import items, profile
from stockroom.operators.relational import dealt
from stockroom.plans.reports import number_arrivals
from stockroom.sources.tables import STOCK_FILES, STOCK_LINES
from stockroom.streaming import clean_table


def line(line_id, month="GENNAIO"):
    return (line_id, 1, line_id, f"C{line_id}", "item", "KG", "1", "1", "1", month)


def is_dealt(df):
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_large_file_are_dealt_out(spark):
    rows = spark.range(20_000).coalesce(1)
    sizes = [r["count"] for r in dealt(rows, "id", 500).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 40 and max(sizes) < 1_000


def test_dictionary_values_are_grouped_in_dealt_parts(spark):
    lines = spark.createDataFrame([line(1), line(1), line(2)], STOCK_LINES)
    assert is_dealt(profile.digest_frequencies(lines, "line_id", ["line_id", "uom"]))


def test_item_lines_are_grouped_in_dealt_parts(spark):
    lines, files = spark.createDataFrame([line(1), line(1), line(2)], STOCK_LINES), spark.createDataFrame([], STOCK_FILES)
    master = items.item_master(lines, files)
    assert is_dealt(master) and {r.code: r.lines for r in master.collect()} == {"C1": 1, "C2": 1}


def test_numbers_of_arrivals_keep_their_order(spark):
    days = [None, datetime(2026, 1, 1), datetime(2026, 1, 2)]
    arrivals = [(d, f, r) for d in days for f in (None, -3, 8) for r in (None, -(2**31), 0, 2**31 - 1)]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(arrivals)], "i int, arrival struct<received_at:timestamp,file_id:long,row_no:int>")
    numbered = number_arrivals(rows)
    assert numbered.columns == ["i", "arrival"] and numbered.select("arrival").distinct().count() == len(arrivals)
    assert [r.i for r in numbered.orderBy("arrival").collect()] == [r.i for r in rows.orderBy("arrival").collect()]


def test_first_merge_finds_its_months_without_reading_the_batches_again(spark, out_dir, monkeypatch):
    read, labels = [], clean_table._labels
    monkeypatch.setattr(clean_table, "_labels", lambda rows: read.extend(rows.inputFiles()) or labels(rows))
    for batch, month in enumerate(["GENNAIO", "", None]):
        clean_table.add_batch(spark.createDataFrame([line(batch, month)], STOCK_LINES), out_dir, batch)
    version = clean_table.merge_batches(spark, out_dir)
    assert read and all("/months/" in name for name in read)
    assert {label for label, _ in version.months} == {"GENNAIO", None}
    assert clean_table.read_clean_table(spark, out_dir).count() == 3
