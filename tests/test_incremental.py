"""Streams across stops and restarts, the month refresh, and sketch-based estimates."""

import glob
import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from stockroom.plans import cleaning as cleaning_jobs
from stockroom.plans import common
from stockroom.sources.tables import CLEAN_STOCK
from stockroom.streaming import clean_table
from stockroom.streaming.clean_stream import stream_clean_stock
from stockroom.streaming.qa_stream import stream_qa_metrics
from stockroom.streaming.turnover_stream import stream_monthly_turnover
from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def arrival_folder(tables_dir):
    """A folder whose stock_lines table grows file by file, in a shuffled arrival order."""
    table = pq.read_table(os.path.join(tables_dir, "stock_lines.parquet"))
    ids = sorted(set(table.column("file_id").to_pylist()))
    random.Random(7).shuffle(ids)
    folder = tempfile.mkdtemp(prefix="stockroom-arrivals-")
    os.makedirs(os.path.join(folder, "stock_lines.parquet"))
    parts = []
    for k, fid in enumerate(ids):
        parts.append((k, table.filter(pc.equal(table.column("file_id"), fid))))
    return folder, parts


def deliver(folder, parts):
    for k, part in parts:
        pq.write_table(part, os.path.join(folder, "stock_lines.parquet", f"part-{k:05d}.parquet"))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clean_stream_survives_restarts(spark, out_dir, dataset):
    tables_dir = data_dir(dataset)
    folder, parts = arrival_folder(tables_dir)
    third = max(1, len(parts) // 3)
    deliver(folder, parts[:third])
    stream_clean_stock(spark, folder, out_dir, max_files_per_batch=2)
    deliver(folder, parts[third:2 * third])
    stream_clean_stock(spark, folder, out_dir, max_files_per_batch=1)
    # A restart with nothing new changes nothing.
    stream_clean_stock(spark, folder, out_dir)
    deliver(folder, parts[2 * third:])
    result = stream_clean_stock(spark, folder, out_dir, max_files_per_batch=3)
    expected = common.clean(spark, tables_dir)
    assert same(result, expected)


def test_replayed_batch_changes_nothing(spark, out_dir):
    tables_dir = data_dir("sf0.001")
    lines = common.lines(spark, tables_dir)
    table = os.path.join(out_dir, "replay")
    first = lines.filter(F.col("file_id") % 2 == 0)
    second = lines.filter(F.col("file_id") % 2 == 1)
    for number, batch in ((0, first), (1, second), (1, second)):
        clean_table.add_batch(batch, table, number)
        version = clean_table.merge_batches(spark, table)
    assert same(clean_table.read_clean_table(spark, table), common.clean(spark, tables_dir))
    # The replay and a merge without new batches publish nothing.
    assert version.number == 4 and clean_table.merge_batches(spark, table) == version


def test_clean_stream_recovers_from_a_merge_that_stopped_half_way(spark, out_dir, monkeypatch):
    tables_dir = data_dir("sf0.001")
    folder, parts = arrival_folder(tables_dir)
    deliver(folder, parts[:2])
    before = stream_clean_stock(spark, folder, out_dir)
    rows = before.count()
    deliver(folder, parts[2:])
    write = clean_table.write_dataset

    def stop_half_way(df, path):
        write(df.filter(F.col("line_id") % 2 == 0), path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(clean_table, "write_dataset", stop_half_way)
    with pytest.raises(StreamingQueryException):
        stream_clean_stock(spark, folder, out_dir)
    # Readers still see the whole version before.
    (table,) = glob.glob(f"{out_dir}/stream_clean_stock/source=*/clean_stock")
    assert same(clean_table.read_clean_table(spark, table), before) and before.count() == rows
    monkeypatch.setattr(clean_table, "write_dataset", write)
    assert same(stream_clean_stock(spark, folder, out_dir), common.clean(spark, tables_dir))


def test_files_follow_the_size_of_a_month_not_its_batches(spark, out_dir):
    lines = common.lines(spark, data_dir("sf0.001")).filter(F.col("mese_rif") == "GENNAIO")
    table, counts = os.path.join(out_dir, "months"), []
    for number in range(12):
        clean_table.add_batch(lines.filter(F.col("line_id") % 12 == number), table, number)
        if number in (0, 5, 11):
            version = clean_table.merge_batches(spark, table)
            counts.append(len(glob.glob(f"{table}/months/{dict(version.months)['GENNAIO']}/*/part-*.parquet")))
    assert max(counts) <= 1 and len(version.months) == 1
    assert clean_table.latest(spark, os.path.join(out_dir, "absent")).number == 0


def test_refresh_rewrites_only_touched_months(spark, out_dir):
    tables_dir = data_dir("sf0.001")
    files_ = common.files(spark, tables_dir)
    cutoff = cleaning_jobs.received_midpoint(files_.select("received_at"))
    result = cleaning_jobs.refresh_clean_months(spark, tables_dir, cutoff=cutoff, out_dir=out_dir)
    assert same(result, common.clean(spark, tables_dir))
    path = os.path.join(out_dir, "clean_stock_refreshed")
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("mese_rif=")}
    # New lines of a single month: every other month partition keeps its files.
    lines = common.lines(spark, tables_dir)
    month = lines.filter(F.col("mese_rif") == "GENNAIO")
    cleaning_jobs.refresh_clean_table(spark, month, path, out_dir)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("mese_rif=")}
    assert set(before) == set(after)
    for d in before:
        if d != "mese_rif=GENNAIO":
            assert before[d] == after[d]
    from stockroom.sources import read_dataset

    assert same(read_dataset(spark, path, CLEAN_STOCK), common.clean(spark, tables_dir))


def test_empty_and_missing_month_labels_stay_apart(spark, out_dir):
    from stockroom.operators.cleaning import clean_stock
    from stockroom.plans.cleaning import refresh_clean_table
    from stockroom.sources import read_dataset, write_dataset
    from stockroom.sources.tables import CLEAN_STOCK, STOCK_LINES

    rows = [(i, 1, i, "A1", "x", "KG", "1", "1", "1", label) for i, label in enumerate(["", None, "GENNAIO"], 1)]
    lines = spark.createDataFrame(rows, STOCK_LINES)
    path = f"{out_dir}/clean"
    write_dataset(clean_stock(lines.filter("line_id > 1")), path)
    for _ in range(2):
        refresh_clean_table(spark, lines, path, out_dir)
        found = {(r.line_id, r.mese_rif) for r in read_dataset(spark, path, CLEAN_STOCK).collect()}
        assert found == {(1, ""), (2, None), (3, "GENNAIO")}
        assert read_dataset(spark, path, CLEAN_STOCK).count() == 3
