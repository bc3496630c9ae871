"""Columns of sheets told by their cells."""

from pyspark.sql import functions as F

from stockroom.operators import recognition
from stockroom.plans import common
from tests.conftest import data_dir
from tests.test_operators import FILES, LINES


def test_proposals_follow_moved_columns_and_ignore_headers(spark):
    rows = common.sheet_rows(spark, data_dir("sf0.01"))
    lines = common.lines(spark, data_dir("sf0.01"))
    got = {r.file_id: r.proposed for r in recognition.propose_columns(rows, lines).collect()}
    moved = recognition.propose_columns(rows.withColumn("cells", F.concat(F.array(F.lit(None)), F.reverse("cells"))), lines).collect()
    widths = {r.file_id: r.width for r in rows.groupBy("file_id").agg(F.max(F.size("cells")).alias("width")).collect()}
    assert got and {r.file_id: {t: widths[r.file_id] + 2 - p for t, p in r.proposed.items()} for r in moved} == got


def test_files_without_text_or_lines_have_no_proposals(spark):
    files = spark.createDataFrame([(i, "S", "prepared", "f", None, ["Codice", None, " CODE "], None) for i in (1, 2)], FILES)
    rows = spark.createDataFrame([(1, 1, [None, " ", ""]), (1, 2, [])], "file_id long, row_no int, cells array<string>")
    lines = spark.createDataFrame([(1, 1, 1, "A1", "vite", "kg", "1", "inf", "-0.5", "GENNAIO")], LINES)
    for model in (lines, lines.limit(0)):
        got = recognition.recovered_positions(files, rows, model).collect()
        assert len(got) == 12 and all(r.proposed is None for r in got)
        assert [(r.position, r.exact) for r in got if r.target == "code"] == [(3, True)] * 2
