"""From a folder of monthly workbooks to the clean stock table in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators.cleaning import clean_values, keep_first
from stockroom.operators.sheets import header_positions
from stockroom.sources import job_output_dir, read_dataset, write_dataset
from stockroom.sources.sinks import staged
from stockroom.sources.tables import WORKBOOK_CLEAN
from stockroom.sources.workbooks import check_scanned, scan_manifest


def standard_rows(scan: DataFrame) -> DataFrame:
    """Scanned workbook rows in the standard layout, tagged with their period; cells that mean "no value" are null.

    Headers are resolved once per workbook. All other text stays as it is, so a code ``007`` keeps its zeros.
    """
    books = scan.groupBy("src_ord", "file").agg(F.first("headers").alias("headers"))
    places = header_positions(books).drop("headers")
    cells = {t: F.try_element_at(F.col("cells"), F.col(f"{t}_pos")) for t in config.SHEET_TARGETS}
    rows = scan.filter("src_row > 0").drop("headers", "kinds").join(places, ["src_ord", "file"]).withColumns(cells)
    return rows.select(
        "file_id",
        F.col("src_row").alias("row_no"),
        "src_ord",
        *[F.when(~F.col(t).isin(config.MISSING_CELLS), F.col(t)).alias(t) for t in config.SHEET_TARGETS],
        F.col("period").alias("mese_rif"),
    )


def clean_workbook_folder(spark: SparkSession, manifest: DataFrame, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the listed workbooks of a folder, clean them, drop repeats and write the clean stock table by month.

    ``manifest`` has a row per workbook: ``file_id``, ``file_name``, ``period`` and ``src_ord``, the order in which they count. Of rows
    with the same code, description and period the first stays, by that order and then by row. The list is checked first: when a
    workbook is missing, an error names all that are, and nothing is written. Each workbook is parsed once; when one cannot be
    read, the job stops with its name and the table of the last run stays as it was.
    """
    path = job_output_dir(spark, "clean_workbooks", folder, out_dir)
    with staged(scan_manifest(spark, manifest, folder, blank_tail=False), out_dir) as scan:
        check_scanned(scan)
        first = keep_first(clean_values(standard_rows(scan)), config.KEY_COLUMNS, ["src_ord", "row_no"])
        write_dataset(first.select(*WORKBOOK_CLEAN.fieldNames()), path)
    return read_dataset(spark, path, WORKBOOK_CLEAN)
