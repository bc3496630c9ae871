"""Declared schemas of the source tables and their batch and streaming readers.

Each table is ``<tables_dir>/<name>.parquet``, a Parquet file or a folder of Parquet files.
Reading with the declared schema skips inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STOCK_FILES = _schema(
    ("file_id", LongType()),
    ("site", StringType()),
    ("stage", StringType()),
    ("file_name", StringType()),
    ("period", StringType()),
    ("headers", ArrayType(StringType())),
    ("received_at", TimestampType()),
)
STOCK_LINES = _schema(
    ("line_id", LongType()),
    ("file_id", LongType()),
    ("row_no", IntegerType()),
    ("code", StringType()),
    ("description", StringType()),
    ("uom", StringType()),
    ("stock", StringType()),
    ("real", StringType()),
    ("outgoing", StringType()),
    ("mese_rif", StringType()),
)
SHEET_ROWS = _schema(
    ("file_id", LongType()),
    ("row_no", IntegerType()),
    ("cells", ArrayType(StringType())),
)
COLUMN_NOTES = _schema(
    ("column_name", StringType()),
    ("description", StringType()),
    ("unit", StringType()),
    ("rule", StringType()),
)
# The standard clean stock table, partitioned on disk by mese_rif.
CLEAN_STOCK = _schema(
    ("line_id", LongType()),
    ("file_id", LongType()),
    ("code", StringType()),
    ("description", StringType()),
    ("uom", StringType()),
    ("stock", DoubleType()),
    ("real", DoubleType()),
    ("outgoing", DoubleType()),
    ("mese_rif", StringType()),
)

# Both sources cleaned together, tagged with their source and file row.
INTEGRATED_CLEAN = _schema(
    ("source", StringType()),
    ("file_id", LongType()),
    ("row_no", IntegerType()),
    ("code", StringType()),
    ("description", StringType()),
    ("uom", StringType()),
    ("stock", DoubleType()),
    ("real", DoubleType()),
    ("outgoing", DoubleType()),
    ("mese_rif", StringType()),
)

# The same with each row's arrival order, (received_at, file_id, row_no), as a struct.
INTEGRATED_CLEAN_ORDERED = StructType(
    [f for f in INTEGRATED_CLEAN.fields if f.name != "mese_rif"]
    + [
        StructField(
            "arrival",
            StructType(
                [StructField("received_at", TimestampType()), StructField("file_id", LongType()), StructField("row_no", IntegerType())]
            ),
        ),
        StructField("mese_rif", StringType()),
    ]
)

# Workbooks cleaned straight from their folder: the integrated table without the source.
WORKBOOK_CLEAN = StructType([f for f in INTEGRATED_CLEAN.fields if f.name != "source"])

FILE_YEARS = _schema(("file_id", LongType()), ("ref_year", IntegerType()))

SCHEMAS = {
    "file_years": FILE_YEARS,
    "stock_files": STOCK_FILES,
    "stock_lines": STOCK_LINES,
    "sheet_rows": SHEET_ROWS,
    "column_notes": COLUMN_NOTES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    if "://" not in path or path.startswith("file:"):
        return os.path.isdir(path.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a source table as a file stream: every new Parquet file is new input.

    A table kept as one file is streamed from its folder with a file-name filter, since the
    file source lists folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
