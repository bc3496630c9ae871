"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators.cleaning import blank_code_as_null, clean_stock
from stockroom.sources import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_lines")


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_files")


def sheet_files(spark: SparkSession, tables_dir: str, stages: tuple[str, ...] = (config.ORIGINAL, config.PREPARED)) -> DataFrame:
    return files(spark, tables_dir).filter(F.col("stage").isin(*stages))


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def clean(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean stock table computed from the stock lines (empty code kept as a value).

    ``columns`` limits it to what the caller reads; see ``clean_stock``.
    """
    return clean_stock(lines(spark, tables_dir), columns)


def clean_for_kpis(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean stock table as the KPI and dictionary jobs read it: empty code as null."""
    return blank_code_as_null(clean(spark, tables_dir, columns))
