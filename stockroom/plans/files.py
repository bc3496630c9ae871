"""Delivery jobs: rows per file, missing and repeated months, rows lost to de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import files as file_ops
from stockroom.plans import common
from stockroom.sources import read_table


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each received file contributed."""
    return file_ops.rows_per_file(
        common.files(spark, tables_dir), common.lines(spark, tables_dir), common.sheet_rows(spark, tables_dir)
    )


def missing_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the reporting months with no export and no prepared sheet."""
    return file_ops.missing_months(common.files(spark, tables_dir))


def repeated_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-months delivered in more than one file of one stage."""
    return file_ops.repeated_months(common.files(spark, tables_dir))


def file_dedup_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported file: lines delivered, kept in the clean table, and dropped."""
    return file_ops.dedup_loss(
        common.files(spark, tables_dir), common.lines(spark, tables_dir), common.clean(spark, tables_dir, ["file_id"])
    )


def delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and month, how many days after the month's end its first file arrived."""
    return file_ops.delivery_delays(common.files(spark, tables_dir), read_table(spark, tables_dir, "file_years"))
