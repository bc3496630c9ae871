"""File-level views of the deliveries: rows per file, missing and repeated months, layouts.

Line-level tables are always aggregated to one row per file before they meet ``stock_files``,
so every join here is between file-level tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_label, period_ordinal


def rows_by_file(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))


def rows_per_file(files: DataFrame, lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows contributed by each received file: stock lines for exports, sheet rows otherwise."""
    per_line_file = rows_by_file(lines, "_lines")
    per_sheet_file = rows_by_file(sheet_rows, "_cells")
    rows = F.when(F.col("stage") == config.EXPORT, F.col("_lines")).otherwise(F.col("_cells"))
    return (
        files.join(per_line_file, "file_id", "left")
        .join(per_sheet_file, "file_id", "left")
        .select("file_id", "site", "stage", "file_name", "received_at", F.coalesce(rows, F.lit(0)).alias("rows"))
    )


def missing_months(files: DataFrame) -> DataFrame:
    """Per site, the reporting months with no export and no prepared file.

    One grouping by site collects the (at most seven) reporting months present; the gaps are
    the reporting months not among them.
    """
    month = clean_label(F.col("period"))
    fills = F.col("stage").isin(config.EXPORT, config.PREPARED) & month.isin(config.MONTHS)
    present = files.groupBy("site").agg(F.collect_set(F.when(fills, month)).alias("_present"))
    all_months = F.array(*[F.lit(m) for m in config.MONTHS])
    return present.select("site", F.explode(F.array_except(all_months, F.col("_present"))).alias("mese_rif")).select(
        "site", "mese_rif", period_ordinal(F.col("mese_rif")).alias("mese_n")
    )


def repeated_months(files: DataFrame) -> DataFrame:
    """Site-months delivered in two or more files of one stage (exports and prepared sheets)."""
    month = clean_label(F.col("period"))
    return (
        files.filter(F.col("stage").isin(config.EXPORT, config.PREPARED))
        .withColumn("month", month)
        .filter(F.col("month").isNotNull())
        .groupBy("site", "month", "stage")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.transform(F.array_sort(F.collect_list(F.struct("received_at", "file_id"))), lambda s: s["file_id"]).alias(
                "file_ids"
            ),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("files") >= 2)
    )


def dedup_loss(files: DataFrame, lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Per exported file: lines delivered, lines kept in the clean table, lines dropped."""
    exports = files.filter(F.col("stage") == config.EXPORT).select("file_id", "site", "received_at")
    return (
        exports.join(rows_by_file(lines, "lines"), "file_id", "left")
        .join(rows_by_file(clean, "kept"), "file_id", "left")
        .select(
            "file_id",
            "site",
            "received_at",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("kept", F.lit(0)).alias("kept"),
        )
        .withColumn("dropped", F.col("lines") - F.col("kept"))
    )


def with_site(df: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's sending site from ``stock_files`` by ``file_id``.

    ``stock_files`` has one row per file; Spark broadcasts it when its measured size is below
    the broadcast threshold and shuffles otherwise.
    """
    return df.join(files.select("file_id", "site"), "file_id", "left")


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def delivery_delays(files: DataFrame, years: DataFrame) -> DataFrame:
    """Days from the end of a reference month to the first arrival of its file, per site, ranked by lateness.

    Exports and prepared sheets count alike, so a later revision changes nothing. Files without a known year or a
    reporting month are left out. Rank 1 is the latest site of a month.
    """
    month = clean_label(F.col("period"))
    calendar = F.element_at(F.array(*[F.lit(m) for m in config.CALENDAR_MONTHS]), period_ordinal(month).cast("int"))
    sent = files.filter(F.col("stage").isin(config.EXPORT, config.PREPARED) & month.isin(config.MONTHS))
    dated = sent.join(years.filter(F.col("ref_year").isNotNull()), "file_id").withColumn("month", month)
    first = dated.groupBy("site", "ref_year", "month").agg(
        F.min("received_at").alias("received_at"), F.max(F.last_day(F.make_date("ref_year", calendar, F.lit(1)))).alias("_end")
    )
    delay = first.withColumn("days_late", F.date_diff(utc_date(F.col("received_at")), "_end").cast("int"))
    order = Window.partitionBy("ref_year", "month").orderBy(F.desc("days_late"))
    return delay.withColumn("late_rank", F.rank().over(order).cast("long")).drop("_end")
