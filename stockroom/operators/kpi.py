"""Inventory KPIs: turnover, days inventory outstanding, stock-level and rotation classes.

Input is the clean stock table with the empty code read as null. Monthly figures group by
month (seven groups) and item figures by code; both aggregations are partial on the map side,
so the share of lines held by one code or one month does not reach a single task.

Turnover divides a sum over lines by a mean over lines, so it grows with the number of lines
in a month; quantities of different units are added without conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_label, guarded_ratio, percent, period_ordinal


def line_measures(clean: DataFrame, keep: Sequence[str] = (), order: str | None = "line_id") -> DataFrame:
    """Per clean line of the reporting months: month, ordinal, ``stock_avg`` and ``consumo``.

    ``stock_avg = (stock + real) / 2`` and ``consumo = outgoing``. Lines whose normalized
    month is null or not a reporting month are dropped. ``order`` names the line's identifying
    column to carry along (none for tables without one).
    """
    month = clean_label(F.col("mese_rif"))
    return (
        clean.withColumn("_month", month)
        .filter(F.col("_month").isin(config.MONTHS))
        .select(
            *([order] if order else []),
            *keep,
            "code",
            F.col("_month").alias("mese_rif"),
            period_ordinal(F.col("_month")).alias("mese_n"),
            ((F.col("stock") + F.col("real")) / 2).alias("stock_avg"),
            F.col("outgoing").alias("consumo"),
        )
    )


def monthly_turnover(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per month (and ``by`` group): total consumption, mean stock, monthly and annual turnover, DIO."""
    monthly = measures.groupBy(*by, "mese_rif", "mese_n").agg(
        F.sum("consumo").alias("consumo_tot"), F.avg("stock_avg").alias("stock_med")
    )
    turnover_m = guarded_ratio(F.col("consumo_tot"), F.col("stock_med"), 0.0)
    annual = F.col("turnover_m") * config.PERIODS_PER_YEAR
    dio = guarded_ratio(F.lit(float(config.DAYS_PER_YEAR)), F.col("turnover_annuo"), None)
    return (
        monthly.withColumn("turnover_m", turnover_m)
        .withColumn("turnover_annuo", annual)
        .withColumn("DIO", dio)
        .select(*by, "mese_rif", F.col("mese_n").cast("int"), "consumo_tot", "stock_med", "turnover_m", "turnover_annuo", "DIO")
    )


def period_turnover(measures: DataFrame) -> DataFrame:
    """One annualized turnover over the whole period: ``sum / mean * 12 / months``."""
    totals = measures.agg(
        F.sum("consumo").alias("consumo_totale"),
        F.avg("stock_avg").alias("stock_med_periodo"),
        F.count_distinct("mese_rif").alias("months"),
    )
    ratio = guarded_ratio(F.col("consumo_totale"), F.col("stock_med_periodo"), None)
    annual = F.when(
        F.col("stock_med_periodo") > 0, ratio * (F.lit(float(config.PERIODS_PER_YEAR)) / F.col("months"))
    ).otherwise(F.lit(0.0))
    return totals.select("consumo_totale", "stock_med_periodo", "months", annual.alias("turnover_periodo_annuo"))


def mean_dio(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null monthly DIO values, and how many months it used."""
    return monthly.agg(F.avg("DIO").alias("DIO_medio"), F.count("DIO").alias("months_used"))


def item_demand(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null code (and ``by`` group): lines, mean demand, mean stock, safety and target.

    Both means come from one aggregate, so they sum the same lines in the same order and an
    item whose mean stock equals its safety stock compares equal.
    """
    items = (
        measures.filter(F.col("code").isNotNull())
        .groupBy(*by, "code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("consumo").alias("domanda_media"),
            F.avg("stock_avg").alias("giacenza_media"),
        )
    )
    return items.withColumns(
        {
            "safety": F.col("domanda_media") * config.SAFETY_FACTOR,
            "target": F.col("domanda_media") * config.TARGET_FACTOR,
        }
    )


def stock_level_class(items: DataFrame) -> DataFrame:
    """Understock below safety, overstock above target, else optimal; exact comparisons."""
    g = F.col("giacenza_media")
    classe = (
        F.when(g < F.col("safety"), F.lit(config.UNDERSTOCK))
        .when(g > F.col("target"), F.lit(config.OVERSTOCK))
        .otherwise(F.lit(config.OPTIMAL))
    )
    return items.withColumn("classe", classe)


def item_rotation(items: DataFrame) -> DataFrame:
    """Monthly rotation rate (mean demand over mean stock, 0 without stock) and its class.

    Rate 0 is NULLA, (0, 0.2] BASSA, above 1 ALTA, anything else (1 itself and negative
    rates) MEDIA.
    """
    rate = guarded_ratio(F.col("domanda_media"), F.col("giacenza_media"), 0.0)
    r = F.col("tasso_mensile")
    classe = (
        F.when(r == 0, F.lit("NULLA"))
        .when((r > 0) & (r <= config.SLOW_ROTATION), F.lit("BASSA"))
        .when(r > config.FAST_ROTATION, F.lit("ALTA"))
        .otherwise(F.lit("MEDIA"))
    )
    return items.withColumn("tasso_mensile", rate).withColumn("classe_rot", classe)


def class_distribution(items: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Items per occurring class with their percentage share (of the ``by`` group)."""
    counts = items.groupBy(*by, column).agg(F.count(F.lit(1)).alias("conteggio"))
    total = F.sum("conteggio").over(Window.partitionBy(*by))
    return counts.withColumn("percentuale", percent(F.col("conteggio"), total))


def rotation_distribution(items: DataFrame) -> DataFrame:
    """Always four rows, ALTA, MEDIA, BASSA, NULLA with ``ordine`` 1 to 4, zero-filled."""
    counts = items.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("classe_rot") == c).alias(c) for c in config.ROTATION_CLASSES],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("classe_rot"), F.lit(i).alias("ordine"), F.col(c).alias("conteggio"))
                for i, c in enumerate(config.ROTATION_CLASSES, start=1)
            ]
        )
    )
    return counts.select("_total", rows.alias("_r")).select(
        "_r.classe_rot",
        "_r.ordine",
        F.col("_r.conteggio").cast("bigint").alias("conteggio"),
        percent(F.col("_r.conteggio"), F.col("_total")).alias("percentuale"),
    )


def inventory_accuracy(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Book against counted stock per reporting month (and ``by`` group).

    ``matched`` counts lines whose counted stock equals the book stock; ``book_stock`` and
    ``counted_stock`` are the sums of stock and real, ``gap`` their difference and
    ``accuracy_pct`` the matched share of lines.
    """
    month = clean_label(F.col("mese_rif"))
    return (
        clean.withColumn("_month", month)
        .filter(F.col("_month").isin(config.MONTHS))
        .groupBy(*by, F.col("_month").alias("mese_rif"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("real") == F.col("stock")).alias("matched"),
            F.sum("stock").alias("book_stock"),
            F.sum("real").alias("counted_stock"),
        )
        .select(
            *by,
            "mese_rif",
            period_ordinal(F.col("mese_rif")).alias("mese_n"),
            "lines",
            "matched",
            "book_stock",
            "counted_stock",
            (F.col("book_stock") - F.col("counted_stock")).alias("gap"),
            percent(F.col("matched"), F.col("lines")).alias("accuracy_pct"),
        )
    )


def unit_mix(measures: DataFrame) -> DataFrame:
    """Lines, consumption and average stock per item and unit, with each unit's share of the item.

    Lines are summed per item and unit before anything is compared across an item's few units.
    """
    sums = measures.groupBy("code", "uom").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("consumo").alias("consumo"), F.sum("stock_avg").alias("giacenza")
    )
    item = Window.partitionBy("code")

    def share(column: str) -> Column:
        total = F.sum(column).over(item)
        return F.when(total != 0, 100 * F.col(column) / total)

    shares = sums.withColumns(
        {"consumo_pct": share("consumo"), "giacenza_pct": share("giacenza"), "units": F.count(F.lit(1)).over(item)}
    )
    return shares.withColumn("mixed", F.col("units") > 1).select(
        "code", "uom", "lines", "consumo", "consumo_pct", "giacenza", "giacenza_pct", "units", "mixed"
    )
