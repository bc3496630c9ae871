"""KPI jobs: turnover, DIO, item classes and their distributions, overall and per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import history, kpi
from stockroom.operators.files import with_site
from stockroom.plans import common
from stockroom.sources import job_output_dir, write_tables
from stockroom.sources.sinks import staged


# Clean columns the KPIs read; the unit is never used, so it is not carried.
KPI_COLUMNS = ["code", "stock", "real", "outgoing", "mese_rif"]


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.line_measures(common.clean_for_kpis(spark, tables_dir, KPI_COLUMNS))


def line_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean line of the reporting months: month, ordinal, average stock and consumption."""
    return _measures(spark, tables_dir)


def monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and annualized turnover per reporting month."""
    return kpi.monthly_turnover(_measures(spark, tables_dir)).drop("DIO")


def monthly_dio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inventory outstanding per reporting month."""
    return kpi.monthly_turnover(_measures(spark, tables_dir)).select("mese_rif", "mese_n", "DIO")


def period_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One annualized turnover over the whole period."""
    return kpi.period_turnover(_measures(spark, tables_dir))


def mean_dio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean of the monthly DIO values."""
    return kpi.mean_dio(kpi.monthly_turnover(_measures(spark, tables_dir)))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.item_demand(_measures(spark, tables_dir))


def item_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: lines, mean demand, mean stock, safety and target stock."""
    return _items(spark, tables_dir).select("code", "lines", "domanda_media", "giacenza_media", "safety", "target")


def item_stock_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: under-, optimally or overstocked."""
    return kpi.stock_level_class(_items(spark, tables_dir)).select("code", "giacenza_media", "safety", "target", "classe")


def stock_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and share per occurring stock-level class."""
    return kpi.class_distribution(kpi.stock_level_class(_items(spark, tables_dir)), "classe")


def item_rotation_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: monthly rotation rate and rotation class."""
    return kpi.item_rotation(_items(spark, tables_dir)).select(
        "code", "domanda_media", "giacenza_media", "tasso_mensile", "classe_rot"
    )


def rotation_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and share for each of the four rotation classes."""
    return kpi.rotation_distribution(kpi.item_rotation(_items(spark, tables_dir)))


def kpi_tables(measures: DataFrame) -> dict[str, DataFrame]:
    """All KPI tables from the line measures of a clean table."""
    monthly = kpi.monthly_turnover(measures)
    items = kpi.item_demand(measures)
    return {
        "monthly": monthly,
        "turnover": monthly.select("mese_rif", "turnover_m", "turnover_annuo").orderBy("mese_n"),
        "DIO": monthly.select("mese_rif", "DIO").orderBy("mese_n"),
        "over_understock": kpi.class_distribution(kpi.stock_level_class(items), "classe"),
        "rotazione_classi": kpi.rotation_distribution(kpi.item_rotation(items)),
        "period_turnover": kpi.period_turnover(measures),
        "mean_dio": kpi.mean_dio(monthly),
    }


def kpi_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all KPI tables and the two headline figures; return the monthly table.

    The line measures feed seven tables, so they are staged once as files and every table
    aggregates those instead of re-running cleaning and de-duplication.
    """
    report = job_output_dir(spark, "kpi_report", tables_dir, out_dir)
    with staged(_measures(spark, tables_dir), out_dir) as measures:
        write_tables(kpi_tables(measures), report)
    return spark.read.parquet(f"{report}/monthly")


def site_monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly turnover, annualized turnover and DIO per warehouse site."""
    clean = with_site(common.clean_for_kpis(spark, tables_dir, ["file_id", *KPI_COLUMNS]), common.files(spark, tables_dir))
    return kpi.monthly_turnover(kpi.line_measures(clean, keep=["site"]), by=["site"])


def site_stock_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-level classes of items per site, with counts and shares per site."""
    clean = with_site(common.clean_for_kpis(spark, tables_dir, ["file_id", *KPI_COLUMNS]), common.files(spark, tables_dir))
    items = kpi.item_demand(kpi.line_measures(clean, keep=["site"]), by=["site"])
    return kpi.class_distribution(kpi.stock_level_class(items), "classe", by=["site"])


def inventory_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and reporting month: lines whose count matches the book, totals and the gap."""
    clean = with_site(common.clean(spark, tables_dir, ["file_id", "stock", "real", "mese_rif"]), common.files(spark, tables_dir))
    return kpi.inventory_accuracy(clean, by=["site"])


def unit_mix_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and unit, the item's lines and quantities in that unit and their share of the item's total.

    Items with more than one unit are ``mixed``: their quantities are summed without conversion.
    """
    clean = common.clean_for_kpis(spark, tables_dir, [*KPI_COLUMNS, "uom"]).filter(F.col("code").isNotNull())
    return kpi.unit_mix(kpi.line_measures(clean, keep=["uom"]))


def turnover_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's turnover after every day on which lines of it arrived."""
    return history.turnover_history(common.lines(spark, tables_dir), common.files(spark, tables_dir))
