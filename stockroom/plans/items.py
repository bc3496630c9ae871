"""Jobs about items: consumption classes, master records, groups of codes, unusual quantities and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import forecast, items, kpi
from stockroom.plans import common
from stockroom.sources import job_output_dir
from stockroom.sources.sinks import staged


def abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of every unit in classes A, B and C by their cumulative share of consumption."""
    clean = common.clean_for_kpis(spark, tables_dir, ["uom", "stock", "real", "outgoing"]).filter(F.col("code").isNotNull())
    return items.abc_classes(kpi.line_measures(clean, keep=["uom"]))


def item_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per material code from all raw lines."""
    return items.item_master(common.lines(spark, tables_dir), common.files(spark, tables_dir))


def material_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every material code with the leading code of those it shares descriptions with."""
    return items.material_groups(common.lines(spark, tables_dir))


def quantity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean quantities far from what is usual for their item."""
    return items.quantity_outliers(common.clean(spark, tables_dir, ["uom", *config.QUANTITIES]))


def forecast_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every item's demand for the coming month, and for the last known month to compare with what came.

    Writes both as ``next_month`` and ``backtest`` and returns the latter.
    """
    path = job_output_dir(spark, "demand_forecast", tables_dir, out_dir)
    clean = common.clean_for_kpis(spark, tables_dir, ["uom", "stock", "real", "outgoing"]).filter(F.col("code").isNotNull())
    with staged(forecast.demand_by_month(kpi.line_measures(clean, keep=["uom"])), out_dir) as demand:
        forecast.next_month(demand).write.mode("overwrite").parquet(f"{path}/next_month")
        forecast.backtest(demand).write.mode("overwrite").parquet(f"{path}/backtest")
    return spark.read.parquet(f"{path}/backtest")
