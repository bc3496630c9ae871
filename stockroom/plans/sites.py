"""Jobs that compare the stock of warehouse sites with each other and over the months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom import config
from stockroom.operators import sites
from stockroom.plans import common
from stockroom.sources import read_table


def rebalance_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers from sites that hold more than their target to sites that run short of the same item."""
    lines = sites.site_lines(common.lines(spark, tables_dir), common.files(spark, tables_dir), columns=["uom", *config.QUANTITIES])
    return sites.transfers(sites.surplus_and_need(lines))


def stock_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's stock from month to month per site, with the receipts and the losses that its balance implies."""
    years = sites.site_years(common.files(spark, tables_dir), read_table(spark, tables_dir, "file_years"))
    lines = sites.site_lines(common.lines(spark, tables_dir), years, by=["site", "ref_year"], columns=["stock", "outgoing"])
    return sites.roll_forward(lines)
