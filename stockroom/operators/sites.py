"""Stock of the warehouse sites against each other and from month to month.

Both jobs start from one line per item and month of each site, and reduce these to sums per site before anything is
compared, so what is sorted or linked afterwards has a row per site and item, not per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_label
from stockroom.operators.cleaning import clean_values, keep_first
from stockroom.operators.files import with_site

# Smallest quantity worth a transfer, and the rounding error allowed in a stock balance.
LEAST_TRANSFER = 0.001
BALANCE_TOLERANCE = 1e-9


def site_lines(lines: DataFrame, files: DataFrame, by: Sequence[str] = ("site",), columns: Sequence[str] = config.QUANTITIES) -> DataFrame:
    """Clean lines of known sites, items and reporting months, the first of each item, description and month per site.

    ``files`` gives ``by`` for each file; lines without one of these are left out, and so are lines without a code.
    ``mese_rif`` is the normalized month.
    """
    cleaned = clean_values(lines.select("line_id", "file_id", *config.KEY_COLUMNS, *columns))
    placed = cleaned.join(files.select("file_id", *by), "file_id").withColumn("mese_rif", clean_label(F.col("mese_rif")))
    known = F.col("mese_rif").isin(config.MONTHS) & (F.col("code") != "")
    for c in by:
        known = known & F.col(c).isNotNull()
    return keep_first(placed.filter(known).drop("file_id"), [*by, *config.KEY_COLUMNS], ["line_id"])


def surplus_and_need(lines: DataFrame) -> DataFrame:
    """Per code, unit and site, what it can give (above its target) and what it needs (when below its safety stock)."""
    demand, held = F.avg("outgoing"), F.avg((F.col("stock") + F.col("real")) / 2)
    sites = lines.groupBy("code", "uom", "site").agg(demand.alias("demand"), held.alias("held"))
    target, safety = config.TARGET_FACTOR * F.col("demand"), config.SAFETY_FACTOR * F.col("demand")
    return sites.select(
        "code",
        "uom",
        "site",
        F.when(F.col("held") > target, F.col("held") - target).alias("gives"),
        F.when(F.col("held") < safety, target - F.col("held")).alias("needs"),
    )


def transfers(sites: DataFrame) -> DataFrame:
    """Match the surplus of some sites with the need of others, item by item.

    Of each item, the gifts are laid end to end in order of their sites, and so are the needs. Where a gift and a need
    lie over each other, that much moves between the two sites, so no site gives or gets more than its amount. The ends of
    all stretches, in one order, cut the line into pieces that belong to one gift and one need each: those
    that end next. So the matches come from one sort and no pair of sites is ever formed in vain.
    """
    item = ["code", "uom"]
    laid = Window.partitionBy(*item, "gives").orderBy("site")
    amounts = sites.filter("gives > 0 OR needs > 0").select(
        *item, "site", F.col("gives").isNotNull().alias("gives"), F.coalesce("gives", "needs").alias("amount")
    )
    ends = amounts.withColumn("end", F.sum("amount").over(laid.rowsBetween(Window.unboundedPreceding, 0)))
    along = Window.partitionBy(*item).orderBy("end", "gives", "site")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)

    def next_to_end(gives: Column) -> Column:
        return F.first(F.when(gives, F.col("site")), ignorenulls=True).over(ahead)

    pieces = ends.select(
        *item,
        next_to_end(F.col("gives")).alias("from_site"),
        next_to_end(~F.col("gives")).alias("to_site"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0.0))).alias("quantity"),
    )
    real = F.col("from_site").isNotNull() & F.col("to_site").isNotNull() & ~F.isnan("quantity")
    return pieces.filter(real & (F.col("quantity") >= LEAST_TRANSFER))


def roll_forward(lines: DataFrame) -> DataFrame:
    """Per site, year, item and month with a known month before it: opening, outgoing and closing stock, and what explains them.

    ``receipts`` is stock that must have come in, ``lost`` stock that went without a recorded withdrawal, so that
    opening + receipts - outgoing - lost = closing. A month is linked only to the calendar month just before it.
    """
    group = ["site", "ref_year", "code"]
    sums = lines.groupBy(*group, F.col("mese_rif").alias("month")).agg(F.sum("stock").alias("closing"), F.sum("outgoing").alias("outgoing"))
    calendar = F.element_at(F.create_map(*[F.lit(x) for pair in zip(config.MONTHS, config.CALENDAR_MONTHS) for x in pair]), F.col("month"))
    months = Window.partitionBy(*group).orderBy("calendar")
    linked = (
        sums.withColumn("calendar", calendar)
        .withColumns({"opening": F.lag("closing").over(months), "gap": F.col("calendar") - F.lag("calendar").over(months)})
        .filter("gap = 1")
    )
    change = F.col("closing") - F.col("opening") + F.col("outgoing")
    noise = BALANCE_TOLERANCE * (F.col("opening") + F.col("closing") + F.col("outgoing"))
    return linked.withColumn("change", F.when(F.abs(change) < noise, 0.0).otherwise(change)).select(
        *group[:2],
        "code",
        "month",
        "opening",
        "outgoing",
        "closing",
        F.when(F.col("change") > 0, F.col("change")).otherwise(0.0).alias("receipts"),
        F.when(F.col("change") < 0, -F.col("change")).otherwise(0.0).alias("lost"),
    )


def site_years(files: DataFrame, years: DataFrame) -> DataFrame:
    """Site and reference year of every file."""
    return with_site(years.select("file_id", "ref_year"), files)
