"""Monthly turnover as it stood on every day on which files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_label, guarded_ratio
from stockroom.operators.cleaning import clean_values, keep_first
from stockroom.operators.files import utc_date


def turnover_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines, consumption and turnover of each reporting month after every day that brought lines of it.

    A line stands in the clean table from the day it arrives until a line of the same item and month with a smaller id does. So each key is
    reduced to its first line per day, and each kept line to the span of days in which it stood. Spans are added up per pair of
    first and last day; what meets the days then is as long as the calendar, not the table. Amounts are only added, never taken
    off again, so no rounding error builds up.
    """
    arrived = files.select("file_id", utc_date(F.col("received_at")).alias("day")).filter(F.col("day").isNotNull())
    month = clean_label(F.col("mese_rif"))
    listed = lines.filter(month.isin(config.MONTHS)).join(arrived, "file_id")
    cleaned = clean_values(listed.select("line_id", "day", *config.KEY_COLUMNS, *config.QUANTITIES))
    daily = keep_first(cleaned, [*config.KEY_COLUMNS, "day"], ["line_id"])

    key = Window.partitionBy(*config.KEY_COLUMNS).orderBy("day")
    kept_before = F.min("line_id").over(key.rowsBetween(Window.unboundedPreceding, -1))
    events = daily.withColumn("_before", kept_before).withColumn("_takes", F.coalesce(F.col("line_id") < F.col("_before"), F.lit(True)))
    next_take = F.min(F.when(F.col("_takes"), F.col("day"))).over(key.rowsBetween(1, Window.unboundedFollowing))
    takes = F.col("_takes")
    spans = (
        events.withColumn("until", next_take)
        .groupBy(month.alias("mese_rif"), "day", F.when(takes, F.col("until")).alias("until"))
        .agg(
            F.count_if(takes).alias("lines"),
            F.sum(F.when(takes, F.col("outgoing"))).alias("outgoing"),
            F.sum(F.when(takes, (F.col("stock") + F.col("real")) / 2)).alias("held"),
            F.count_if(F.col("_before").isNull()).alias("added"),
            F.count_if(takes & F.col("_before").isNotNull()).alias("replaced"),
        )
    )
    # A line that takes no key's place leaves a span without lines, which keeps its day in the result.
    days = spans.groupBy("mese_rif", "day").agg(F.sum("added").alias("added"), F.sum("replaced").alias("replaced"))
    stood = spans.filter("lines > 0").select("mese_rif", F.col("day").alias("_from"), "until", "lines", "outgoing", "held")
    within = (F.col("_from") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    states = (
        days.join(stood, "mese_rif")
        .filter(within)
        .groupBy("mese_rif", "day", "added", "replaced")
        .agg(F.sum("lines").alias("lines"), F.sum("outgoing").alias("consumo_tot"), F.sum("held").alias("_held"))
        .withColumn("stock_med", F.col("_held") / F.col("lines"))
    )
    turnover = guarded_ratio(F.col("consumo_tot"), F.col("stock_med"), 0.0).alias("turnover_m")
    return states.select("mese_rif", "day", "lines", "consumo_tot", "stock_med", turnover, "added", "replaced")
