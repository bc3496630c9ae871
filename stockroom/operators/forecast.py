"""Demand forecasts per item from its past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import config

# How much a month counts against the one after it: 1 gives the plain mean, small values lean on the latest month.
DECAYS = [1.0, 0.85, 0.7, 0.5, 0.3, 0.1]


def demand_by_month(measures: DataFrame) -> DataFrame:
    """Per code and unit an array with the demand of every reporting month; months without lines are null."""
    months = [F.sum(F.when(F.col("mese_n") == n, F.col("consumo"))) for n in range(1, len(config.MONTHS) + 1)]
    return measures.groupBy("code", "uom").agg(F.array(*months).alias("demand"))


def expected(before: int, decay: float) -> Column:
    """Mean of the known demands of the first ``before`` months, each weighted by how recent it is; null without any."""
    weighted = [(F.col("demand")[i], decay ** (before - 1 - i)) for i in range(before)]
    total = sum((F.coalesce(d * w, F.lit(0.0)) for d, w in weighted), F.lit(0.0))
    weight = sum((F.when(d.isNotNull(), w).otherwise(0.0) for d, w in weighted), F.lit(0.0))
    return F.when(weight > 0, total / weight)


def best_decay(demand: DataFrame, before: int) -> float:
    """The decay that would have foreseen the months before the ``before``-th best, each from the months ahead of it.

    One aggregate over all items gives the total error of every candidate. Infinite demands are left out.
    """
    def error(decay: float) -> Column:
        misses = [F.abs(expected(m, decay) - F.col("demand")[m]) for m in range(1, before)]
        return F.sum(sum((F.when(miss < float("inf"), miss).otherwise(0.0) for miss in misses), F.lit(0.0)))

    errors = demand.agg(*[error(d).alias(str(i)) for i, d in enumerate(DECAYS)]).first()
    return min(zip((e or 0.0 for e in errors), range(len(DECAYS)), DECAYS))[2]


def backtest(demand: DataFrame) -> DataFrame:
    """The last reporting month foreseen from the earlier ones, beside what came, the plain mean and the latest known month."""
    last = len(config.MONTHS) - 1
    latest = F.coalesce(*[F.col("demand")[i] for i in reversed(range(last))])
    rows = demand.select(
        "code",
        "uom",
        F.col("demand")[last].alias("actual"),
        expected(last, 1.0).alias("mean_demand"),
        latest.alias("last_demand"),
        expected(last, best_decay(demand, last)).alias("forecast"),
    )
    return rows.filter(F.col("actual").isNotNull() & F.col("forecast").isNotNull())


def next_month(demand: DataFrame) -> DataFrame:
    """The demand foreseen for the month after the last reporting month, from all months."""
    months = len(config.MONTHS)
    return demand.select("code", "uom", expected(months, best_decay(demand, months)).alias("forecast"))
