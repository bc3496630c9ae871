"""Month coverage of the clean table: rows and distinct codes per reporting month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators.profile import value_text

HLL_LG_K = 14  # 2^14 registers: about 0.8% standard error, exact in its small-count modes


def _months_frame(df: DataFrame) -> DataFrame:
    rows = [(m, i) for i, m in enumerate(config.MONTHS, start=1)]
    return df.sparkSession.createDataFrame(rows, "mese string, mese_n int")


def month_coverage(clean: DataFrame, approx: bool = False) -> DataFrame:
    """Seven rows, one per reporting month (exact label match): rows and distinct non-null codes.

    With ``approx`` the distinct count is an HLL sketch estimate and absent months count 0;
    otherwise absent months are null.
    """
    distinct: Column = (
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("code"), HLL_LG_K)) if approx else F.count_distinct("code")
    )
    per_month = (
        clean.filter(F.col("mese_rif").isin(config.MONTHS))
        .groupBy(F.col("mese_rif").alias("mese"))
        .agg(F.count(F.lit(1)).alias("righe"), distinct.alias("codes"))
    )
    out = _months_frame(clean).join(per_month, "mese", "left")
    if approx:
        return out.select(
            "mese", "mese_n", F.coalesce("righe", F.lit(0)).alias("righe"), F.coalesce("codes", F.lit(0)).cast("bigint").alias("approx_codes")
        ).orderBy("mese_n")
    return out.select("mese", "mese_n", "righe", F.col("codes").alias("codici_unici")).orderBy("mese_n")


def month_coverage_by(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Seven rows per ``by`` group that has clean rows: rows and distinct codes, 0 when none.

    Groups collect a map of at most seven months, which the fixed month list then reads, so no
    group is crossed with the month list by a join.
    """
    per_month = (
        clean.withColumn("_in", F.col("mese_rif").isin(config.MONTHS))
        .groupBy(*by, F.when(F.col("_in"), F.col("mese_rif")).alias("_m"))
        .agg(F.count(F.lit(1)).alias("righe"), F.count_distinct("code").alias("codici_unici"))
    )
    per_group = per_month.groupBy(*by).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_m").isNotNull(), F.struct("_m", F.struct("righe", "codici_unici"))))
        ).alias("_months")
    )
    months = F.array(*[F.struct(F.lit(m).alias("mese"), F.lit(i).alias("mese_n")) for i, m in enumerate(config.MONTHS, 1)])
    return (
        per_group.select(*by, "_months", F.explode(months).alias("_mm"))
        .select(*by, "_mm.mese", "_mm.mese_n", F.try_element_at(F.col("_months"), F.col("_mm.mese")).alias("_v"))
        .select(
            *by,
            "mese",
            "mese_n",
            F.coalesce("_v.righe", F.lit(0)).cast("bigint").alias("righe"),
            F.coalesce("_v.codici_unici", F.lit(0)).cast("bigint").alias("codici_unici"),
        )
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, an HLL sketch estimate of its distinct non-null values (numbers as numbers)."""
    sketches = [
        F.hll_sketch_estimate(F.hll_sketch_agg(value_text(df, c), HLL_LG_K)).alias(f"_c{i}") for i, c in enumerate(columns)
    ]
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.col(f"_c{i}").alias("approx_cardinality"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return df.agg(*sketches).select(rows.alias("_r")).select(
        F.col("_r.position").cast("int").alias("position"), "_r.column", F.col("_r.approx_cardinality").cast("bigint").alias("approx_cardinality")
    )
