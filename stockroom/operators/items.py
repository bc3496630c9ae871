"""Items across the whole table: classes by share of consumption, master records, groups of codes and unusual quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_code, clean_unit, single_spaced
from stockroom.operators.graphs import smallest_reachable
from stockroom.operators.relational import dealt, running_totals

# Shares of a unit's consumption that classes A and B cover, in percent.
CLASS_LIMITS = {"A": 80, "B": 95}
# Sums of consumption are exact to six decimals; larger amounts than this count as this much in them.
EXACT = "decimal(38,6)"
LARGEST = 1e20
# A quantity stands out when it is this many times the median of its item, or less than that part of it.
OUTLIER_FACTOR = 8
# Smaller quantities are missing numbers or residues of calculation; an item needs this many others for a median.
LEAST_QUANTITY = 0.001
LEAST_VALUES = 4


def abc_classes(measures: DataFrame) -> DataFrame:
    """Class the items of every unit by the share of consumption that the items before them hold.

    ``measures`` has ``code``, ``uom`` and ``consumo`` per line. Items are ordered by consumption, largest first, ties by code. Most items
    share one unit, so positions and cumulative sums come from range partitions and not from a window over the unit.
    """
    items = measures.groupBy("uom", "code").agg(F.round(F.sum("consumo"), 6).alias("consumo_tot"))
    exact = items.withColumn("amount", F.least("consumo_tot", F.lit(LARGEST)).cast(EXACT))
    ranked = running_totals(exact, "uom", [F.desc("consumo_tot"), F.asc("code")], "amount")
    classe = F.lit("C")
    for name, limit in reversed(CLASS_LIMITS.items()):
        classe = F.when(F.col("before") * 100 < F.col("total") * limit, name).otherwise(classe)
    return ranked.select(
        "uom",
        "code",
        "consumo_tot",
        F.col("position").cast("long").alias("position"),
        F.when(F.col("total") > 0, 100 * (F.col("before") + F.col("amount")).cast("double") / F.col("total").cast("double")).alias("cum_pct"),
        F.when(F.col("consumo_tot") == 0, "C").otherwise(classe).alias("classe"),
    )


def _commonest(kind: str) -> Column:
    """The value of one kind with the most lines; of equally frequent ones the smallest text."""
    return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("lines")).alias("rare"), "value")))["value"]


def _variants(kind: str) -> Column:
    return F.count_if(F.col("kind") == kind)


def item_master(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One record per clean code: its commonest description and unit, their variants, and where and when it occurs.

    Lines are dealt out by id, which brings exact repeats together to count once. They are split into a row per
    column and value, added up per value, and reduced per code; these steps merge partial results where the rows are, so a
    code that holds a large part of the lines is no burden to one task.
    """
    known = dealt(lines.select("line_id", "file_id", "code", "description", "uom"), "line_id").select(
        "line_id",
        "file_id",
        clean_code(F.col("code")).alias("code"),
        F.nullif(single_spaced(F.col("description")), F.lit("")).alias("description"),
        clean_unit(F.col("uom")).alias("uom"),
    ).filter(F.col("code") != "")
    placed = known.distinct().join(files.select("file_id", "site", "received_at"), "file_id", "left")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("description", "uom", "site")]))
    counts = (
        placed.select("code", "line_id", "received_at", values.alias("v"))
        .groupBy("code", "v.kind", "v.value")
        .agg(F.count("line_id").alias("lines"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    # Every line has a unit, so units carry the number of lines.
    totals = counts.withColumn("all_lines", F.when(F.col("kind") == "uom", F.col("lines")))
    present = totals.withColumn("kind", F.when(F.col("value").isNotNull(), F.col("kind")))
    return present.groupBy("code").agg(
        _commonest("description").alias("description"),
        _variants("description").alias("descriptions"),
        _commonest("uom").alias("uom"),
        _variants("uom").alias("units"),
        F.sum("all_lines").alias("lines"),
        _variants("site").alias("sites"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )


def material_groups(lines: DataFrame) -> DataFrame:
    """Codes that share descriptions, directly or through other codes, with the smallest code of each group as its leading one.

    Every code of a description is linked to the description's smallest code only, so a description that very many
    codes share gives one link per code and not one per pair.
    """
    spelled = lines.select(clean_code(F.col("code")).alias("code"), F.nullif(single_spaced(F.col("description")), F.lit("")).alias("description"))
    pairs = spelled.filter(F.col("code") != "").distinct()
    first = pairs.filter(F.col("description").isNotNull()).groupBy("description").agg(F.min("code").alias("first"))
    links = pairs.join(first, "description").select(F.col("code").alias("a"), F.col("first").alias("b"))
    roots = smallest_reachable(links).withColumnRenamed("node", "code")
    grouped = pairs.select("code").distinct().join(roots, "code", "left").select("code", F.coalesce("root", "code").alias("group_code"))
    sizes = grouped.groupBy("group_code").agg(F.count(F.lit(1)).alias("codes"))
    return grouped.join(sizes, "group_code").select("code", "group_code", "codes")


def quantity_outliers(clean: DataFrame) -> DataFrame:
    """Quantities more than ``OUTLIER_FACTOR`` times above or below the median of their item and column.

    An item is a code, description and unit. The clean table has one line per item and month label, so an item's
    values are few and one window gives all three medians without a join. Of an even number of values the lower middle one counts.
    """
    item = Window.partitionBy("code", "description", "uom")
    known = clean.filter(F.col("code") != "").withColumns({f"_{q}": F.when(F.col(q) >= LEAST_QUANTITY, F.col(q)) for q in config.QUANTITIES})

    def median(q: str) -> Column:
        middle = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY _{q}) OVER (PARTITION BY code, description, uom)")
        return F.when(F.count(f"_{q}").over(item) >= LEAST_VALUES, middle)

    judged = known.withColumns({f"_{q}_median": median(q) for q in config.QUANTITIES})
    values = [F.struct(F.lit(q).alias("column_name"), F.col(f"_{q}").alias("value"), F.col(f"_{q}_median").alias("median")) for q in config.QUANTITIES]
    rows = judged.select("line_id", "code", "uom", F.explode(F.array(*values)).alias("v"))
    rows = rows.select("line_id", "v.column_name", "code", "uom", "v.value", "v.median")
    return rows.filter((F.col("value") > F.col("median") * OUTLIER_FACTOR) | (F.col("value") < F.col("median") / OUTLIER_FACTOR))
