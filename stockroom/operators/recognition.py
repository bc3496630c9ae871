"""Recognise what the columns of a sheet hold by their cells.

Every cell is reduced to a shape: the size and sign of a number, or how many letters, digits, gaps and other characters a text
has. The shares of shapes in a column are then compared with those in each standard column of the exported lines. There are
only some hundred shapes, so a table of any size is reduced to small counts where its rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import config
from stockroom.functions import clean_label, parse_number
from stockroom.operators.sheets import header_positions, trimmed_names

# Least likeness, from 0 (no shape in common) to 1 (equal shares), at which a column is taken for a standard column.
LEAST_LIKENESS = 0.6
# Counts of letters, digits, words and other characters in a text above which its shape doesn't tell them apart.
MANY = 4


def shape(label: Column) -> Column:
    """The shape of a trimmed, upper-cased cell; blank cells have none."""
    number = parse_number(label)
    size = F.when(number == 0, "zero").otherwise(F.concat(F.when(number < 0, "-").otherwise(""), F.floor(F.log10(F.abs(number))).cast("string")))
    kinds = [F.least(F.regexp_count(label, F.lit(kind)), F.lit(MANY)) for kind in (r"\p{L}", "[0-9]", r"\s+", r"[^\p{L}0-9\s]")]
    text = F.concat_ws(" ", *[k.cast("string") for k in kinds])
    return F.when(label != "", F.when(number.isNotNull(), F.coalesce(size, F.lit("endless"))).otherwise(text))


def _shares(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per column (``by``) the share of each shape, as a map, and a mark of its cells that doesn't depend on the column's place."""
    shaped = cells.withColumn("label", clean_label(F.col("cell"))).withColumn("shape", shape(F.col("label"))).filter(F.col("shape").isNotNull())
    counts = shaped.groupBy(*by, "shape").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row", "label")).alias("mark"))
    columns = counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("shape", "n"))).alias("counts"), F.bit_xor("mark").alias("mark"))
    total = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda a, n: a + n)
    return columns.withColumn("total", total).select(*by, F.transform_values("counts", lambda _, n: n / F.col("total")).alias("shares"), "mark")


def _likeness(a: Column, b: Column) -> Column:
    """Sum over shapes of the root of both shares' product."""
    common = F.map_zip_with(a, b, lambda _, x, y: F.sqrt(F.coalesce(x, F.lit(0.0)) * F.coalesce(y, F.lit(0.0))))
    return F.aggregate(F.array_sort(F.map_values(common)), F.lit(0.0), lambda total, x: total + x)


def propose_columns(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file with text in its cells a map ``proposed`` from standard columns to the positions whose cells look most like them.

    The likeliest pair of column and target is taken first, then the next one whose column and target are both free. Headers
    and the order of columns play no part: of equally likely columns, a hash of their cells decides.
    """
    known = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("cell")) for t in config.SHEET_TARGETS]))
    model = _shares(lines.select(F.lit(0).alias("row"), known.alias("k")).select("row", "k.*"), ["target"])
    cells = rows.select("file_id", F.col("row_no").alias("row"), F.posexplode("cells").alias("at", "cell"))
    columns = _shares(cells.withColumn("position", F.col("at") + 1), ["file_id", "position"])

    # One row per standard column, so it is broadcast.
    usual = F.broadcast(model.select("target", F.col("shares").alias("usual")))
    tried = columns.withColumn("target", F.explode(F.array(*[F.lit(t) for t in config.SHEET_TARGETS])))
    pairs = tried.join(usual, "target").withColumn("likeness", _likeness(F.col("shares"), F.col("usual")))
    pair = F.struct((-F.col("likeness")).alias("unlike"), "mark", "target", "position")
    ranked = pairs.filter(F.col("likeness") >= LEAST_LIKENESS).groupBy("file_id").agg(F.sort_array(F.collect_list(pair)).alias("pairs"))

    def take(taken: Column, p: Column) -> Column:
        free = ~F.exists(taken, lambda t: (t["target"] == p["target"]) | (t["position"] == p["position"]))
        return F.when(free, F.array_append(taken, F.struct(p["target"].alias("target"), p["position"].alias("position")))).otherwise(taken)

    nothing = F.array().cast("array<struct<target:string,position:int>>")
    return ranked.select("file_id", F.map_from_entries(F.aggregate("pairs", nothing, take)).alias("proposed"))


def recovered_positions(files: DataFrame, rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and standard column the position that its headers name, whether by an exact alias, and the one that its cells propose."""
    placed = header_positions(files).withColumn("_names", trimmed_names())
    known = placed.join(propose_columns(rows, lines), "file_id", "left")

    def target(t: str) -> Column:
        position = F.col(f"{t}_pos")
        exact = F.coalesce(F.try_element_at("_names", position).isin(config.HEADER_ALIASES[t]), F.lit(False))
        proposed = F.try_element_at("proposed", F.lit(t))
        return F.struct(F.lit(t).alias("target"), position.alias("position"), exact.alias("exact"), proposed.alias("proposed"))

    return known.select("file_id", F.explode(F.array(*[target(t) for t in config.SHEET_TARGETS])).alias("t")).select("file_id", "t.*")
