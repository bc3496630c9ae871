"""Column profiling for the data dictionary.

The profile needs two passes. A global aggregate gives rows, null counts and numeric ranges.
For distinct counts, examples, top values and domain values every row is unpivoted to
``(position, value)`` and aggregated once to ``(position, value, n, first)``, where ``first``
is the smallest order value at which the value appears. Cardinality, examples (a per-column
top-5 by ``first``, which Spark limits on the map side before the shuffle), top values and
domain values all derive from that one aggregate. Unpivoting avoids the row-multiplying
``Expand`` that several distinct aggregates would plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stockroom import config
from stockroom.functions import join_values, percent
from stockroom.operators.relational import dealt

DICTIONARY_COLUMNS = [
    "position",
    "column",
    "description",
    "type",
    "unit",
    "cardinality",
    "null_n",
    "null_pct",
    "examples",
    "rule",
    "note",
    "min",
    "max",
    "top_values",
    "domain_values",
]


def type_label(t: DataType) -> str:
    """Human-readable type: integer, float, boolean, datetime or string."""
    if isinstance(t, (ByteType, ShortType, IntegerType, LongType)):
        return "integer"
    if isinstance(t, (FloatType, DoubleType, DecimalType)):
        return "float"
    if isinstance(t, BooleanType):
        return "boolean"
    if isinstance(t, (TimestampType, TimestampNTZType, DateType)):
        return "datetime"
    return "string"


def _is_ranged(t: DataType) -> bool:
    return isinstance(t, (NumericType, BooleanType))


def _is_float(t: DataType) -> bool:
    return isinstance(t, (FloatType, DoubleType))


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(columns) if columns else list(df.columns)


def profile_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column`` and its type label, from the schema."""
    cols = _columns(df, columns)
    rows = [(i, c, type_label(df.schema[c].dataType)) for i, c in enumerate(cols, start=1)]
    schema = StructType(
        [StructField("position", IntegerType()), StructField("column", StringType()), StructField("type", StringType())]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if _is_float(df.schema[c].dataType) else col.isNull()


def profile_totals(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, null count, null share and, for numeric and boolean columns, min and max.

    One global aggregate over the table, then unpivoted to one row per column.
    """
    cols = _columns(df, columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(_missing(df, c)).alias(f"_null{i}"))
        if _is_ranged(df.schema[c].dataType):
            v = F.col(c).cast("double")
            v = F.when(~F.isnan(v), v)
            aggs += [F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    totals = df.agg(*aggs)
    per_column = []
    for i, c in enumerate(cols):
        ranged = _is_ranged(df.schema[c].dataType)
        per_column.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column"),
                F.col(f"_null{i}").alias("null_n"),
                (F.col(f"_min{i}") if ranged else F.lit(None).cast("double")).alias("min"),
                (F.col(f"_max{i}") if ranged else F.lit(None).cast("double")).alias("max"),
            )
        )
    share = percent(F.col("null_n"), F.col("_rows"))
    return (
        totals.select("_rows", F.explode(F.array(*per_column)).alias("_c"))
        .select("_rows", "_c.*")
        .withColumn("null_pct", F.coalesce(share, F.lit(0.0)))
        .select("position", "column", F.col("_rows").alias("rows"), "null_n", "null_pct", "min", "max")
    )


def value_text(df: DataFrame, c: str) -> Column:
    """A value as text for distinct counting; -0.0 and 0.0 are one number."""
    t = df.schema[c].dataType
    col = F.col(c)
    if _is_float(t):
        col = F.when(F.isnan(col), F.lit(None)).when(col == 0, F.lit(0.0)).otherwise(col)
    return col if isinstance(t, StringType) else col.cast("string")


def value_frequencies(df: DataFrame, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(position, value, n, first)`` for every distinct non-null value of every column."""
    cols = _columns(df, columns)
    cells = F.explode(
        F.array(
            *[F.struct(F.lit(i).alias("position"), value_text(df, c).alias("value")) for i, c in enumerate(cols, 1)]
        )
    )
    return (
        df.select(F.col(order).alias("_order"), cells.alias("_cell"))
        .select("_order", "_cell.position", "_cell.value")
        .filter(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_order").alias("first"))
    )


def digest_frequencies(
    df: DataFrame, order: str, columns: Sequence[str] | None = None, whole: Sequence[str] = ("uom", "mese_rif"), width: int = config.EXAMPLE_WIDTH
) -> DataFrame:
    """``value_frequencies`` with values told apart by a 128-bit hash and cut to ``width`` characters, for columns of any text length.

    What is shuffled per distinct value is its hash, its beginning and two numbers, however long the texts are. The columns in
    ``whole``, whose full values the dictionary lists, keep them. Rows are dealt out by ``order`` first: most of their values are
    nearly unique, so the distinct values that a task holds follow its number of rows.
    """
    cols = _columns(df, columns)

    def cell(i: int, c: str) -> Column:
        value = value_text(df, c)
        shown = value if c in whole else F.left(value, F.lit(width))
        return F.struct(F.lit(i).alias("position"), F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(i), value).alias("h2"), shown.alias("value"))

    cells = F.explode(F.array(*[cell(i, c) for i, c in enumerate(cols, 1)]))
    rows = dealt(df.select(*dict.fromkeys([order, *cols])), order)
    found = rows.select(F.col(order).alias("_order"), cells.alias("_cell")).select("_order", "_cell.*").filter(F.col("value").isNotNull())
    return (
        found.groupBy("position", "h1", "h2", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_order").alias("first"))
        .select("position", "value", "n", "first")
    )


def known_first(columns: Sequence[str], known: Sequence[str] = config.STANDARD_COLUMNS) -> list[str]:
    """Column names with the known ones first, in their own order, and the others behind them as they come."""
    return [c for c in known if c in columns] + [c for c in columns if c not in known]


def profile_cardinality(freq: DataFrame) -> DataFrame:
    """Distinct non-null values per column position."""
    return freq.groupBy("position").agg(F.count(F.lit(1)).alias("cardinality"))


def profile_examples(freq: DataFrame, k: int = config.EXAMPLES, width: int = config.EXAMPLE_WIDTH) -> DataFrame:
    """First ``k`` distinct values per column by first appearance, each cut to ``width``, joined."""
    rank = F.row_number().over(Window.partitionBy("position").orderBy("first", "value"))
    firsts = freq.withColumn("_rank", rank).filter(F.col("_rank") <= k)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("_rank", "value"))), lambda s: s["value"])
    return firsts.groupBy("position").agg(join_values(ordered, width).alias("examples"))


def top_values(freq: DataFrame, position: int, k: int = config.TOP_VALUES) -> DataFrame:
    """The ``k`` most frequent upper-cased values of one column, count descending then value."""
    counts = (
        freq.filter(F.col("position") == position)
        .groupBy(F.upper("value").alias("value"))
        .agg(F.sum("n").alias("n"))
    )
    top = counts.orderBy(F.desc("n"), F.asc("value")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("value")))
    return top.withColumn("rank", rank.cast("int")).select("rank", "value", "n")


def domain_values(freq: DataFrame, position: int, domain: Sequence[str] = config.MONTHS) -> DataFrame:
    """Per domain value (in domain order) the rows whose upper-cased value equals it."""
    order = F.array_position(F.array(*[F.lit(m) for m in domain]), F.col("value")).cast("int")
    counts = (
        freq.filter(F.col("position") == position)
        .groupBy(F.upper("value").alias("value"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("value").isin(list(domain)))
        .select(order.alias("ordinal"), "value", "n")
    )
    return counts


def _joined_list(df: DataFrame, order: str, value: str, position: int, alias: str) -> DataFrame:
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda s: s[value])
    return df.agg(join_values(ordered).alias(alias)).select(F.lit(position).alias("position"), alias)


def data_dictionary(
    df: DataFrame,
    order: str,
    notes: DataFrame,
    columns: Sequence[str] | None = None,
    top_column: str = "uom",
    domain_column: str = "mese_rif",
    freq: DataFrame | None = None,
) -> DataFrame:
    """One row per column with type, cardinality, nulls, examples, range, top and domain values.

    ``notes`` (column_name, description, unit, rule) supplies the hand-written metadata; an
    unknown column gets ``''``. Top values are given for ``top_column`` and domain values for
    ``domain_column`` when those are profiled; other rows have null there. ``freq`` may pass
    in ``value_frequencies`` already computed (for example staged as files), since four parts
    of the dictionary read it.
    """
    cols = _columns(df, columns)
    types = profile_types(df, cols)
    totals = profile_totals(df, cols)
    freq = freq if freq is not None else value_frequencies(df, order, cols)
    out = (
        types.join(totals.drop("column"), "position", "left")
        .join(profile_cardinality(freq), "position", "left")
        .join(profile_examples(freq), "position", "left")
    )
    if top_column in cols:
        pos = cols.index(top_column) + 1
        out = out.join(_joined_list(top_values(freq, pos), "rank", "value", pos, "top_values"), "position", "left")
    else:
        out = out.withColumn("top_values", F.lit(None).cast("string"))
    if domain_column in cols:
        pos = cols.index(domain_column) + 1
        out = out.join(
            _joined_list(domain_values(freq, pos), "ordinal", "value", pos, "domain_values"), "position", "left"
        )
    else:
        out = out.withColumn("domain_values", F.lit(None).cast("string"))
    meta = notes.select(
        F.col("column_name").alias("column"),
        F.col("description"),
        F.col("unit"),
        F.col("rule"),
    )
    return (
        out.join(meta, "column", "left")
        .select(
            F.col("position").cast("int"),
            "column",
            F.coalesce("description", F.lit("")).alias("description"),
            "type",
            F.coalesce("unit", F.lit("")).alias("unit"),
            F.coalesce("cardinality", F.lit(0)).cast("bigint").alias("cardinality"),
            F.col("null_n").cast("bigint"),
            "null_pct",
            F.coalesce("examples", F.lit("")).alias("examples"),
            F.coalesce("rule", F.lit("")).alias("rule"),
            F.lit("").alias("note"),
            "min",
            "max",
            "top_values",
            "domain_values",
        )
        .orderBy("position")
    )
