"""Number parsing and the guarded arithmetic of the KPI report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockroom.functions.text import as_column, trim_ws

# A decimal number: optional sign, digits with optional point and fraction or a point and
# fraction, optional exponent; or infinity, spelled inf or infinity in any case.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"


def parse_number(trimmed: Column | str) -> Column:
    """Number of an already trimmed text under the strict rule, else null.

    The pattern check comes first because Spark's cast also accepts ``1d``, ``0x1p3`` and
    ``NaN``; decimal commas, units and placeholders such as ``n/d`` are rejected. Casting
    only matching text also keeps the cast off its slow failure path.
    """
    t = as_column(trimmed)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_quantity(c: Column | str) -> Column:
    """Parse quantity text to double; anything that is not a number gives null."""
    return parse_number(trim_ws(as_column(c)))


def as_number(df: DataFrame, name: str) -> Column:
    """A column as a number: numeric columns keep their value (NaN as null), text is parsed."""
    field = df.schema[name]
    if isinstance(field.dataType, NumericType):
        c = F.col(name).cast("double")
        return F.when(~F.isnan(c), c)
    return to_quantity(F.col(name))


def parsed_columns(df: DataFrame, names: list[str], prefix: str = "_num_") -> DataFrame:
    """Add ``prefix + name`` holding each column as a number, trimming text in its own step.

    Trimming in a separate projection means the trimmed text is computed once and then read
    by both the pattern check and the cast.
    """
    texts = [n for n in names if not isinstance(df.schema[n].dataType, NumericType)]
    staged = df.withColumns({f"_trim_{n}": trim_ws(F.col(n)) for n in texts})
    parsed = {
        f"{prefix}{n}": parse_number(F.col(f"_trim_{n}")) if n in texts else as_number(df, n) for n in names
    }
    return staged.withColumns(parsed).drop(*[f"_trim_{n}" for n in texts])


def clamp_and_fill(c: Column) -> Column:
    """Negatives and nulls become 0 in one step (``greatest`` skips nulls)."""
    return F.greatest(c, F.lit(0.0))


def guarded_ratio(n: Column, d: Column, otherwise: Column | float | None = 0.0) -> Column:
    """``n / d`` when ``d > 0``, else ``otherwise`` (a null or negative divisor never divides)."""
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise).cast("double")
    return F.when(d > 0, n / d).otherwise(other)


def percent(part: Column, total: Column) -> Column:
    """Share of ``total`` in percent, rounded half to even at two decimals.

    The whole product is divided once, so a share that lies half-way stays there: 23 of 160 is
    14.375 and gives 14.38. Null when ``total`` is 0.
    """
    return F.rint(F.try_divide(part * 10000.0, total)) / 100.0
