"""Text normalization: trimming, codes, units and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom import config

# Characters that count as white space when trimming: tab to carriage return, the file, group,
# record and unit separators, space, NEL, no-break space and the Unicode space characters.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class, valid in Java and RE2.
WHITESPACE = (
    r"\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
TRIM_PATTERN = rf"^[{WHITESPACE}]+|[{WHITESPACE}]+$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHITESPACE_CODES = sorted({ord(ch) for ch in WHITESPACE_CHARS})


def trim_ws(c: Column | str) -> Column:
    """Remove outer white space, tabs and no-break spaces included (plain ``trim`` keeps those).

    A character-set trim, run only when the first or last character is white space, so most
    values cost two code-point lookups and no regular expression. Pass a column reference:
    the argument is read several times.
    """
    c = as_column(c)
    edge = F.ascii(c).isin(_WHITESPACE_CODES) | F.ascii(F.right(c, F.lit(1))).isin(_WHITESPACE_CODES)
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def clean_label(c: Column | str) -> Column:
    """Upper-case and trim a label; null stays null."""
    return F.upper(trim_ws(as_column(c).cast("string")))


def single_spaced(c: Column | str) -> Column:
    """A label with every inner run of white space as one space."""
    return F.regexp_replace(clean_label(c), f"[{WHITESPACE}]+", " ")


def clean_code(c: Column | str) -> Column:
    """Material code: upper-cased, everything but A-Z and 0-9 removed, ``NAN`` becomes null.

    Accented letters vanish (upper-casing keeps them non-ASCII) and punctuation-only codes
    become the empty text, which is kept as a value.
    """
    stripped = F.regexp_replace(F.upper(as_column(c).cast("string")), "[^A-Z0-9]", "")
    return F.nullif(stripped, F.lit(config.MISSING_CODE))


def standard_unit(label: Column | str) -> Column:
    """Standard unit from an upper-cased, trimmed unit label: unknown spellings and null become KG."""
    u = as_column(label)
    return F.when(u.isNull() | u.isin(config.UNKNOWN_UNITS), F.lit(config.DEFAULT_UNIT)).otherwise(u)


def clean_unit(c: Column | str) -> Column:
    """Unit of measure: upper-cased and trimmed; unknown spellings and null become KG."""
    return standard_unit(clean_label(c))


def period_ordinal(c: Column | str, domain: list[str] | None = None) -> Column:
    """1-based position of a month label in the reporting months, null when not reported."""
    months = domain or config.MONTHS
    pos = F.array_position(F.array(*[F.lit(m) for m in months]), as_column(c))
    return F.when(pos > 0, pos.cast("int"))


def join_values(arr: Column, width: int | None = None, sep: str = ", ") -> Column:
    """Join an array of values with ``", "``, optionally cutting each to ``width`` characters."""
    if width is not None:
        arr = F.transform(arr, lambda x: F.substring(x, 1, width))
    return F.array_join(arr, sep)
