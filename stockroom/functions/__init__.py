"""Column -> Column expression builders. All of them are native Spark expressions."""

from stockroom.functions.numbers import (
    NUMBER_PATTERN,
    as_number,
    clamp_and_fill,
    guarded_ratio,
    parse_number,
    parsed_columns,
    percent,
    to_quantity,
)
from stockroom.functions.text import (
    TRIM_PATTERN,
    WHITESPACE,
    WHITESPACE_CHARS,
    clean_code,
    clean_label,
    clean_unit,
    join_values,
    standard_unit,
    period_ordinal,
    single_spaced,
    trim_ws,
)

__all__ = [
    "NUMBER_PATTERN",
    "TRIM_PATTERN",
    "WHITESPACE",
    "WHITESPACE_CHARS",
    "as_number",
    "clamp_and_fill",
    "clean_code",
    "clean_label",
    "clean_unit",
    "standard_unit",
    "guarded_ratio",
    "parse_number",
    "parsed_columns",
    "join_values",
    "percent",
    "period_ordinal",
    "single_spaced",
    "to_quantity",
    "trim_ws",
]
