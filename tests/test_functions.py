"""Scalar rules on hand-written values: numbers, codes, units, months, shares and ratios."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.functions import (
    clean_code,
    clean_label,
    clean_unit,
    guarded_ratio,
    percent,
    period_ordinal,
    to_quantity,
    trim_ws,
)


def values(spark, column_fn, items, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(column_fn(F.col("v"))).collect()]


NUMBERS = {
    " 12 ": 12.0,
    "1e3": 1000.0,
    ".5": 0.5,
    "5.": 5.0,
    "-3": -3.0,
    "+4.25": 4.25,
    "3.694822e-15": 3.694822e-15,
    "12.0": 12.0,
    "007": 7.0,
    "\t7 ": 7.0,
    "1E-2": 0.01,
    "inf": math.inf,
    "-Infinity": -math.inf,
}
NOT_NUMBERS = ["NaN", "nan", "1,5", "1d", "1f", "0x1p3", "1_000", "12 pz", "n/d", "n.d.", "--", "?", "", "   ", "1e", "e3", "."]


def test_to_quantity_accepts_decimal_and_exponent_forms(spark):
    got = values(spark, to_quantity, list(NUMBERS))
    assert got == list(NUMBERS.values())


def test_to_quantity_rejects_everything_else(spark):
    assert values(spark, to_quantity, NOT_NUMBERS + [None]) == [None] * (len(NOT_NUMBERS) + 1)


def test_trim_removes_tabs_and_no_break_spaces(spark):
    got = values(spark, trim_ws, ["\tpz", "kg ", "　mt ", " a b ", "", None])
    assert got == ["pz", "kg", "mt", "a b", "", None]


def test_clean_code(spark):
    raw = [" sl-01 ", "càb", "n.a.n", "NaN", "nan", "--", None, "SL4I6HZ°", "ab_c/1.2", "Ø12"]
    assert values(spark, clean_code, raw) == ["SL01", "CB", None, None, None, "", None, "SL4I6HZ", "ABC12", "12"]


def test_clean_unit(spark):
    raw = [" kg ", "Pagina", "pages", "PAGES", "nan", "", None, "pz.", "conf", "\tpz", " mt", "Kg"]
    assert values(spark, clean_unit, raw) == ["KG", "KG", "KG", "KG", "KG", "KG", "KG", "PZ.", "CONF", "PZ", "MT", "KG"]


def test_month_labels_and_ordinals(spark):
    labels = values(spark, clean_label, [" aprile\t", "Luglio", "MARZO", None])
    assert labels == ["APRILE", "LUGLIO", "MARZO", None]
    ordinals = values(spark, period_ordinal, ["GENNAIO", "APRILE", "AGOSTO", "MARZO", None])
    assert ordinals == [1, 3, 7, None, None]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 800), (3, 800), (1, 3), (2, 3), (0, 0)], "p long, t long")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("t"))).collect()]
    assert got == [0.12, 0.38, 33.33, 66.67, None]


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(6.0, 3.0), (6.0, 0.0), (6.0, -2.0), (6.0, None)], "n double, d double")
    got = [r[0] for r in df.select(guarded_ratio(F.col("n"), F.col("d"), 0.0)).collect()]
    assert got == [2.0, 0.0, 0.0, 0.0]
    got = [r[0] for r in df.select(guarded_ratio(F.col("n"), F.col("d"), None)).collect()]
    assert got == [2.0, None, None, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="aàbB -_./°0123nNØ\t", max_size=8), min_size=1, max_size=30))
def test_clean_code_is_idempotent(spark, raw):
    once = values(spark, clean_code, raw)
    twice = values(spark, clean_code, once)
    assert once == twice
    assert all(c is None or (c.isascii() and c.isalnum() or c == "") for c in once)


@pytest.mark.parametrize("text", ["1.5", "-0.25", "1e-15", ".75"])
def test_parsed_numbers_match_python(spark, text):
    assert values(spark, to_quantity, [text]) == [float(text)]
