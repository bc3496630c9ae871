"""Properties of cleaning and the KPIs on generated dirty stock lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import cleaning, kpi
from tests.test_operators import LINES

CODES = [" sl-01 ", "SL01", "sl_01", "càb", "--", "nan", None, "SLVARIE", "sl.varie", "AB°1"]
DESCRIPTIONS = ["Bolt", "BOLT", "Bolt  M8", None, "Ø12 tube"]
UNITS = ["kg", " KG", "\tpz", "Pagina", "PAGES", "nan", "", None, "pz.", "conf"]
QUANTITIES = ["10", " 12 ", "-3", "1e3", ".5", "5.", "1,5", "n/d", "NaN", "", None, "0", "1d", "3.694822e-15"]
MONTHS = ["GENNAIO", "gennaio ", "Luglio", "MARZO", "AGOSTO", None, "APRILE\t"]

line = st.tuples(
    st.integers(1, 4),
    st.sampled_from(CODES),
    st.sampled_from(DESCRIPTIONS),
    st.sampled_from(UNITS),
    st.sampled_from(QUANTITIES),
    st.sampled_from(QUANTITIES),
    st.sampled_from(QUANTITIES),
    st.sampled_from(MONTHS),
)


def frame(spark, rows, repeats):
    out = []
    for i, (f, c, d, u, s, r, o, m) in enumerate(rows):
        row = (i * 3 + 1, f, i, c, d, u, s, r, o, m)
        out.append(row)
        if i in repeats:
            out.append(row)
    return spark.createDataFrame(out, LINES)


def collected(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40), st.sets(st.integers(0, 39), max_size=5))
def test_clean_table_properties(spark, rows, repeats):
    lines = frame(spark, rows, repeats)
    clean = cleaning.clean_stock(lines)
    got = collected(clean)
    keys = [(r[2], r[3], r[8]) for r in got]
    assert len(keys) == len(set(keys))
    assert all(r[q] is not None and r[q] >= 0 for r in got for q in (5, 6, 7))
    assert all(r[4] is not None for r in got)
    assert collected(cleaning.clean_stock(clean)) == got
    assert collected(cleaning.clean_stock(lines.repartition(5))) == got
    assert cleaning.dropped_rows(lines).count() == lines.count() - len(got)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_class_counts_add_up_to_items(spark, rows):
    clean = cleaning.blank_code_as_null(cleaning.clean_stock(frame(spark, rows, set())))
    measures = kpi.line_measures(clean)
    items = kpi.item_demand(measures)
    codes = measures.filter(F.col("code").isNotNull()).select("code").distinct().count()
    levels = kpi.class_distribution(kpi.stock_level_class(items), "classe").collect()
    assert sum(r["conteggio"] for r in levels) == codes
    assert {r["classe"] for r in levels} <= {config.UNDERSTOCK, config.OVERSTOCK, config.OPTIMAL}
    rotation = kpi.rotation_distribution(kpi.item_rotation(items)).collect()
    assert [r["classe_rot"] for r in sorted(rotation, key=lambda r: r["ordine"])] == config.ROTATION_CLASSES
    assert sum(r["conteggio"] for r in rotation) == codes
    if codes:
        assert abs(sum(r["percentuale"] for r in rotation) - 100) < 0.05
