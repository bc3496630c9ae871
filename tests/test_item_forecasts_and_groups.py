"""Forecasts, groups of codes, unusual quantities and turnover over time, on table data and on small made-up rows."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import forecast, graphs, history, items
from stockroom.plans import items as item_jobs
from tests.conftest import data_dir, duck
from tests.test_operators import FILES, LINES


def smallest_of_groups(links, nodes=()):
    """Union-find in plain Python."""
    parent = {n: n for link in links for n in link} | {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


def test_reachable_nodes_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    rng.shuffle(chain)
    star = [("s500", f"s{i}") for i in range(100, 400)]
    loose = [(f"r{rng.randint(0, 400)}", f"r{rng.randint(0, 400)}") for _ in range(230)]
    links = chain + star + [(a, b) for a, b in loose if a != b]
    df = spark.createDataFrame(links + links[:9] + [("x", "x"), ("y", None)], "a string, b string").repartition(4)
    got = graphs.smallest_reachable(df).collect()
    assert {r.node: r.root for r in got} == smallest_of_groups(links) and len(got) == len({r.node for r in got})
    assert graphs.smallest_reachable(df.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_material_groups_equal_union_find(spark, dataset):
    from stockroom.plans.reference_sql import _SPACED, code

    pairs = duck(data_dir(dataset)).execute(f"SELECT DISTINCT {code('code')} AS c, {_SPACED} AS d FROM stock_lines").fetchall()
    codes = {c for c, _ in pairs if c}
    groups = smallest_of_groups([(f"0{c}", f"1{d}") for c, d in pairs if c and d], [f"0{c}" for c in codes])
    expected = {c: groups[f"0{c}"][1:] for c in codes}
    sizes = {g: list(expected.values()).count(g) for g in set(expected.values())}
    got = item_jobs.material_groups(spark, data_dir(dataset)).collect()
    assert len(got) == len(codes)
    assert {(r.code, r.group_code, r.codes) for r in got} == {(c, g, sizes[g]) for c, g in expected.items()}


def test_outliers_take_the_lower_median_and_spare_the_limits(spark):
    schema = "line_id long, code string, description string, uom string, stock double, real double, outgoing double, mese_rif string"
    # Made-up quantities: the median of 2, 4, 16, 32.1 is 4; 32 and 0.5 lie on its limits.
    stock = [2.0, 4.0, 4.0, 32.0, 32.1, 0.5, 0.4, 0.0, 0.0005]
    rows = [(i, "A", None, "KG", s, 1.0 if i < 3 else 0.0, float("inf") if i == 8 else 1.0, f"M{i}") for i, s in enumerate(stock)]
    rows += [(20 + i, "", None, "KG", 10.0**i, 1.0, 1.0, f"M{i}") for i in range(6)]
    got = items.quantity_outliers(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert {(r.line_id, r.column_name, r.value, r.median) for r in got} == {
        (4, "stock", 32.1, 4.0), (6, "stock", 0.4, 4.0), (8, "outgoing", float("inf"), 1.0)
    }


def test_history_counts_a_replaced_line_once(spark):
    at = [datetime(2026, 2, 1, 23), datetime(2026, 2, 2, 1), datetime(2026, 2, 5)]
    files = spark.createDataFrame([(i, "S", "export", "f", None, None, t) for i, t in enumerate(at)], FILES)
    lines = [
        (5, 0, 1, "A", "d", "kg", "10", "10", "5", "GENNAIO"), (6, 0, 2, "B", None, "kg", "0", "0", "1", "GENNAIO"),
        (7, 1, 1, "a", "d", "kg", "9", "9", "9", "GENNAIO"), (3, 2, 1, "A", "d", "kg", "2", "2", "7", "GENNAIO"),
        (6, 2, 2, "B", None, "kg", "0", "0", "1", "GENNAIO"), (1, 9, 1, "A", "d", "kg", "1", "1", "1", "GENNAIO"),
    ]
    got = history.turnover_history(spark.createDataFrame(lines, LINES), files).orderBy("day").collect()
    assert [(r.day.day, r.lines, r.consumo_tot, r.stock_med, r.added, r.replaced) for r in got] == [
        (1, 2, 6.0, 5.0, 2, 0), (2, 2, 6.0, 5.0, 0, 0), (5, 2, 8.0, 1.0, 0, 1)
    ]


def test_forecasts_beat_the_latest_month(spark, out_dir):
    rows = item_jobs.forecast_demand(spark, data_dir("sf0.1"), out_dir=out_dir).collect()
    assert len(rows) > 200 and all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.95 * sum(abs(r.last_demand - r.actual) for r in rows)
    coming = spark.read.parquet(f"{out_dir}/demand_forecast/next_month")
    assert coming.filter("forecast IS NULL OR forecast < 0").count() == 0 and coming.count() > len(rows)


def test_forecasts_do_not_read_the_month_they_foresee(spark):
    # Made-up demands that grow, so the latest months foretell the next one best.
    grows = [[float(2**m + i) for m in range(7)] for i in range(5)]
    gaps = [[None, 4.0, None, None, 2.0, None, 8.0], [None] * 6 + [1.0], [3.0] + [None] * 6, [float("inf")] + [1.0] * 6]
    df = spark.createDataFrame([(f"C{i}", "KG", d) for i, d in enumerate(grows + gaps)], "code string, uom string, demand array<double>")
    got = {r.code: r for r in forecast.backtest(df).collect()}
    assert forecast.best_decay(df, 6) == min(forecast.DECAYS)
    assert (got["C5"].mean_demand, got["C5"].last_demand, got["C5"].actual) == (3.0, 2.0, 8.0) and not {"C6", "C7"} & set(got)
    other = df.withColumn("demand", F.concat(F.slice("demand", 1, len(config.MONTHS) - 1), F.array(F.lit(1e6))))
    assert all(r.forecast == got[r.code].forecast for r in forecast.backtest(other).collect() if r.code in got)
