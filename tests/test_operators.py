"""Operators on small rows built in the test, with the odd cases each rule is about."""

from pyspark.sql import functions as F

from stockroom import config
from stockroom.operators import cleaning, coverage, files, kpi, profile

LINES = "line_id long, file_id long, row_no int, code string, description string, uom string, stock string, real string, outgoing string, mese_rif string"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_keep_first_nulls_equal_and_smallest_line_wins(spark):
    df = lines(
        spark,
        [
            (5, 1, 1, "sl-01", "Bolt", "kg", "10", "2", "1", "GENNAIO"),
            (3, 1, 2, "SL01", "Bolt", "KG", "-4", "n/d", "3", "GENNAIO"),
            (3, 1, 2, "SL01", "Bolt", "KG", "-4", "n/d", "3", "GENNAIO"),  # an exact repeat
            (7, 2, 1, None, None, None, None, None, None, None),
            (8, 2, 2, "nan", None, "pz", "1", "1", "1", None),
            (9, 2, 3, "SL01", "Bolt", "kg", "1", "1", "1", "FEBBRAIO"),
        ],
    )
    clean = {r["line_id"]: r for r in cleaning.clean_stock(df).collect()}
    assert sorted(clean) == [3, 7, 9]
    assert (clean[3]["stock"], clean[3]["real"], clean[3]["outgoing"], clean[3]["uom"]) == (0.0, 0.0, 3.0, "KG")
    assert clean[7]["uom"] == "KG" and clean[7]["code"] is None
    dropped = sorted((r["line_id"], r["kept_line_id"]) for r in cleaning.dropped_rows(df).collect())
    assert dropped == [(3, 3), (5, 3), (8, 7)]


def measures(spark, rows):
    df = spark.createDataFrame(rows, "line_id long, code string, stock double, real double, outgoing double, mese_rif string")
    return kpi.line_measures(df)


def test_rotation_edges_and_stock_classes(spark):
    m = measures(
        spark,
        [
            (1, "LOW", 10.0, 10.0, 2.0, "GENNAIO"),  # rate 0.2: BASSA
            (2, "ONE", 5.0, 5.0, 5.0, "GENNAIO"),  # rate 1: MEDIA
            (3, "TINY", 1.975422e-11, 0.0, 1.975422e-11, "GENNAIO"),  # rate 2: ALTA, no tolerance
            (4, "NOSTOCK", 0.0, 0.0, 4.0, "GENNAIO"),  # demand without stock: NULLA, understock
            (5, "IDLE", 0.0, 0.0, 0.0, " gennaio\t"),  # zero stock, zero demand: optimal
            (6, "EDGE", 8.0, 0.0, 8.0, "FEBBRAIO"),  # mean stock equals safety: optimal
            (7, "OVER", 3.0, 3.0, 0.0, "FEBBRAIO"),  # stock without demand: overstock
            (8, "GONE", 3.0, 3.0, 3.0, "MARZO"),  # not a reporting month
            (9, None, 100.0, 100.0, 0.0, "FEBBRAIO"),  # no code: counts in months, not in items
        ],
    )
    items = kpi.item_demand(m)
    rot = {r["code"]: r["classe_rot"] for r in kpi.item_rotation(items).collect()}
    assert rot == {"LOW": "BASSA", "ONE": "MEDIA", "TINY": "ALTA", "NOSTOCK": "NULLA", "IDLE": "NULLA", "EDGE": "ALTA", "OVER": "NULLA"}
    level = {r["code"]: r["classe"] for r in kpi.stock_level_class(items).collect()}
    assert level["NOSTOCK"] == config.UNDERSTOCK
    assert level["IDLE"] == config.OPTIMAL and level["EDGE"] == config.OPTIMAL
    assert level["OVER"] == config.OVERSTOCK
    dist = {r["classe_rot"]: (r["ordine"], r["conteggio"]) for r in kpi.rotation_distribution(kpi.item_rotation(items)).collect()}
    assert dist == {"ALTA": (1, 2), "MEDIA": (2, 1), "BASSA": (3, 1), "NULLA": (4, 3)}
    monthly = {r["mese_rif"]: r for r in kpi.monthly_turnover(m).collect()}
    assert set(monthly) == {"GENNAIO", "FEBBRAIO"}
    assert monthly["FEBBRAIO"]["consumo_tot"] == 8.0
    assert abs(monthly["FEBBRAIO"]["stock_med"] - (4.0 + 3.0 + 100.0) / 3) < 1e-12


def test_dio_is_null_without_turnover(spark):
    m = measures(spark, [(1, "A", 0.0, 0.0, 5.0, "GENNAIO"), (2, "B", 4.0, 4.0, 0.0, "FEBBRAIO"), (3, "C", 4.0, 4.0, 2.0, "APRILE")])
    monthly = {r["mese_rif"]: r for r in kpi.monthly_turnover(m).collect()}
    assert monthly["GENNAIO"]["turnover_m"] == 0.0 and monthly["GENNAIO"]["DIO"] is None
    assert monthly["FEBBRAIO"]["DIO"] is None
    assert monthly["APRILE"]["mese_n"] == 3 and abs(monthly["APRILE"]["DIO"] - 365 / 6) < 1e-9
    mean = kpi.mean_dio(kpi.monthly_turnover(m)).first()
    assert mean["months_used"] == 1


FILES = "file_id long, site string, stage string, file_name string, period string, headers array<string>, received_at timestamp"


def test_missing_and_repeated_months(spark):
    f = spark.createDataFrame(
        [
            (1, "A", "export", "a1.csv", "gennaio ", [], None),
            (2, "A", "original", "a2.xlsx", "FEBBRAIO", [], None),
            (3, "A", "prepared", "a3.xlsx", "APRILE", [], None),
            (4, "A", "export", "a4_rev2.csv", "Gennaio", [], None),
            (5, "B", "original", "b1.xlsx", "MARZO", [], None),
        ],
        FILES,
    )
    gaps = {(r["site"], r["mese_rif"]) for r in files.missing_months(f).collect()}
    assert ("A", "FEBBRAIO") in gaps and ("A", "GENNAIO") not in gaps and ("A", "APRILE") not in gaps
    assert {m for s, m in gaps if s == "B"} == set(config.MONTHS)
    rep = files.repeated_months(f).collect()
    assert [(r["site"], r["month"], r["files"], r["file_ids"]) for r in rep] == [("A", "GENNAIO", 2, [1, 4])]


def test_month_coverage_by_site_fills_all_months(spark):
    clean = spark.createDataFrame(
        [("S1", "A", "GENNAIO"), ("S1", "", "GENNAIO"), ("S1", None, "GENNAIO"), ("S2", "B", "Luglio")],
        "site string, code string, mese_rif string",
    )
    rows = {(r["site"], r["mese"]): (r["righe"], r["codici_unici"]) for r in coverage.month_coverage_by(clean, ["site"]).collect()}
    assert len(rows) == 14
    assert rows[("S1", "GENNAIO")] == (3, 2) and rows[("S2", "LUGLIO")] == (0, 0)


def test_global_rank_is_consecutive_across_partitions(spark):
    from stockroom.operators.relational import global_rank

    n = 300_000
    df = spark.range(0, n).select((F.col("id") * 7919 % n).alias("v"), F.hex("id").alias("other")).repartition(13)
    ranked = global_rank(df, [F.desc("v")])
    assert ranked.filter(F.col("rank") != n - F.col("v")).count() == 0
    assert ranked.count() == n


def test_shares_half_way_round_to_even(spark):
    from stockroom.functions import percent

    df = spark.createDataFrame([(23, 160), (49, 160), (1, 3), (0, 0)], "part int, total int")
    assert [r[0] for r in df.select(percent(F.col("part"), F.col("total"))).collect()] == [14.38, 30.62, 33.33, None]


def test_long_texts_are_profiled_by_hash_and_beginning(spark):
    rows = [(i, "x" * 5000 + str(i % 3), "kg" * 20) for i in range(30)] + [(30, None, None), (31, "", "KG" * 20)]
    df = spark.createDataFrame(rows, "line_id long, note string, uom string")
    freq = profile.digest_frequencies(df, "line_id", profile.known_first(df.columns))
    got = sorted((r.position, r.value, r.n, r.first) for r in freq.collect())
    # The unit comes first and keeps its whole text; three long notes differ only behind what is shown of them.
    assert got == sorted(
        [(1, "KG" * 20, 1, 31), (1, "kg" * 20, 30, 0), *[(2, str(i), 1, i) for i in range(32)], (3, "", 1, 31), *[(3, "x" * 25, 10, i) for i in range(3)]]
    )
