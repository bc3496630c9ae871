"""Site balances, transfers and item jobs on small made-up rows, against plain loops."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockroom.operators import files as file_ops
from stockroom.operators import items, sites
from tests.test_operators import FILES, LINES


def plain_transfers(amounts):
    """Give each need, site by site, what the next sites with a surplus have left."""
    gifts = [[site, give] for site, give, _ in sorted(amounts) if give]
    moved = []
    for site, _, need in sorted(amounts):
        while need and gifts:
            part = min(need, gifts[0][1])
            moved.append((gifts[0][0], site, part))
            need, gifts[0][1] = need - part, gifts[0][1] - part
            if not gifts[0][1]:
                gifts.pop(0)
    return moved


def test_transfers_equal_a_plain_loop(spark):
    rng = random.Random(2)
    rows, expected = [], set()
    for item in range(60):
        amounts = []
        for site in range(rng.randint(1, 12)):
            amount = rng.randint(1, 9)
            amounts.append((f"S{site:02}", amount, None) if rng.random() < 0.5 else (f"S{site:02}", None, amount))
        rows += [(f"C{item}", "KG", s, g and float(g), n and float(n)) for s, g, n in amounts]
        expected |= {(f"C{item}", *move) for move in plain_transfers(amounts)}
    df = spark.createDataFrame(rows, "code string, uom string, site string, gives double, needs double")
    got = sites.transfers(df.repartition(5)).collect()
    assert {(r.code, r.from_site, r.to_site, r.quantity) for r in got} == expected and len(got) == len(expected)


def site_frames(spark, rows):
    """Lines (line_id, site, year, code, stock, outgoing, month), one file per site and year."""
    keys = sorted({(r[1], r[2]) for r in rows}, key=str)
    at = datetime(2026, 3, 1)
    files = spark.createDataFrame([(i, s, "export", "f.xlsx", None, None, at) for i, (s, _) in enumerate(keys)], FILES)
    years = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(keys)], "file_id long, ref_year int")
    lines = [(i, keys.index((s, y)), i, c, "d", "kg", k, k, o, m) for i, s, y, c, k, o, m in rows]
    return spark.createDataFrame(lines, LINES), files, years


def test_roll_forward_balances_and_skips_gaps(spark):
    rows = [
        (1, "A", 2026, "x-1", "10", "0", "GENNAIO"), (2, "A", 2026, "X1", "4", "2", " febbraio\t"), (3, "A", 2026, "X1", "9", "1", "APRILE"),
        (4, "A", 2026, "X1", "20", "3", "MAGGIO"), (5, "A", 2025, "X1", "7", "1", "GIUGNO"), (6, "A", 2026, "X1", "0.3", "0", "LUGLIO"),
        (7, "A", 2026, "X1", "0.1", "0.2", "AGOSTO"), (8, "A", None, "X1", "1", "1", "GIUGNO"), (9, "A", 2026, "--", "1", "1", "GIUGNO"),
        (10, "A", 2026, "X1", "999", "9", "MAGGIO"),
    ]
    lines, files, years = site_frames(spark, rows)
    found = sites.roll_forward(sites.site_lines(lines, sites.site_years(files, years), ["site", "ref_year"], ["stock", "outgoing"])).collect()
    got = {r.month: (r.opening, r.outgoing, r.closing, r.receipts, r.lost) for r in found}
    # February lost 4 pieces, May received 14; April has no month before it, and 0.1 + 0.2 is no receipt on top of 0.3.
    assert got == {"FEBBRAIO": (10, 2, 4, 0, 4), "MAGGIO": (9, 3, 20, 14, 0), "AGOSTO": (0.3, 0.2, 0.1, 0, 0)}
    assert all(abs(r.opening + r.receipts - r.outgoing - r.lost - r.closing) < 1e-9 for r in found)


def test_abc_classes_of_a_unit_that_holds_most_items(spark):
    rows = [(f"C{i:04}", "KG", 0.1) for i in range(1000)] + [("Z", "PZ", 0.0), ("Y", "MQ", 5.0), ("X", "MQ", 5.0)]
    df = spark.createDataFrame(rows, "code string, uom string, consumo double").repartition(6)
    got = {(r.uom, r.code): r for r in items.abc_classes(df).collect()}
    kg = [got["KG", f"C{i:04}"] for i in range(1000)]
    assert [r.position for r in kg] == list(range(1, 1001))
    assert "".join(r.classe for r in kg) == "A" * 800 + "B" * 150 + "C" * 50
    assert kg[799].cum_pct == pytest.approx(80) and kg[999].cum_pct == 100
    assert (got["PZ", "Z"].classe, got["PZ", "Z"].cum_pct, got["MQ", "X"].position, got["MQ", "Y"].classe) == ("C", None, 1, "A")
    assert items.abc_classes(df.limit(0)).count() == 0


def test_item_master_takes_the_commonest_values(spark):
    at = [datetime(2026, 2, 1), datetime(2026, 3, 1)]
    files = spark.createDataFrame([(i, f"S{i}", "export", "f", None, None, t) for i, t in enumerate(at)], FILES)
    texts = ["vite  M8", "VITE M8 ", "bullone", "Bullone", None, ""]
    lines = [(i, i % 2, i, "a-1" if i % 2 else "A1", t, "pz", "1", "1", "1", "X") for i, t in enumerate(texts)]
    lines += [lines[2]] * 3 + [(9, 7, 1, "A 1", None, "kg", "1", "1", "1", "X"), (10, 0, 1, "--", "x", "kg", "1", "1", "1", "X")]
    (row,) = items.item_master(spark.createDataFrame(lines, LINES), files).collect()
    # Two lines each; the smaller text wins, and the line delivered four times counts once.
    assert (row.code, row.description, row.descriptions, row.uom, row.units, row.lines, row.sites) == ("A1", "BULLONE", 2, "PZ", 2, 7, 2)
    assert (row.first_received, row.last_received) == tuple(at)


def test_delays_count_utc_dates_in_any_session(spark):
    files = spark.createDataFrame([(1, "S", "export", "f", "GENNAIO", None, None)], FILES).withColumn(
        "received_at", F.timestamp_seconds(F.lit(1770161400))  # 2026-02-03 23:30 UTC
    )
    years = spark.createDataFrame([(1, 2026)], "file_id long, ref_year int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Rome", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert file_ops.delivery_delays(files, years).first().days_late == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

