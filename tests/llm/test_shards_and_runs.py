"""Balanced shards and periodic runs against plain Python versions, on texts made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import periodic_runs
from stockroom.llm.periodic_runs import find_runs, run_report
from stockroom.llm.shards import RECORD_BYTES, balanced_shards

SCHEMA = "doc_id long, text string, size long, part string"


def docs(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "x") for i, text in rows], SCHEMA)


def test_shards_follow_the_ids_and_balance_bytes(spark):
    rng = random.Random(1)
    # A third of the rows share an id, some have none, and one text is longer than a shard.
    rows = [(rng.choice([None, 5, rng.randrange(2000)]), "é" * rng.randrange(60)) for _ in range(3000)]
    rows += [(40, None), (41, ""), (1000, "long " * 4000)]
    got = balanced_shards(docs(spark, rows).repartition(6), 10).collect()
    key = lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])
    size = lambda text: len((text or "").encode()) + RECORD_BYTES
    expected = [(i, size(text), zlib.crc32((text or "").encode())) for i, text in rows]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=key) == sorted(expected, key=key)
    share, largest = sum(e[1] for e in expected) / 10, max(e[1] for e in expected)
    last = -1
    for shard in range(10):
        members = sorted((r for r in got if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in members] == list(range(len(members)))
        assert abs(sum(r.size for r in members) - share) <= largest
        ids = [-1 if r.doc_id is None else r.doc_id for r in members]
        assert ids == sorted(ids) and (not ids or ids[0] >= last)
        last = ids[-1] if ids else last
    assert balanced_shards(docs(spark, []), 10).count() == 0


def plain_runs(words, least=24):
    """Every maximal stretch of three periods or more, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def patchwork(rng):
    words = []
    while len(words) < rng.choice([0, 10, 60, 300]):
        size = rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 30, 40])
        piece = [rng.randint(0, rng.choice([1, 2, 5, 50])) for _ in range(size)]
        words += (piece * 7)[: rng.randint(1, 6 * size)]
    return words


def test_transforms_undo_each_other():
    columns = np.random.default_rng(0).integers(0, periodic_runs.PRIME, (64, 5)).astype(np.uint64)
    back = periodic_runs._invert(periodic_runs._transform(columns.copy()))
    assert (back == columns * 64 % periodic_runs.PRIME).all()


@pytest.mark.parametrize("cells", [1 << 16, 64])
def test_runs_equal_brute_force(monkeypatch, cells):
    monkeypatch.setattr(periodic_runs, "CELLS", cells)
    rng = random.Random(cells)
    for _ in range(150):
        texts = [patchwork(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0, *map(len, texts)])
        words = np.array(sum(texts, []), dtype=np.int64)
        expected = [(start + int(at), *rest) for at, text in zip(bounds, texts) for start, *rest in plain_runs(text)]
        assert find_runs(words, bounds) == sorted(expected)


def test_run_report(spark):
    phrase = "one two three"
    texts = [" ".join([phrase] * 8), f"before {' '.join([phrase] * 20)} one after", "a\tb\n" * 12, None, "", " \n", "x " * 23, "y " * 200_000]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    report = run_report(docs(spark, rows)).collect()
    assert len(report) == len(rows)
    got = {r.doc_id: r for r in report}
    assert (got[0].n_runs, got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (1, 0, 24, 3, 8000)
    assert got[None][1:] == got[0][1:]
    assert (got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (1, 61, 3, 20333)
    assert (got[2].length, got[2].period) == (24, 2) and (got[7].length, got[7].period) == (200_000, 1)
    assert all(got[i].n_runs == 0 and got[i].start is None and got[i].exponent_milli is None for i in (3, 4, 5, 6))
    kept = {r.doc_id: r.collapsed for r in periodic_runs.periodic_runs(docs(spark, rows).filter(F.col("doc_id") > 0)).collect()}
    assert kept[1] == f"before {phrase} after" and kept[2] == "a b" and kept[3] == "" and kept[6] == " ".join("x" * 23)
    assert run_report(docs(spark, [])).count() == 0
