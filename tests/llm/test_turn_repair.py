"""Conversation repair against exhaustive search. All conversations here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from stockroom.llm import turn_repair
from stockroom.llm.turn_repair import Repair, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"
SOUND = re.compile(r"(s?(ua)+)?")
EMPTY = hashlib.sha256(b"").hexdigest()


def fault_of(role, text, seen):
    said = text.rstrip(" \t\n\x0b\x0c\r")
    if not said:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if said[-1] in ".!?" else "truncated"


def by_search(rows):
    """Cheapest (cost, edits, roles) by trying every edit of every row with up to two inserted turns before each and at the end."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    options = []
    for initial, fault in rows:
        edits = [("D", "", 3)]
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            edits += [("K", initial, extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        options += [inserts, edits]
    for choice in product(*options, inserts):
        cost, audit, roles = 0, "", ""
        for edit in choice:
            if isinstance(edit, str):
                cost, audit, roles = cost + 2 * len(edit), audit + "I" * len(edit), roles + edit
            else:
                cost, audit, roles = cost + edit[2], audit + edit[0], roles + edit[1]
        if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
            best = cost, audit
    return best


def test_lightest_repair_equals_exhaustive_search(monkeypatch):
    rng = random.Random(5)
    for block in (512, 1, 2):
        monkeypatch.setattr(turn_repair, "BLOCK", block)
        for _ in range(60):
            rows = [(rng.choice("suuaax "), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(1, 3))]
            repair = Repair()
            for row in rows:
                repair.add(*row)
            assert repair.finish() == by_search(rows), rows


def test_blocks_change_no_repair(monkeypatch):
    rng = random.Random(6)
    for _ in range(30):
        rows = [(rng.choice("suuaax"), rng.choice(["", "", "truncated", "blank"])) for _ in range(rng.randint(5, 60))]
        found = []
        for block in (1000, 7, 1):
            monkeypatch.setattr(turn_repair, "BLOCK", block)
            repair = Repair()
            for row in rows:
                repair.add(*row)
            found.append(repair.finish())
        assert found[0] == found[1] == found[2]


def report_of(rows):
    """The expected report of one conversation, in plain Python; rows are (turn, role, text)."""
    if not rows:
        return (0, 0, 0, 0, 0, 0, "", EMPTY)
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, facts = set(), []
    for _, role, text in rows:
        facts.append((role[:1], fault_of(role, text, seen)))
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [f for _, f in facts]
    pairs = [a[0] + b[0] for a, b in zip(facts, facts[1:])]
    repair = Repair()
    for fact in facts:
        repair.add(*fact)
    cost, audit = repair.finish()
    lines, at, last = [], 0, ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else rows[at]
        at += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def test_report_equals_plain_python(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "cut off", "", "  \n", None, "Où?\n", "long " * 50_000 + "end."]
    conversations = {i: [] for i in [*range(40), None, 2**60 + 1]}
    for rows in conversations.values():
        for _ in range(rng.randint(0, 12)):
            rows.append((rng.choice([None, *range(8), 2**40]), rng.choice(["system", "user", "user", "assistant", "assistant", None, "", "tool"]), rng.choice(texts[:7])))
    conversations[3].append((4, "user", texts[7]))
    table = [(i, *row, "x", "y") for i, rows in conversations.items() for row in rows]
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(df, ids).collect()}
    assert got == {i: report_of(rows) for i, rows in conversations.items()}


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hi there.", "", ""), (1, 1, "user", "Again.", "", ""), (1, 2, "assistant", "Sure.", "", "")]
    got = repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("seq").collect()
    assert [(r.edit, r.role, r.text) for r in got] == [
        ("K", "user", "Hi there."), ("I", "assistant", ""), ("K", "user", "Again."), ("K", "assistant", "Sure."),
    ]
    assert {r.cost for r in got} == {2}
    assert repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation(spark):
    df = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"),
    )
    row = repair_report(df, df).first()
    assert row.audit == "K" * 30_000 and (row.cost, row.gaps) == (0, 0)
