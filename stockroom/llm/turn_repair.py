"""Cheapest repair of conversations into an optional system turn and alternating user and assistant turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import SPACES, stage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLOCK = 512

# What a repaired conversation may hold next: after nothing yet, a system, a user or an assistant turn.
BEFORE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    BEFORE: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
COMPLETE = (BEFORE, ASSISTANT)
# Turns that repair may write itself, by the state that they lead to.
WRITTEN = {USER: "user", ASSISTANT: "assistant"}


def _written(state: int) -> int:
    """The state after a new or relabelled turn, which is never a system turn."""
    return USER if state != USER else ASSISTANT


def repair_block(
    rows: Sequence[tuple[str, str]], starts: Sequence[tuple[int, int, int]], last: bool
) -> dict[int, tuple[int, int, str]]:
    """The lightest repairs of some consecutive rows (role initial, fault), from each of several starting points.

    Items are pairs (rows used, state). A deduction joins an item with the fact of its next row, or inserts a
    turn, and gives a further item, whose value is the cost so far and the audit string of edits so far. Values only grow
    along deductions and keep their order under them, so the agenda pops every item first at its least
    value and that value is final. ``starts`` holds (cost, rank, state), ranked by what was edited before these rows.

    Returns (cost, rank of the start, audit) for each final state of the rows. In the last block that is the goal alone, under
    the key -1: a complete conversation.
    """
    agenda = [(cost, rank, "", 0, state) for cost, rank, state in starts]
    agenda.sort()
    done: set[tuple[int, int]] = set()
    final: dict[int, tuple[int, int, str]] = {}
    while agenda:
        cost, rank, audit, used, state = heappop(agenda)
        if state == -1:
            return {-1: (cost, rank, audit)}
        if (used, state) in done:
            continue
        done.add((used, state))
        if used == len(rows):
            if not last:
                final[state] = (cost, rank, audit)
                continue
            if state in COMPLETE:
                heappush(agenda, (cost, rank, audit, used, -1))
        else:
            initial, fault = rows[used]
            heappush(agenda, (cost + COSTS[DELETE], rank, audit + DELETE, used + 1, state))
            if fault not in ("blank", "duplicate"):
                extra = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                if initial in NEXT[state]:
                    heappush(agenda, (extra + COSTS[KEEP], rank, audit + KEEP, used + 1, NEXT[state][initial]))
                heappush(agenda, (extra + COSTS[REROLE], rank, audit + REROLE, used + 1, _written(state)))
        heappush(agenda, (cost + COSTS[INSERT], rank, audit + INSERT, used, _written(state)))
    return final


class Repair:
    """The lightest repair of one conversation, whose rows arrive one by one.

    Rows are solved in blocks, each from the final items of the one before, so the agenda stays small in very long
    conversations; what is kept of a solved block is one audit string for each of its few final states.
    """

    def __init__(self) -> None:
        self.rows: list[tuple[str, str]] = []
        self.starts = [(0, 0, BEFORE)]
        self.blocks: list[list[tuple[int, str]]] = []  # by rank: rank before the block, audit of the block

    def add(self, initial: str, fault: str) -> None:
        if len(self.rows) == BLOCK:
            self._solve(last=False)
        self.rows.append((initial, fault))

    def _solve(self, last: bool) -> int:
        found = repair_block(self.rows, self.starts, last)
        ranked = sorted((rank, audit, cost, state) for state, (cost, rank, audit) in found.items())
        self.blocks.append([(rank, audit) for rank, audit, _, _ in ranked])
        self.starts = [(cost, rank, state) for rank, (_, _, cost, state) in enumerate(ranked)]
        self.rows = []
        return self.starts[0][0]

    def finish(self) -> tuple[int, str]:
        """Cost and audit of the whole repair; of equally cheap ones, the audit that sorts first."""
        cost, rank, parts = self._solve(last=True), 0, []
        for block in reversed(self.blocks):
            rank, audit = block[rank]
            parts.append(audit)
        return cost, "".join(reversed(parts))


def _faults(turns: DataFrame) -> DataFrame:
    """Number the rows of each conversation and name each row's first fault."""
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "repeat"))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("repeat") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    # Both windows are served by the one shuffle on conv_id.
    return turns.repartition("conv_id").withColumn("repeat", repeat).withColumn("place", place).withColumn("fault", fault).drop("repeat")


def _conversation_edits(key, initials: list[str], repair: Repair) -> Iterator[tuple]:
    """The edits of one conversation in order: (conv_id, seq, place, edit, new_role, cost)."""
    cost, audit = repair.finish()
    place, state = 0, BEFORE
    for seq, edit in enumerate(audit):
        new_role = None
        if edit == KEEP:
            state = NEXT[state][initials[place]]
        elif edit != DELETE:
            state = _written(state)
            new_role = WRITTEN[state]
        place += edit != INSERT
        yield key, seq, None if edit == INSERT else place, edit, new_role, cost


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Group rows (conv_id, place, initial, fault), sorted by conversation and place, and repair each group."""
    key, initials, repair = None, [], None
    for batch in batches:
        for conv_id, place, initial, fault in zip(*(batch[c].tolist() for c in ("conv_id", "place", "initial", "fault"))):
            if place == 1:
                if repair:
                    yield from _conversation_edits(key, initials, repair)
                key, initials, repair = conv_id, [], Repair()
            initials.append(initial)
            repair.add(initial, fault)
    if repair:
        yield from _conversation_edits(key, initials, repair)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batched(_conversations(batches), 10_000):
        edits = pd.DataFrame(rows, columns=["conv_id", "seq", "place", "edit", "new_role", "cost"])
        yield edits.astype({"conv_id": object, "place": "Int64"})


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Repair every conversation (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn; only the first
    letter of a role counts. Keeping a row is free, relabelling it or inserting an empty turn costs 2, deleting it 3. Blank rows and
    repeats of an earlier role and text must go; a text without a closing mark costs 1 unless it is deleted. Of equally cheap
    repairs the one whose edit letters (D, I, K, R) sort first is taken.

    Returns a row per edit, in order of ``seq``: ``conv_id``, ``seq``, ``edit``, ``cost`` (of the whole conversation), ``turn`` and
    ``old_role`` of the original row (null for inserted turns), its ``fault`` (blank, duplicate, truncated or empty), and the repaired
    ``role`` and ``text``, null where the row is deleted.

    Rows are ordered by turn, nulls first, then by role and text. Null roles and texts count as one space, rows with a null
    ``conv_id`` form one conversation, exact repeats are duplicates, and an empty table gives no rows. Other columns are ignored. Texts
    never enter the search: it sees a letter and a fault per row, and its edits are joined to the texts afterwards.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = stage(_faults(turns))
    facts = rows.select(F.col("conv_id").cast("string").alias("conv_id"), "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    sorted_facts = facts.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = sorted_facts.mapInPandas(_edits, "conv_id string, seq long, place int, edit string, new_role string, cost long")
    edits = found.withColumn("conv_id", F.col("conv_id").cast(id_type)).alias("e")
    same_row = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.place") == F.col("r.place"))
    kept = F.col("edit") != DELETE
    return edits.join(rows.alias("r"), same_row, "left").select(
        "e.conv_id",
        "seq",
        "edit",
        "cost",
        "turn",
        F.col("r.role").alias("old_role"),
        "fault",
        F.when(kept, F.coalesce("new_role", "r.role")).alias("role"),
        F.when(kept, F.coalesce("r.text", F.lit(""))).alias("text"),
    )


REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its edits in order, holding no more than its edit letters."""
    columns = ["conv_id", "seq", "edit", "cost", "turn", "old_role", "fault", "role", "text"]

    def report() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()

    audit: list[str] = []
    for batch in batches:
        out = []
        turn_known = batch["turn"].notna().tolist()
        for known, (conv_id, seq, edit, row_cost, turn, old_role, fault, role, text) in zip(
            turn_known, zip(*(batch[c].tolist() for c in columns))
        ):
            if seq == 0:
                if audit:
                    out.append(report())
                key, cost, audit, digest = conv_id, row_cost, [], hashlib.sha256()
                turns, before, illegal, first = None, None, 0, True
                faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
            audit.append(edit)
            if edit != INSERT:
                faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if known:
                    turn = int(turn)
                    turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            if edit != DELETE:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "replace"))
                first = False
        yield pd.DataFrame(out, columns=[c.split()[0] for c in REPORT.split(", ")])
    if audit:
        yield pd.DataFrame([report()], columns=[c.split()[0] for c in REPORT.split(", ")])


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, repair cost, edits and a digest of the repaired text for every conversation that ``conv_ids`` lists.

    ``gaps`` counts the turn numbers missing between a conversation's first and last, ``illegal`` its neighbouring rows whose roles
    may not follow each other. Listed conversations without rows have zeros, no edits and the digest of an empty text; see
    ``repair_turns`` for the rest. Ids may repeat in ``conv_ids`` and count once.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    edits = repair_turns(conversations).withColumns({"conv_id": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")})
    found = edits.repartition("conv_id").sortWithinPartitions("conv_id", "seq").mapInPandas(_reports, REPORT)
    found = found.withColumn("conv_id", F.col("conv_id").cast(id_type)).alias("f")
    listed = conv_ids.select("conv_id").distinct().alias("l")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return listed.join(found, F.col("l.conv_id").eqNullSafe(F.col("f.conv_id")), "left").select(
        "l.conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
