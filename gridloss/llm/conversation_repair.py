"""Repairing the structure of conversations at the least cost.

Turns are sorted over all tasks, so a conversation of any length is cut into blocks
like the rest of the table.  What a block must know of its neighbours is the cost
after it and the role before it.  Only the two conversations at a block's edges reach
into another one, so the driver joins at most two small matrices for each task.
"""

from __future__ import annotations

import hashlib
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.llm.corpus import saved
from gridloss.llm.least_edits import ASSISTANT, CUT_OFF, DELETED, END, INSERTED, LETTERS, START, SYSTEM, USER, Turns, costs, least_edits
from gridloss.llm.merkle import record_digest
from gridloss.llm.order import in_order

_SPACE = " \t\n\x0b\f\r"
_FAULTS = ["blank", "duplicate", "truncated"]
_COST = {"D": DELETED, "I": INSERTED, "K": 0, "R": 1}


def _facts(turns: DataFrame) -> DataFrame:
    """For each sorted turn its role's code and its first fault, without the text."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    seen = F.rtrim("text", F.lit(_SPACE))
    rows = turns.select(
        "place",
        "block",
        F.xxhash64("conv_id").alias("conversation"),
        role.alias("role"),
        (seen == "").alias("blank"),
        (~F.substring(seen, -1, 1).isin(".", "!", "?")).alias("truncated"),
        record_digest("conv_id", "role", "text").alias("content"),
    )
    again = rows.groupBy("content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    duplicate = F.col("place") > F.col("first")
    fault = F.when(F.col("blank"), 0).when(duplicate, 1).when(F.col("truncated"), 2).otherwise(-1)
    found = rows.join(again, "content", "left")
    return saved(found.select("place", "block", "conversation", F.col("role").cast("long").alias("role"), fault.cast("long").alias("fault")), "turn-facts")


def _turns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Turns]:
    """A block's places, faults, conversations and turns in order."""
    place, conversation, role, fault = (table[c].to_numpy() for c in ("place", "conversation", "role", "fault"))
    order = np.argsort(place)
    conversation, role, fault = conversation[order], role[order], fault[order]
    begins = np.flatnonzero(np.append(True, conversation[1:] != conversation[:-1]))
    turns = Turns(role, (fault == 0) | (fault == 1), fault == 2, np.append(begins, len(order)))
    return place[order], fault, conversation[begins], turns


def _across_blocks(facts: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, bool, int]]:
    """For each part of a conversation that spans blocks: costs after it, whether it is the last, the role before it."""
    edges = facts.groupBy("block").agg(F.min_by("conversation", "place"), F.max_by("conversation", "place"))
    shared = {a[2] for a, b in pairwise(sorted(edges.collect())) if a[2] == b[1]}
    if not shared:
        return {}
    wanted = facts.sparkSession.createDataFrame([(c,) for c in shared], "conversation long")
    parts = saved(facts.join(F.broadcast(wanted), "conversation"), "shared-conversations").groupBy("block")

    def measure(key: tuple, table: pa.Table) -> pa.Table:
        _, _, conversations, turns = _turns(table)
        whole = costs(turns)[turns.bounds[:-1]].reshape(-1, 16).tolist()
        return pa.table({"conversation": conversations, "block": [key[0].as_py()] * len(whole), "costs": pa.array(whole, pa.list_(pa.int64()))})

    measured = parts.applyInArrow(measure, "conversation long, block long, costs array<long>").collect()
    after = {}
    for _, group in groupby(sorted(measured, key=lambda r: (r.conversation, -r.block)), lambda r: r.conversation):
        rest, last = END, True
        for row in group:
            after[row.block, row.conversation] = rest, last
            rest, last = (np.reshape(row.costs, (4, 4)) + rest).min(1), False

    def follow(key: tuple, table: pa.Table) -> pa.Table:
        _, _, conversations, turns = _turns(table)
        ends, last = zip(*(after[key[0].as_py(), c] for c in conversations.tolist()))
        exits = [least_edits(turns, np.array(ends), np.array(last), np.full(len(ends), s)).exits for s in range(4)]
        exits = pa.array(np.transpose(exits).tolist(), pa.list_(pa.int64()))
        return pa.table({"conversation": conversations, "block": [key[0].as_py()] * len(ends), "exits": exits})

    followed = parts.applyInArrow(follow, "conversation long, block long, exits array<long>").collect()
    known = {}
    for _, group in groupby(sorted(followed), lambda r: r.conversation):
        role = START
        for row in group:
            known[row.block, row.conversation] = *after[row.block, row.conversation], role
            role = row.exits[role]
    return known


def repair_conversations(turns: DataFrame, tasks: int | None = None) -> DataFrame:
    """The cheapest edits after which every conversation is an optional system turn and pairs of user and assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  A null role or text counts as one space.  Turns follow each other by ``turn``, nulls first,
    and equal ones by role and text.  A turn's ``fault`` is the first of: blank (no
    text), duplicate (role and text seen earlier), truncated (doesn't end in ``.``, ``!`` or ``?``).

    Edits are K (keep, costs 0), R (give it the role of user or assistant, 1), D (delete, 2;
    required for blank and duplicate turns) and I (insert an empty turn, 5).  A
    truncated turn that stays costs 5 more.  Of equally cheap edits, those whose letters come first are taken.
    ``tasks`` sets into how many blocks the turns are cut.

    Returns one row per edit, to be read in the order of ``place`` and ``step``: ``conv_id``,
    ``turn``, ``role``, ``text`` and ``fault`` as found (null for inserted ones), ``edit``,
    ``new_role`` and ``new_text`` (null for deleted ones).
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = in_order(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], tasks)
    facts = _facts(rows)
    known = _across_blocks(facts)

    def edit(key: tuple, table: pa.Table) -> pa.Table:
        place, fault, conversations, turns = _turns(table)
        each = [known.get((key[0].as_py(), c), (END, True, START)) for c in conversations.tolist()]
        ends, last, starts = (np.array(x) for x in zip(*each))
        edits = least_edits(turns, ends, last, starts)
        columns = {"place": place[edits.turn], "step": np.arange(len(edits.turn)), "edit": LETTERS[edits.kind]}
        return pa.table(columns | {"given": edits.role, "code": fault[edits.turn]})

    edits = facts.groupBy("block").applyInArrow(edit, "place long, step long, edit string, given long, code long")
    found, inserted = edits.join(rows, "place"), F.col("edit") == "I"
    as_found = [F.when(~inserted, F.col(c)).alias(c) for c in ("turn", "role", "text")]
    fault = F.when(~inserted & (F.col("code") >= 0), F.array(*map(F.lit, _FAULTS))[F.col("code").cast("int")])
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", F.when(F.col("given") == USER, "user").otherwise("assistant"))
    text = F.when(inserted, "").when(F.col("edit") != "D", F.col("text"))
    return found.select(
        "conv_id", "place", "step", *as_found, fault.alias("fault"), "edit", role.alias("new_role"), text.alias("new_text")
    )


class _Report:
    """What is known of a conversation whose edits pass by in order."""

    def __init__(self) -> None:
        self.numbers, self.lowest, self.highest = 0, 0, None
        self.faults, self.illegal, self.cost = dict.fromkeys(_FAULTS, 0), 0, 0
        self.initial, self.letters, self.lines, self.between = None, [], hashlib.sha256(), ""

    def add(self, turn: int | None, initial: str | None, fault: str | None, letter: str, line: str | None) -> None:
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.highest is None else self.lowest
            self.highest = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        if letter != "I":
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        self.cost += _COST[letter] + CUT_OFF * (fault == "truncated" and letter != "D")
        self.letters.append(letter)
        if line is not None:
            self.lines.update((self.between + line).encode())
            self.between = "\n"

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.lines.hexdigest()


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair did, and a checksum of the result.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the least and the
    largest); how many turns were ``blank``, ``duplicate`` and ``truncated``; ``illegal``
    (neighbouring roles that may not follow each other); ``cost``; ``audit`` (the edits'
    letters) and ``repaired_sha256`` over the lines ``role:text``.

    A checksum needs its conversation in order, so a task reads the turns one after
    another.  It holds nothing of them but the letters.
    """

    names = ["conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256"]

    def summed(batches):
        now, report, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != now:
                    if report:
                        done.append((now, *report.row()))
                    now, report = conv_id, _Report()
                report.add(*edit)
            if done:
                yield _table(done, kind)
        if report:
            yield _table([(now, *report.row())], kind)

    def _table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kinds = [edits.schema["conv_id"].dataType.simpleString(), *["long"] * 6, "string", "string"]
    line = F.concat("new_role", F.lit(":"), "new_text")
    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    rows = rows.select("conv_id", F.col("turn").cast("long"), F.substring("role", 1, 1), "fault", "edit", line)
    return rows.mapInArrow(summed, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
