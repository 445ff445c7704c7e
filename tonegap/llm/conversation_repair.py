"""Repair of conversations whose turns are damaged, at the least cost.

A sound conversation is empty, or has pairs of a user and an assistant turn
with at most one system turn before them.  Turns may be kept, given another
role, deleted or inserted.  The cheapest edits come from dynamic programming
over the turns of a conversation, from the last to the first: for each state
that the turns before may leave, it finds the cost of the rest and the edit to
start with.  A second pass from the first turn on follows these edits.

Both passes stream through sorted partitions.  All that is carried from one
Arrow batch to the next is the state of the conversation at hand, so a giant
conversation needs no more memory than a short one.  The edits to start with
take one byte a turn and are written out with the turns between the passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegap.sinks.tables import materialize

#: Costs of an edit.  A truncated turn that is not deleted costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Edits by initial in the order in which ties are settled: delete, insert, keep, rerole.
EDITS = "DIKR"
#: What the turns so far end with: nothing, the system turn, a user turn or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a user or assistant turn must have after each state, and the state after it.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: The cost of ending in each state: what is missing is inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)

TURNS = "conv_id long, turn long, role string, text string, fault string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the first ``fault`` that applies: blank, duplicate, truncated or none.

    A duplicate has role and text of an earlier turn of its conversation, and
    a truncated turn does not end with a full stop, question or exclamation mark.
    """
    text = F.col("text")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")) > 1
    return turns.withColumn(
        "fault",
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(earlier, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise(""),
    )


@lru_cache(maxsize=100_000)
def first_edits(initial: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The cost of a turn and the rest from each state, and the edits to start with, two bits a state.

    ``after`` has the cost of the rest alone, from each state.
    """
    keep = TRUNCATED if fault == "truncated" else 0
    costs: list[dict[str, int]] = []
    for state in range(4):
        options = {"D": DELETE + after[state]}
        if fault not in ("blank", "duplicate"):
            role, then = NEXT[state]
            options["R"] = REROLE + keep + after[then]
            if initial == role[0]:
                options["K"] = keep + after[then]
            elif initial == "s" and state == EMPTY:
                options["K"] = keep + after[SYSTEM]
        costs.append(options)
    best = [min(options.values()) for options in costs]
    for _ in range(2):  # two turns may have to be inserted
        for state in range(4):
            costs[state]["I"] = INSERT + best[NEXT[state][1]]
            best[state] = min(best[state], costs[state]["I"])
    edits = 0
    for state, options in enumerate(costs):
        first = min(edit for edit, cost in options.items() if cost == best[state])
        edits |= EDITS.index(first) << 2 * state
    return tuple(best), edits


def _plan_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``edits`` to turns that come last first.  Costs are kept relative to the least, so they stay small."""
    current, after = None, AT_END
    for batch in batches:
        edits = []
        for conv_id, role, fault in zip(batch.conv_id, batch.role, batch.fault, strict=True):
            if conv_id != current:
                current, after = conv_id, AT_END
            after, first = first_edits(role[:1], fault, after)
            least = min(after)
            after = tuple(cost - least for cost in after)
            edits.append(first)
        yield batch.assign(edits=edits)


class _Repair:
    """A conversation while its turns pass by, first to last."""

    def __init__(self, conv_id: int):
        self.conv_id, self.state, self.cost = conv_id, EMPTY, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal = self.turns = 0
        self.before = self.first = self.last = None
        self.audit, self.digest, self.started = bytearray(), hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        line = f"\n{role}:{text}" if self.started else f"{role}:{text}"
        self.digest.update(line.encode("utf-8", "surrogatepass"))
        self.started = True

    def _insert(self) -> None:
        role, self.state = NEXT[self.state]
        self.audit += b"I"
        self.cost += INSERT
        self._write(role, "")

    def add(self, turn: int | None, role: str, text: str, fault: str, edits: int) -> None:
        self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        while (edit := EDITS[edits >> 2 * self.state & 3]) == "I":
            self._insert()
        self.audit += edit.encode()
        if edit == "D":
            self.cost += DELETE
            return
        self.cost += TRUNCATED if fault == "truncated" else 0
        if edit == "R":
            self.cost += REROLE
            role, self.state = NEXT[self.state]
        else:
            self.state = SYSTEM if role[:1] == "s" else NEXT[self.state][1]
        self._write(role, text)

    def report(self) -> tuple:
        while AT_END[self.state]:
            self._insert()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = [self.faults[fault] for fault in ("blank", "duplicate", "truncated")]
        return (self.conv_id, gaps, *faults, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _follow_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One report for each conversation, whose turns come first to last."""
    columns = [part.split()[0] for part in REPORT.split(", ")]
    current = None
    for batch in batches:
        done = []
        turns = batch.turn.astype(object).where(batch.turn.notna(), None)
        for conv_id, turn, role, text, fault, edits in zip(batch.conv_id, turns, batch.role, batch.text, batch.fault, batch.edits, strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.report())
                current = _Repair(conv_id)
            current.add(None if turn is None else int(turn), role, text, fault, edits)
        yield pd.DataFrame(done, columns=columns)
    if current:
        yield pd.DataFrame([current.report()], columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation, its cheapest repair and the digest of the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as one space, and other columns are left out.  Turns are in
    order of ``turn``, without a number first, then of role and text.  Rows
    without ``conv_id`` make no conversation.  A role counts by its initial.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by first fault, and ``illegal`` neighbours whose
    roles can't follow one another.  ``audit`` has the edits' initials in
    order: Delete, Insert, Keep, Rerole.  Of repairs that cost the same, the
    one whose audit comes first in the alphabet is taken.  ``repaired_sha256``
    is taken of the repaired turns as lines of ``role:text``.
    """
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    #: Of turns alike in all columns, the one that is no duplicate comes first.
    copied = F.col("fault") == "duplicate"
    dealt = with_faults(filled).repartition("conv_id")
    backward = dealt.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), copied.desc())
    planned = materialize(backward.mapInPandas(_plan_edits, f"{TURNS}, edits int"), "planned-edits")
    forward = planned.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", copied)
    return forward.mapInPandas(_follow_edits, REPORT)
