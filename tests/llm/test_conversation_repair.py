"""Conversation repair against a search of all edits, on conversations made up for the test."""

import hashlib
import heapq
import random
import re

from tonegap.llm import conversation_repair

SOUND = re.compile(r"(s?(ua)+)?")


def _fault(seen, role, text):
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def _cheapest(turns):
    """Uniform-cost search over (cost, audit) of every repair, sound or not."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append(_fault(seen, role, text))
        seen.add((role, text))
    queue, settled = [(0, "", 0, ())], {}
    while queue:
        cost, audit, at, lines = heapq.heappop(queue)
        initials = "".join(role[0] for role, _ in lines)
        if at == len(turns) and SOUND.fullmatch(initials):
            text = "\n".join(f"{role}:{text}" for role, text in lines)
            return faults, cost, audit, hashlib.sha256(text.encode()).hexdigest()
        if not SOUND.fullmatch(initials) and not SOUND.fullmatch(initials + "a") and not SOUND.fullmatch(initials + "ua"):
            continue
        if settled.setdefault((at, initials[-1:], initials == "s"), (cost, audit)) != (cost, audit):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*lines, (role, ""))))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*lines, (own, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, (*lines, (role, text))))


def test_repairs_cost_the_least(spark):
    dice, rows, expected = random.Random(2), [], {}
    for conv_id in range(150):
        turns = []
        for turn in range(dice.randint(1, 9)):
            number = None if dice.random() < 0.05 else turn + dice.choice([0, 0, 0, 2])
            role = dice.choice(["system", "user", "user", "assistant", "assistant", None])
            turns.append((number, role, dice.choice([None, "", "\n", "Yes.", "Well", "Why?\n", f"{turn}!", f"é {turn}"])))
            turns += turns[-1:] * (dice.random() < 0.15)
        rows += [(conv_id, *turn, "x") for turn in turns]
        turns = sorted(((n, r or " ", " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        faults, cost, audit, digest = _cheapest(turns)
        numbers = {n for n, _, _ in turns if n is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        expected[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    dice.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Hm.", "x")], "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns).collect()}
    assert found == expected
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_passes_through_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    turns = spark.range(3001).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = conversation_repair.repair_conversations(turns).first()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (row.cost, row.audit, row.illegal, row.gaps) == (3, "K" * 3001 + "I", 0, 0)
