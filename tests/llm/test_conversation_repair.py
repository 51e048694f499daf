"""Conversation repair against trying out all edits. All turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from starloom.llm.conversation_repair import cheapest_edits, repair_report, repair_turns

SOUND = re.compile("(s?(ua)+)?")


def every_repair(turns):
    """Plain search: the least (cost, audit), by trying every edit at every
    place up to a cost that deletes everything."""
    best = (3 * len(turns), "D" * len(turns))
    todo = [(0, "", "", 0)]
    while todo:
        cost, audit, roles, at = todo.pop()
        if cost > best[0]:
            continue
        if at == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        todo += [(cost + 2, audit + "I", roles + r, at) for r in "ua"]
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            todo.append((cost + 3, audit + "D", roles, at + 1))
            if not must_go:
                todo.append((cost + truncated, audit + "K", roles + (initial or "-"), at + 1))
                todo += [(cost + 2 + truncated, audit + "R", roles + r, at + 1) for r in "ua"]
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(2)
    for _ in range(1500):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randint(1, 6))]
        turns = [(role, must_go, truncated and not must_go) for role, must_go, truncated in turns]
        assert cheapest_edits(turns) == every_repair(turns), turns


def test_a_long_conversation_is_repaired_whole():
    turns = [("ua"[i % 2], False, False) for i in range(20_000)]
    turns[5000:5000] = [("u", True, False)]
    cost, audit = cheapest_edits(turns)
    assert (cost, audit) == (3, "K" * 5000 + "D" + "K" * 15_000)


TURNS = "conv_id long, turn int, role string, text string, conv int, position int, fault string"
ROWS = [
    (1, 0, "system", "Be kind.", 0, 0, ""),
    (1, 1, "user", "How are you?", 0, 0, ""),
    (1, 1, "user", "How are you?", 0, 0, ""),
    (1, 4, "assistant", "I am fine and", 0, 0, ""),
    (2, None, None, None, 0, 0, ""),
    (2, 3, "user", "", 0, 0, ""),
    (None, None, "assistant", "Hello.", 0, 0, ""),
    (3, 7, "user", "Long. " * 1_000_000, 0, 0, ""),
]


def test_odd_rows_and_empty_table(spark):
    turns = spark.createDataFrame(ROWS, TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, spark.createDataFrame([(1,), (9,), (9,), (2,), (3,), (None,)], "conv_id long")).collect()}
    digest = {k: sha256(t.encode()).hexdigest() for k, t in {1: "system:Be kind.\nuser:How are you?\nassistant:I am fine and", None: "user:\nassistant:Hello.", 3: f"user:{'Long. ' * 1_000_000}\nassistant:", 0: ""}.items()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", digest[1]),
        2: (0, 2, 0, 0, 1, 6, "DD", digest[0]),
        3: (0, 0, 0, 0, 0, 2, "KI", digest[3]),
        9: (0, 0, 0, 0, 0, 0, "", digest[0]),
        None: (0, 0, 0, 0, 0, 2, "IK", digest[None]),
    }
    repaired = [r for r in repair_turns(turns).collect() if r.conv_id == 1]
    assert [(r.position, r.edit, r.turn, r.role, r.fault) for r in sorted(repaired, key=lambda r: r.position)] == [
        (0, "K", 0, "system", None),
        (1, "K", 1, "user", None),
        (2, "D", 1, "user", "duplicate"),
        (3, "K", 4, "assistant", "truncated"),
    ]
    assert repair_report(turns.limit(0)).count() == 0
    assert repair_turns(turns.limit(0)).count() == 0
