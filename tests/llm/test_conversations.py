"""The chat turns here are made up for the tests."""

import random
import re

from rigsense.llm import conversations
from rigsense.llm.conversations import RoleParser, apply_repairs, plan_repairs

VALID = re.compile(r"(s?(ua)+)?\Z")
COLUMNS = "conv_id long, turn long, role string, text string, part int"


def cheapest(rows):
    """(cost, edits) by trying all edits."""
    best = [(3 * len(rows), "D" * len(rows))]

    def go(i, roles, audit, cost, inserted):
        if cost > best[0][0]:
            return
        if i == len(rows):
            if VALID.match(roles):
                best[0] = min(best[0], (cost, audit))
        else:
            role, fault = rows[i]
            if fault not in "bd":
                more = fault == "t"
                go(i + 1, roles + role, audit + "K", cost + more, 0)
                for new in "ua":
                    go(i + 1, roles + new, audit + "R", cost + 2 + more, 0)
            go(i + 1, roles, audit + "D", cost + 3, 0)
        if inserted < 2:
            for new in "ua":
                go(i, roles + new, audit + "I", cost + 2, inserted + 1)

    go(0, "", "", 0, 0)
    return best[0]


def test_edits_are_the_cheapest():
    rng, parser = random.Random(5), RoleParser()
    for _ in range(1500):
        rows = [rng.choice("suax") + rng.choice("---btd") for _ in range(rng.randrange(6))]
        cost, edits = parser.repair(rows)
        assert (cost, "".join(edit for edit, _ in edits)) == cheapest(rows), rows


def repaired(spark, rows):
    table = spark.createDataFrame(rows, COLUMNS)
    plans = plan_repairs(table)
    turns = {}
    for part in sorted(apply_repairs(table, plans).collect(), key=lambda r: (r["conv_id"] or 0, r["part"])):
        turns.setdefault(part["conv_id"], []).extend((t["role"], t["text"]) for t in part["turns"])
    return {r["conv_id"]: r for r in plans.drop("parts").collect()}, turns


def test_faults_and_repairs(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 4, "assistant", "Hello", 0), (1, 4, "user", " ", 0),
            (1, 5, "user", "Hi!", 0), (1, 6, "user", "Bye.", 0),
            (2, None, None, None, 0), (None, 0, "user", "A?", 0), (None, 1, "assistant", "B.", 0), (3, 0, "tool", "C.", 0)]
    plans, turns = repaired(spark, rows)
    assert plans[1].asDict() == {"conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 9,
                                 "audit": "KKKDDKI"}
    assert turns[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello"), ("user", "Bye."), ("assistant", "")]
    assert (plans[2]["audit"], turns[2]) == ("D", []) and (plans[3]["audit"], turns[3]) == ("D", [])
    assert (plans[None]["audit"], turns[None]) == ("KK", [("user", "A?"), ("assistant", "B.")])
    assert repaired(spark, rows[:0]) == ({}, {})


def test_parts_do_not_change_the_result(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(conv, rng.randrange(20), rng.choice(["user", "assistant", "system"]), rng.choice("ABCDEF") + rng.choice(["", ".", "!"]), 0)
            for conv in range(12) for _ in range(rng.randrange(1, 30))]
    whole = repaired(spark, rows)
    monkeypatch.setattr(conversations, "PART_TURNS", 3)
    assert repaired(spark, rows) == whole
