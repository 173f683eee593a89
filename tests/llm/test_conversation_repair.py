"""Conversation repair against all possible edits of short conversations, made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from clickpath.llm import conversation_repair
from clickpath.llm.conversation_repair import repair_conversations, repair_report, repaired

TURNS = "conv_id LONG, turn LONG, role STRING, text STRING, audit STRING"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least cost, edits and result, trying every edit of every turn."""
    best = 2 * len(turns), "D" * len(turns), []

    def go(left, cost, audit, lines):
        nonlocal best
        speakers = "".join(line[:1] for line in lines)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", speakers):
            return
        if not left and re.fullmatch("(s?(ua)+)?", speakers):
            best = min(best, (cost, audit, lines))
        for role in ("user", "assistant"):
            go(left, cost + 5, audit + "I", [*lines, role + ":"])
        if left:
            (role, text), *left = left
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            earlier = turns[: len(turns) - len(left) - 1]
            go(left, cost + 2, audit + "D", lines)
            if end and (role, text) not in earlier:
                more = 0 if end in ".!?" else 5
                go(left, cost + more, audit + "K", [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    go(left, cost + 1 + more, audit + "R", [*lines, f"{new}:{text}"])

    go(turns, 0, "", [])
    return best


def conversations(number: int, longest: int) -> list[list[tuple[str, str]]]:
    rng = random.Random(4)
    texts = ["Yes.", "No.", "Why?", "cut off", " \n", "", "Well! "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, longest))] for _ in range(number)]


def test_no_cheaper_repair_exists(spark):
    cases = dict(enumerate(conversations(300, 7)))
    rows = [(k, turn, role, text, "x") for k, case in cases.items() for turn, (role, text) in enumerate(case)]
    found = {row["conv_id"]: row for row in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert found.keys() == cases.keys()
    for k, case in cases.items():
        cost, audit, lines = cheapest(case)
        want = cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (found[k]["cost"], found[k]["audit"], found[k]["repaired_sha256"]) == want, case


@pytest.mark.parametrize("stretch", [1, 3])
def test_repair_in_stretches_is_the_same(monkeypatch, stretch):
    cases = [[(k, role, text, (role, text) in case[:k]) for k, (role, text) in enumerate(case)] for case in conversations(400, 25)]
    whole = [list(repaired(iter(case))) for case in cases]
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    assert [list(repaired(iter(case))) for case in cases] == whole


def test_faults_and_numbers(spark):
    rows = [
        (1, None, "user", "Unnumbered.", None), (1, 2, "assistant", "Yes.", None), (1, 2, "assistant", "Yes.", None),
        (1, 6, "user", "cut", None), (1, 7, None, None, None), (None, 3, "user", "Hello.", None), (None, 4, "assistant", "Hello.", None),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id LONG")
    found = {row["conv_id"]: tuple(row)[1:-1] for row in repair_report(turns, ids).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (3, 1, 1, 1, 2, 6, "KKDDD"), None: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    edits = repair_conversations(turns).filter("conv_id = 1").collect()
    assert [(row["turn"], row["fault"], row["edit"], row["cost"]) for row in edits] == [
        (None, None, "K", 0), (2, None, "K", 0), (2, "duplicate", "D", 2), (6, "truncated", "D", 2), (7, "blank", "D", 2)]
    assert repair_report(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(20_001).selectExpr(
        "5L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    [row] = repair_report(turns).collect()
    assert (row["cost"], len(row["audit"]), row["audit"].count("D")) == (2, 20_001, 1)
