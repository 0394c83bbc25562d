"""Conversation repair against a search through all edits."""

from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from epipanel.llm import conversation_repair
from epipanel.llm.conversation_repair import Turn, align, conversation_faults, plan_repairs, repaired_turns

# Who may come next, from each point of a sound conversation: its start, after a system turn, after a user
# turn and after an assistant turn. It may end at the start and after an assistant turn.
NEXT = {"start": "u", "system": "u", "u": "a", "a": "u"}


def cheapest_repair(turns):
    """Cost and edits of the cheapest repair, the alphabetically first of several."""

    @cache
    def finish(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("start", "a") else []
        if inserted < 3:
            options.append(follow(5, "I", finish(i, NEXT[last], inserted + 1)))
        if i < len(turns):
            turn = turns[i]
            options.append(follow(2, "D", finish(i + 1, last, 0)))
            if not turn.useless:
                fits = turn.initial == NEXT[last]
                options.append(follow(5 * turn.cut_off + (not fits), "K" if fits else "R", finish(i + 1, NEXT[last], 0)))
                if last == "start" and turn.initial == "s":
                    options.append(follow(5 * turn.cut_off, "K", finish(i + 1, "system", 0)))
        return min(options, default=(10**9, ""))

    def follow(cost, letter, rest):
        return cost + rest[0], letter + rest[1]

    return finish(0, "start", 0)


@pytest.mark.parametrize("block", [1, 5, 512])
def test_alignment_finds_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    chance = random.Random(block)
    for _ in range(1500):
        disorder = chance.random()
        turns = []
        for i in range(chance.randint(0, 13)):
            initial = chance.choice("uuaas x") if chance.random() < disorder else "ua"[i % 2]
            useless = chance.random() < 0.3 * disorder
            turns.append(Turn(initial, useless, not useless and chance.random() < 0.3 * disorder))
        assert tuple(align(turns)) == cheapest_repair(tuple(turns)), turns


# Made-up chats. Each shows one fault, or a case at the edge of the rules.
CHATS = [
    ("sound", 1, "system", "Be kind."),
    ("sound", 2, "user", "Hi!"),
    ("sound", 3, "assistant", "Hello."),
    ("blank", 1, "user", "Hi!"),
    ("blank", 2, "assistant", " \n"),
    ("blank", 3, "assistant", "Yes?"),
    ("twice", 5, "user", "One."),
    ("twice", 5, "user", "One."),
    ("twice", 9, "assistant", "Two."),
    ("alone", None, "user", "Anyone there?"),
    ("wrong", 1, "user", "Who?"),
    ("wrong", 2, "user", "Me."),
    ("no role", 1, None, "Who?"),
    ("no role", 2, "assistant", "Me."),
    ("no text", 1, "user", None),
    (None, 1, "user", "Lost?"),
    (None, 2, "assistant", "Lost."),
]


def test_faults_and_repairs_of_small_chats(spark):
    chats = spark.createDataFrame(CHATS, "conv_id string, turn long, role string, text string").withColumn("key1", F.lit("clash"))
    plan = plan_repairs(chats)
    faults = {row[0]: tuple(row)[1:] for row in conversation_faults(plan).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert faults == {
        "sound": (0, 0, 0, 0, 0, 0, "KKK"),
        "blank": (0, 1, 0, 0, 1, 2, "KDK"),
        "twice": (3, 0, 1, 0, 1, 2, "KDK"),
        "alone": (0, 0, 0, 0, 0, 2, "D"),
        "wrong": (0, 0, 0, 0, 1, 1, "KR"),
        "no role": (0, 0, 0, 0, 1, 1, "RK"),
        "no text": (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = sorted(map(str, map(tuple, repaired_turns(chats, plan).where("conv_id in ('wrong', 'twice')").collect())))
    assert turns == sorted(
        map(str, [("twice", 0, "user", "One."), ("twice", 1, "assistant", "Two."), ("wrong", 0, "user", "Who?"), ("wrong", 1, "assistant", "Me.")])
    )
    assert repaired_turns(chats, plan).where("conv_id is null").count() == 2
    assert plan_repairs(chats.where("false")).collect() == []


def test_a_long_plan_is_written_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PART", 4)
    rows = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(10)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = list(conversation_repair.plan_conversation(1, iter([(1, n, "ua"[n % 2], False, False, n, n) for n in range(10)])))
    assert [len(part[-1]) for part in parts] == [4, 4, 2]
    assert [part[7] for part in parts] == [0, None, None]
    assert repaired_turns(chats, plan_repairs(chats)).count() == 10


def test_a_system_turn_stays_in_front_of_pairs_only():
    system, user, late = Turn("s", False, False), Turn("u", False, False), Turn("a", False, True)
    assert tuple(align([system])) == (2, "D")
    assert tuple(align([system, user])) == (1 + 1, "RR")
    # Losing a cut-off answer and its question costs less than keeping both.
    assert tuple(align([user, late])) == (4, "DD")
