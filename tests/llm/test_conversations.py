"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from primeledger.llm import conversations
from primeledger.llm.conversations import cheapest_edits

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_search(turns):
    """(cost, audit) by trying every list of edits, cheapest and ASCII-least first."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        for role in set(FOLLOWS[last]) & set("ua"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            turn, extra = turns[i].lower(), 5 if turns[i].isupper() else 0
            if turn != "-":
                if turn in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, turn))
                for role in set(FOLLOWS[last]) & set("ua"):
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, role))


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_of_every_short_conversation(length):
    for turns in itertools.product("suaoUAS-", repeat=length):
        assert cheapest_edits("".join(turns)) == plain_search("".join(turns)), turns


def test_cheapest_edits_of_longer_conversations():
    rng = random.Random(5)
    for _ in range(60):
        turns = "".join(rng.choice("suauauaUA-o") for _ in range(rng.randrange(5, 9)))
        assert cheapest_edits(turns) == plain_search(turns), turns


def test_a_very_long_conversation_takes_linear_time():
    cost, audit = cheapest_edits("ua" * 50_000 + "u")
    assert (cost, len(audit)) == (2, 100_001) and audit.count("D") == 1


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, row string")


def test_faults_edits_and_what_is_left(spark):
    edits = conversations.repair(turns(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "\n"),
        (1, 6, "user", "And then"), (1, 7, "assistant", "Bye."),
        (2, None, "user", "First?"), (2, 0, None, "Second!"), (2, 0, "user", None)]))
    rows = {(r["conv_id"], r["place"]): r for r in edits.collect()}
    assert [rows[1, i]["fault"] for i in range(6)] == [None, None, "duplicate", "blank", "truncated", None]
    assert [rows[1, i]["edit"] for i in range(6)] == list("KDDDDK")
    assert [rows[1, i]["text"] for i in range(6)] == ["Hi.", None, None, None, None, "Bye."]
    report = {r["conv_id"]: r for r in conversations.summarise(edits).collect()}
    one = report[1].asDict()
    assert one.pop("repaired_sha256") == hashlib.sha256(b"user:Hi.\nassistant:Bye.").hexdigest()
    assert one == {"conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 8,
                   "audit": "KDDDDK"}
    assert (report[2]["audit"], report[2]["cost"], report[2]["gaps"]) == ("KRD", 3, 0)
    assert report[2]["repaired_sha256"] == hashlib.sha256(b"user:First?\nassistant:Second!").hexdigest()


def test_an_inserted_turn_is_empty(spark):
    rows = [(1, 0, "user", "One."), (1, 1, "assistant", "Two."), (1, 2, "user", "Three."), (1, 3, "user", "Four."),
            (1, 4, "assistant", "Five.")]
    edits = conversations.repair(turns(spark, rows[:1]))
    assert [(r["edit"], r["role"], r["text"]) for r in edits.collect()] == [("D", None, None)]
    assert conversations.summarise(conversations.repair(turns(spark, rows))).first()["audit"] == "KKDKK"


def test_no_turns(spark):
    assert conversations.summarise(conversations.repair(turns(spark, []))).collect() == []
