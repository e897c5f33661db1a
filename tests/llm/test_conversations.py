"""Conversation repair against an exhaustive search. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from lodgelens.llm import conversations

NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string, audit string"


def searched(codes):
    """Cheapest edits by best-first search over turns read and the last role written."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(codes) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(5, "I", i, r) for r in NEXT[last] if r != "s"]
        if i < len(codes):
            code = codes[i]
            steps.append((2, "D", i + 1, last))
            if code != "d":
                cut = 5 * code.isupper()
                steps += [(cut, "K", i + 1, r) if r == code.lower() else (cut + 1, "R", i + 1, r)
                          for r in NEXT[last] if r in (code.lower(), "u", "a")]
        for price, edit, at, role in steps:
            heapq.heappush(queue, (cost + price, audit + edit, at, role))


@pytest.mark.parametrize("piece", [3, 7, 500])
def test_edits_are_the_cheapest_and_the_first_of_these(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(1000):
        codes = "".join(rng.choices("suaxSUAXd", [2, 6, 6, 1, 1, 2, 2, 1, 2], k=rng.randint(0, 12)))
        assert conversations.cheapest_edits.__wrapped__(codes) == searched(codes)


def test_a_very_long_conversation_is_repaired_in_pieces():
    rng = random.Random(5)
    codes = "".join(r if rng.random() > 0.2 else rng.choice("UAdu") for r in "ua" * 2000)
    assert conversations.cheapest_edits(codes) == searched(codes)


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    audits = conversations.audit_conversations(turns)
    kept = {}
    for r in conversations.repair_conversations(turns, audits).orderBy("conv_id", "place").collect():
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    digests = {r[0]: r[1] for r in conversations.repaired_digests(turns, audits).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text, _ in t).encode()).hexdigest()
                       for c, t in kept.items()}
    return {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}, kept


def test_faults_and_repairs_of_odd_rows(spark):
    long = "word " * 200_000 + "end."
    audits, kept = repaired(spark, [
        (1, 0, "system", "Be brief.", "own"), (1, 1, "user", "Hello?", None), (1, 4, "assistant", long, None),
        (2, 0, "user", "Why?", None), (2, 0, "user", "Why?", None), (2, 1, "assistant", "So.", None), (2, 2, "user", "", None),
        (3, None, None, "Hm.", None), (3, None, "assistant", None, None),
        (None, 7, "user", "One.", None), (None, 8, "user", "Two.", None),
        (4, 0, "user", "\n\t", None),
        (5, 0, "user", "A.", None), (5, 1, "assistant", "broken off", None), (5, 2, "user", "B.", None),
        (5, 3, "assistant", "C.", None)])
    assert audits[1] == (2, 0, 0, 0, 0, 0, "KKK")
    assert audits[2] == (0, 1, 1, 0, 1, 4, "KDKD")
    assert audits[3] == (0, 1, 0, 0, 1, 4, "DD")
    assert audits[None] == (0, 0, 0, 0, 1, 1, "KR")
    assert audits[4] == (0, 1, 0, 0, 0, 2, "D")
    assert audits[5] == (0, 0, 0, 1, 0, 4, "DDKK")
    assert kept[1][2] == ("assistant", long, "K") and kept[None] == [("user", "One.", "K"), ("assistant", "Two.", "R")]
    assert 4 not in kept and 3 not in kept


def test_turns_are_inserted_where_deleting_costs_more(spark):
    audits, kept = repaired(spark, [(1, i, "uaaauauuuaua"[i] == "u" and "user" or "assistant", f"{i}.", None) for i in range(12)])
    assert audits[1][-2:] == searched("uaaauauuuaua")
    assert [role for role, _, _ in kept[1]] == ["user", "assistant"] * (len(kept[1]) // 2)


def test_no_conversations(spark):
    assert repaired(spark, []) == ({}, {})
