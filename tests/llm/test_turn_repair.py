"""Conversation repair against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm import turn_repair
from tessera.llm.turn_repair import Conversation, conversation_reports, repaired_turns

SCHEMA = "chat long, n long, who string, said string, fault string"
#: Made-up turns: every role, one unknown and one empty, with whole, cut short and blank texts.
ROLES = ["system", "user", "assistant", "tool", "user", "assistant", ""]
TEXTS = ["Hello.", "Cut short", "Fine!", " \n", "Why?", "Yes. "]


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def searched(turns):
    """Cost, edits and repaired turns by Dijkstra's search over all edits, cheapest and alphabetically first."""
    own, done = faults(turns), set()
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, edits, at, roles, kept = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(kept)
        nexts = [(3, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles, kept))
            if own[at] in (None, "truncated"):
                more = 3 if own[at] else 0
                nexts += [(more, "K", at + 1, role, text)] if role else []
                nexts += [(3 + more, "R", at + 1, to, text) for to in ("user", "assistant")]
        for more, edit, to, role, text in nexts:
            if re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(heap, (cost + more, edits + edit, to, roles + role[0], (*kept, (role, text))))


@pytest.fixture(scope="module")
def chats():
    pick = random.Random(5)
    return {chat: [(i, pick.choice(ROLES), pick.choice(TEXTS) if pick.random() < 0.5 else f"Turn {i}.") for i in range(chat % 12 + 1)]
            for chat in range(400)}


def test_repairs_equal_a_full_search(spark, chats):
    rows = [(chat, *turn, "x") for chat, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    reports = {row["key"]: row for row in conversation_reports(frame, "chat", "n", "who", "said").collect()}
    edits = {}
    for row in repaired_turns(frame, "chat", "n", "who", "said").collect():
        edits.setdefault(row["key"], []).append(row)
    for chat, turns in chats.items():
        cost, audit, repaired = searched(turns)
        report = reports[chat]
        assert (report["cost"], report["audit"]) == (cost, audit)
        assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert [(row["role"], row["text"]) for row in edits[chat] if row["edit"] != "D"] == repaired
        assert "".join(row["edit"] for row in edits[chat]) == audit
        own = faults(turns)
        assert [report[name] for name in ("blank", "duplicate", "truncated")] == [own.count(n) for n in ("blank", "duplicate", "truncated")]


def test_long_conversations_leave_memory_and_come_back_whole(monkeypatch):
    pick = random.Random(2)
    turns = [(str(i), pick.choice(ROLES), f"Turn {i}.", pick.choice([None, None, "truncated", "blank"])) for i in range(5000)]

    def edited():
        conversation = Conversation()
        for turn in turns:
            conversation.add(turn)
        return list(conversation.edited()), conversation

    whole, _ = edited()
    monkeypatch.setattr(turn_repair, "HELD_TURNS", 300)
    parted, conversation = edited()
    assert parted == whole and len(conversation.parts) == 16 and len(conversation.turns) == 200
    assert [row[0] for row in parted if row[1] != "I"] == [turn[0] for turn in turns]
    assert re.fullmatch("(s?(ua)+)?", "".join(row[2][0] for row in parted if row[1] != "D"))


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 3, "user", "Hi.", ""), (1, 3, "user", "Hi.", ""), (1, 9, "assistant", "x" * 300_000 + ".", ""),
            (None, 2**60, "user", "Alone.", ""), (2, None, "user", None, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {row["key"]: tuple(row)[1:8] for row in conversation_reports(frame, "chat", "n", "who", "said").collect()}
    assert found == {1: (5, 1, 1, 0, 2, 8, "DKDK"), None: (0, 0, 0, 0, 0, 3, "KI"), 2: (0, 1, 0, 0, 0, 4, "D")}
    assert repaired_turns(frame, "chat", "n", "who", "said").where("key is null and turn is not null").first()["turn"] == 2**60
    assert conversation_reports(frame.limit(0), "chat", "n", "who", "said").count() == 0
