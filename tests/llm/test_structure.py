"""Conversation repair against a search through all edits."""

import hashlib
import itertools
import random
import re

from querylens.llm import structure

SOUND = re.compile("(s?(ua)+)?")


def faults(messages):
    seen, found = set(), []
    for m in messages:
        body = m[1].rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if m in seen else None if body[-1] in ".!?" else "truncated")
        seen.add(m)
    return found


def best_by_search(messages):
    """(cost, edits, repaired lines) of the cheapest repair, found by trying all with up to two inserted messages in a row."""
    names = {"u": "user", "a": "assistant"}
    gap = [(5 * n, "I" * n, "".join(r), [f"{names[x]}:" for x in r]) for n in range(3) for r in itertools.product("ua", repeat=n)]
    choices = [gap]
    for (role, text), fault in zip(messages, faults(messages)):
        own = [(2, "D", "", [])]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            own += [(more, "K", role[:1] or "-", [f"{role}:{text}"])]
            own += [(more + 1, "R", x, [f"{name}:{text}"]) for x, name in names.items()]
        choices += [own, gap]
    best = None
    for steps in itertools.product(*choices):
        cost = sum(s[0] for s in steps)
        if (best is None or cost <= best[0]) and SOUND.fullmatch("".join(s[2] for s in steps)):
            found = cost, "".join(s[1] for s in steps), [line for s in steps for line in s[3]]
            best = min(best or found, found)
    return best


# Made-up chat turns: sound ones, some cut short, repeated, empty or with odd roles.
TEXTS = ["Yes.", "Why?", "cut", " \n", "Yes. \t"]
ROLES = ["system", "user", "assistant", "tool", ""]


def test_edits_are_the_cheapest(spark):
    rng = random.Random(3)
    chats = {k: [(rng.choice(ROLES[: 3 + k % 3]), rng.choice(TEXTS)) for _ in range(k % 4)] for k in range(160)}
    rows = [(k, t, *m) for k, chat in chats.items() for t, m in enumerate(chat)]
    rows += [(k, None, None, None) for k, chat in chats.items() if not chat]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in structure.summarize(structure.repair(messages)).collect()}
    assert got.keys() == chats.keys()
    for k, chat in chats.items():
        cost, audit, lines = best_by_search(chat)
        assert (got[k]["cost"], got[k]["audit"]) == (cost, audit), chat
        assert got[k]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        found = faults(chat)
        assert [got[k][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(chat, chat[1:])]
        assert got[k]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_a_long_conversation_spans_batches(spark):
    n = 40_001
    # Made up: the first user message is missing, so every role is one turn late.
    turns = spark.range(n).selectExpr(
        "7 AS conv_id", "2 * id AS turn", "if(id % 2 = 0, 'assistant', 'user') AS role", "concat('Turn ', id, '.') AS text", "id AS place", "'x' AS edit"
    )
    row = structure.summarize(structure.repair(turns)).first()
    assert row["audit"] == "D" + "K" * (n - 1) and row["cost"] == 2 and row["gaps"] == n - 1 and row["illegal"] == 0


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert structure.summarize(structure.repair(spark.createDataFrame([], schema))).count() == 0
    rows = [(None, None, "user", "Hello."), (None, 4, "assistant", None), (2**60 + 1, 1, None, "Hm."), (2**60 + 1, 1, "user", "A.")]
    rows += [(5, 1, "user", "A."), (5, 1, "user", "A."), (5, 2, "assistant", "B.")]
    got = {r["conv_id"]: r["audit"] for r in structure.summarize(structure.repair(spark.createDataFrame(rows, schema))).collect()}
    assert got == {None: "DD", 2**60 + 1: "RR", 5: "KDK"}
    repaired = structure.repair(spark.createDataFrame(rows, schema)).where("conv_id = 5 AND new_role IS NOT NULL")
    assert [(r["turn"], r["new_role"], r["text"]) for r in repaired.collect()] == [(1, "user", "A."), (2, "assistant", "B.")]
