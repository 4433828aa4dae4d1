"""Repair conversations whose turns do not alternate, with the cheapest edits.

A sound conversation may begin with a system message, then user and assistant
take turns, the assistant last; one without messages is sound, too. Messages
may be kept, given another role or deleted, and empty ones inserted.

Spark puts each conversation into one partition, in the order of its turns, and
Python reads it message by message, however long it is. A first pass, from the
last message to the first, notes beside every message what the rest of the
conversation would cost from each state. The second pass, from the first
message on, follows the cheapest way. Between both, Spark sorts the notes
with the messages and spills them to disk where they exceed its memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# States: before the first message, after a system, a user and an assistant message.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that the next message needs, unless it is a first system message.
_NEEDED = ("user", "user", "assistant", "user")
_AFTER_NEEDED = (2, 2, 3, 2)
_CHANGE_ROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
# Messages to insert after the last one, and the costs at the end, one hexadecimal digit a state.
_TO_INSERT = (0, 2, 1, 0)
_END = "".join(f"{_INSERT * n:x}" for n in _TO_INSERT)


@lru_cache(maxsize=None)
def _best(state: int, initial: str, fault: str | None, ahead: str, inserts: int = 2) -> tuple[int, str, int]:
    """The cheapest way to treat a message: (cost up to the end, edits, next state); the first in the alphabet of equal ones.

    ``ahead`` holds the costs after the message. No way inserts more than two in a row.
    """
    ways = [(_DELETE + int(ahead[state], 16), "D", state)]
    if fault not in ("blank", "duplicate"):
        extra = _TRUNCATED if fault == "truncated" else 0
        if initial in _NEXT[state]:
            kept = _NEXT[state][initial]
            ways.append((extra + int(ahead[kept], 16), "K", kept))
        changed = _AFTER_NEEDED[state]
        ways.append((extra + _CHANGE_ROLE + int(ahead[changed], 16), "R", changed))
    if inserts:
        cost, edits, after = _best(_AFTER_NEEDED[state], initial, fault, ahead, inserts - 1)
        ways.append((_INSERT + cost, "I" + edits, after))
    return min(ways)


@lru_cache(maxsize=None)
def _before(initial: str, fault: str | None, ahead: str) -> str:
    """The costs before a message, from those after it; only their differences matter, and none exceeds two inserts."""
    costs = [_best(state, initial, fault, ahead)[0] for state in range(4)]
    return "".join(f"{c - min(costs):x}" for c in costs)


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else ""


def _look_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``ahead`` to messages that come from each conversation's last to its first."""
    current, costs = object(), _END
    for batch in batches:
        notes = []
        for conversation, role, fault, known in zip(batch["conversation"], batch["role"], batch["fault"], batch["message"]):
            if conversation != current:
                current, costs = conversation, _END
            notes.append(costs)
            if known:
                costs = _before(_initial(role), fault, costs)
        yield batch.assign(ahead=notes)


_EDITED = "conversation string, turn string, role string, text string, fault string, edit string, new_role string, cost int"


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose the edits of messages that come from each conversation's first to its last."""
    current, state = object(), 0

    def inserted(n: int) -> Iterator[tuple]:
        nonlocal state
        for _ in range(n):
            yield current, None, None, "", None, "I", _NEEDED[state], _INSERT
            state = _AFTER_NEEDED[state]

    def close() -> Iterator[tuple]:
        yield from inserted(_TO_INSERT[state])

    names = [field.split()[0] for field in _EDITED.split(", ")]
    columns = ["conversation", "turn", "role", "text", "fault", "message", "ahead"]
    for batch in batches:
        rows: list[tuple] = []
        for conversation, turn, role, text, fault, known, ahead in zip(*(batch[c] for c in columns)):
            if conversation != current:
                rows.extend(close())
                current, state = conversation, 0
            if not known:
                rows.append((conversation, turn, None, None, None, None, None, 0))
                continue
            edits, after = _best(state, _initial(role), fault, ahead)[1:]
            rows.extend(inserted(len(edits) - 1))
            edit = edits[-1]
            new_role = {"D": None, "K": role, "R": _NEEDED[state]}[edit]
            cost = {"D": _DELETE, "K": 0, "R": _CHANGE_ROLE}[edit] + _TRUNCATED * (fault == "truncated" and edit != "D")
            rows.append((conversation, turn, role, text, fault, edit, new_role, cost))
            state = after
        yield pd.DataFrame(rows, columns=names)
    yield pd.DataFrame(list(close()), columns=names)


def repair(messages: DataFrame) -> DataFrame:
    """The messages of every conversation in order, each with its fault and its edit.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.
    Messages of a conversation are ordered by turn (NULL first), then by role and
    text. NULL as a role or text counts as empty. A row that has neither is no
    message: it only says that the conversation exists, and has no edit.

    Each message has its first fault, if any: ``blank``, ``duplicate`` (role and
    text as in an earlier message) or ``truncated`` (no end of a sentence).
    ``edit`` is K (keep), R (change the role), D (delete, required for blank
    and duplicate ones) or I (an inserted message, without a turn). The repaired
    conversation is made of all rows with a ``new_role``. ``cost`` is that of
    the edit. Of equally cheap repairs the one with the first edits in
    alphabetical order is taken. Rows of one conversation lie together, in order.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = F.col("role").isNotNull() | F.col("text").isNotNull()
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    placed = (
        messages.select("conv_id", "turn", known.alias("message"), role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("message", *order)))
        # Both windows find each conversation in one partition already.
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "message", "role", "text").orderBy("place")))
        .select(
            # As text, so that pandas keeps NULLs and large numbers.
            F.col("conv_id").cast("string").alias("conversation"),
            F.col("turn").cast("string").alias("turn"),
            "place",
            "message",
            "role",
            "text",
            F.when(body == "", "blank")
            .when(F.col("copy") > 1, "duplicate")
            .when(~F.right(body, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
            .alias("fault"),
        )
    )
    schema = "conversation string, turn string, place int, message boolean, role string, text string, fault string"
    ahead = placed.sortWithinPartitions("conversation", F.desc("place")).mapInPandas(_look_ahead, f"{schema}, ahead string")
    edited = ahead.sortWithinPartitions("conversation", "place").mapInPandas(_edit, _EDITED)
    return edited.select(
        F.col("conversation").cast(messages.schema["conv_id"].dataType).alias("conv_id"),
        F.col("turn").cast(messages.schema["turn"].dataType).alias("turn"),
        *edited.columns[2:],
    )


_SUMMARY = (
    "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class _Summary:
    """What was wrong with one conversation and what its repair did, message by message."""

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit = bytearray()
        self.digest, self.between = hashlib.sha256(), b""

    def add(self, turn: str | None, role: str, text: str, fault: str | None, edit: str, new_role: str | None, cost: int) -> None:
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = self.first or turn, turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        self.cost += cost
        self.audit += edit.encode()
        if new_role is not None:
            self.digest.update(self.between + f"{new_role}:{text}".encode("utf-8", "surrogatepass"))
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = int(self.turn) - int(self.first) + 1 - self.turns if self.turns else 0
        return (
            self.conversation, gaps, *self.faults.values(), self.illegal, self.cost,
            self.audit.decode(), self.digest.hexdigest(),
        )


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, taken as it comes, in one pass.

    ``gaps`` counts missing turns between the first and the last, ``illegal`` the
    neighbours whose roles may not follow each other, ``audit`` has the edits in
    order, and ``repaired_sha256`` is the digest of the repaired conversation's
    lines ``role:text``. A conversation without messages has zeros and an empty audit.
    """
    columns = ["turn", "role", "text", "fault", "edit", "new_role", "cost"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            done = []
            for conversation, *row in zip(batch["conversation"], *(batch[c] for c in columns)):
                if summary is None or conversation != summary.conversation:
                    if summary is not None:
                        done.append(summary.row())
                    summary = _Summary(conversation)
                if row[4] is not None:
                    summary.add(*row)
            yield pd.DataFrame(done, columns=names)
        if summary is not None:
            yield pd.DataFrame([summary.row()], columns=names)

    names = [field.split()[0] for field in _SUMMARY.split(", ")]
    rows = repaired.select(F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("string").alias("turn"), *columns[1:])
    out = rows.mapInPandas(run, _SUMMARY)
    return out.select(F.col("conversation").cast(repaired.schema["conv_id"].dataType).alias("conv_id"), *out.columns[1:])
