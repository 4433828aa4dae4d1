"""Chat logs to training text: replay each conversation's events, then render the final messages.

A log holds events in sequence: whole messages, streamed pieces (deltas),
edits and regenerations. Replaying them gives each message as it finally
stood. Rendering marks the turns with control strings and says which parts a
model is trained on (the assistant's texts).

All steps are Spark functions. One shuffle by conversation serves both steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A message's text starts anew with these events; a "delta" goes on.
RESTARTS = ("message", "edit", "regenerate")


def replay(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, message_id, role, text) of events.

    ``events`` has conv_id, seq, message_id, kind, role and text. ``kind`` is
    ``message`` (a whole message), ``delta`` (the next piece of one), ``edit``
    (a new text) or ``regenerate`` (drop what was said; a text given here and
    later deltas replace it). A message keeps the place of its first event.

    Events with equal ``seq`` are taken in order of kind and text. A NULL text
    counts as empty, a NULL role as the role of the message's other events, a
    NULL kind as ``message``.
    """
    event = F.struct(
        F.col("seq"),
        F.coalesce("kind", F.lit("message")).isin(*RESTARTS).alias("restarts"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = F.sort_array(F.col("log"))
    last = F.array_position(F.transform(F.reverse(ordered), lambda e: e["restarts"]), F.lit(True)).cast("int")
    final = F.when(last > 0, F.slice(ordered, -last, last)).otherwise(ordered)
    return (
        events.repartition("conv_id")
        .groupBy("conv_id", "message_id")
        .agg(F.min("seq").alias("position"), F.max("role").alias("role"), F.collect_list(event).alias("log"))
        .select(
            "conv_id",
            "position",
            "message_id",
            F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"),
        )
    )


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` gets a backslash inside, and so does ``<\\|``, so nothing is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role as one line without ``|``; common role names stay as they are."""
    for char, code in (("%", "%25"), ("\n", "%0A"), ("|", "%7C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for char, code in (("|", "%7C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def render(messages: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id and ``segments``, an array of structs (text, trained).

    The segments' texts joined are the formatted conversation; the loss is taken
    on the segments marked ``trained``: the texts of ``trained_roles``, without
    the marks around them. Messages are ordered by position, then by
    message_id, role and text.
    """
    turn = F.struct("position", "message_id", "role", "text")
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("trained"))
    turns = F.sort_array(F.col("turns"))
    return (
        messages.groupBy("conv_id")
        .agg(F.collect_list(turn).alias("turns"))
        .select(
            "conv_id",
            F.flatten(
                F.transform(
                    turns,
                    lambda t: F.array(
                        mark(F.concat(F.lit(TURN_START), escape_role(t["role"]), F.lit("\n"))),
                        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*trained_roles).alias("trained")),
                        mark(F.lit(TURN_END)),
                    ),
                )
            ).alias("segments"),
        )
    )


def formatted(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss, in order, with its control strings restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs (role, text)."""
    start = F.lit(len(TURN_START) + 1)
    # What follows the last turn's end mark is empty.
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        body = F.substr(piece, start)
        line = F.substring_index(body, "\n", 1)
        return F.struct(
            unescape_role(line).alias("role"), unescape(F.substr(body, F.length(line) + 2)).alias("text")
        )

    return F.transform(pieces, turn)
