"""Conversations rebuilt from their event log and rendered with a chat template.

A log holds events of messages: ``message`` opens one, streamed ``delta``
pieces are appended, ``edit`` replaces its text and ``regenerate`` starts it
anew.  Events are dealt by conversation, sorted by sequence number
and folded one after the other, so a task holds one message at a time, not a
conversation.

Every message becomes ``<|role|>``, a line break, its text, ``<|end|>`` and a
line break.  Control strings inside roles and texts, those of this template
and of other common ones, get a backslash after their first character (and
one more if they have some), which ``unescape`` takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(?=\||/?s>|/?INST\])"
ESCAPE = re.compile(r"([<\[]\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[]\\*)\\" + CONTROL)
MESSAGE = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
MESSAGES = "conv_id long, message long, role string, formatted string, loss_from int, loss_to int"


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def _role(role: str) -> str:
    """A role as it stands in a header, where ``|>`` would end it."""
    return escape(role).replace("%", "%25").replace("|", "%7C")


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and the stretch of it that training takes its loss from (assistants' text)."""
    head = f"<|{_role(role)}|>\n"
    body = escape(text)
    spoken = len(body) if role == "assistant" else 0
    return f"{head}{body}<|end|>\n", len(head), len(head) + spoken


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every message in formatted text."""
    return [(unescape(r.replace("%7C", "|").replace("%25", "%")), unescape(t)) for r, t in MESSAGE.findall(formatted)]


def fold(events: Iterator[dict]) -> Iterator[tuple[int, int, str, str]]:
    """Final messages of events in order: conversation, place in it from 0, role and text."""
    place, role, parts = None, "", []
    conv, nth = None, 0
    for event in events:
        here = event["conv_id"], event["message"]
        if here != place or event["kind"] == "message":
            if place:
                yield conv, nth, role, "".join(parts)
            nth = nth + 1 if place and event["conv_id"] == conv else 0
            place, conv, role, parts = here, event["conv_id"], event["role"] or "", []
        if event["kind"] in ("edit", "regenerate"):
            role, parts = event["role"] or role, []
        parts.append(event["text"] or "")
    if place:
        yield conv, nth, role, "".join(parts)


def format_log(events: DataFrame) -> DataFrame:
    """Final messages of an event log, rendered: one row per message, in order within each conversation.

    ``events`` has ``conv_id``, ``message`` (a number that orders messages),
    ``seq`` (orders a message's events), ``kind`` (``message``, ``delta``,
    ``edit`` or ``regenerate``), ``role`` and ``text``; other columns are
    ignored.  A null text adds nothing, a null role is empty, null numbers
    come first, and ties follow role and text.  Two ``message`` events of one
    number are two messages.  Returns ``formatted`` and the stretch of it
    that the loss mask covers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = fold(event for batch in batches for event in batch.to_pylist())
        while rows := [(conv, nth, role, *render(role, text)) for conv, nth, role, text in islice(messages, 5000)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["conv_id", "message", "role", "formatted", "loss_from", "loss_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()]
    order = ["conv_id", "message", "seq", "role", "text"]
    return events.select(*order, "kind").repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, MESSAGES)


def turn_events(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) as a log in which each row is a message of its own."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def digest(messages: DataFrame) -> DataFrame:
    """Per conversation, checksums of its turns and of the text under the loss mask, read back from ``formatted``.

    ``messages`` come as ``format_log`` returns them, each conversation together and in order.
    Checksums are carried along while messages stream by, so a conversation of any length takes constant memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found = None, []
        turns = loss = sha256()
        n = spoken = size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    if n:
                        found.append((conv, n, turns.hexdigest(), spoken, loss.hexdigest(), size))
                    conv, turns, loss, n, spoken, size = row["conv_id"], sha256(), sha256(), 0, 0, 0
                for role, text in parse(row["formatted"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                masked = unescape(row["formatted"][row["loss_from"]:row["loss_to"]])
                loss.update(masked.encode())
                spoken += len(masked)
                size += len(row["formatted"])
        if n:
            found.append((conv, n, turns.hexdigest(), spoken, loss.hexdigest(), size))
        columns = list(zip(*found)) or [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return messages.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
