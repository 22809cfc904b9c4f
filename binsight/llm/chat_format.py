"""Rebuild conversations from their event logs and render them as training text.

A log holds what happened to a conversation in sequence: messages, streamed
pieces of text, edits and regenerations. Logs are partitioned by conversation
and sorted, and the events of each are folded into its final messages. Markers
inside texts are escaped in a way that reading undoes exactly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binsight.session import ship_by_value

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: What follows the first character of a control string, in this template and in other common ones.
_MARKER_REST = r"(?=\||/?s>|/?INST\]|<?/?SYS>>)"
_TO_ESCAPE = re.compile(rf"([<\[])(\\*){_MARKER_REST}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_MARKER_REST}")

#: Columns of an event log: kind is message, delta, edit, regenerate or delete;
#: message numbers the messages of a conversation (null: the latest one).
EVENT_COLUMNS = ("conv_id", "seq", "kind", "message", "role", "text")


def escape(text: str) -> str:
    """Put a backslash into every control string; one that has some already gets one more."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """The final (role, text) messages after ``events`` (kind, message, role, text) in sequence.

    ``message`` adds a message and ``delta`` adds text to one. ``edit`` replaces a
    message's text, ``regenerate`` empties it and drops all later messages, and
    ``delete`` drops it. Events about an unknown message are ignored.
    """
    messages: dict[int, list] = {}
    latest = -1
    for kind, number, role, text in events:
        if kind == "message":
            latest = latest + 1 if number is None else number
            messages[latest] = [role or "", [text or ""]]
            continue
        number = latest if number is None else number
        if number not in messages:
            continue
        if kind == "delta":
            messages[number][1].append(text or "")
        elif kind == "edit":
            messages[number][1] = [text or ""]
        elif kind == "regenerate":
            messages[number][1] = [text or ""]
            messages = {n: m for n, m in messages.items() if n <= number}
            latest = number
        elif kind == "delete":
            del messages[number]
    return [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items())]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted text, and where the texts to learn from start and end in it."""
    parts, at, starts, ends = [], 0, [], []
    for role, text in messages:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == TRAINED_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted text."""
    turns = (turn.removeprefix(START).split(MIDDLE, 1) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation of ``events`` (EVENT_COLUMNS): conv_id, formatted, loss_starts and loss_ends.

    Positions count code points and span the trained role's texts, escapes
    included. Events without a sequence number come first; events that share
    one are taken in the order message first, then by message, role and text. A null text or role is
    empty. A conversation whose messages are all gone has an empty text. Null
    conv_ids form one conversation.
    """

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [batch[c].astype(object).where(batch[c].notna(), None) for c in ("conv_id", "kind", "message", "role", "text")]
                yield from zip(*columns)

        done = []
        for conv, events in groupby(rows(), key=lambda r: r[0]):
            done.append((conv, *render(fold((k, None if n is None else int(n), r, t) for _, k, n, r, t in events))))
            if len(done) == 256:
                yield framed(done)
                done = []
        yield framed(done)

    def framed(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["conv_id", "formatted", "loss_starts", "loss_ends"])
        return frame.astype({"conv_id": "Int64"})

    order = ["conv_id", "seq", F.col("kind") != "message", "message", "role", "text"]
    return events.select(*EVENT_COLUMNS).repartition("conv_id").sortWithinPartitions(*order).mapInPandas(
        folded, "conv_id long, formatted string, loss_starts array<int>, loss_ends array<int>")


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: conv_id, turns (role, text), learned (the text under the loss mask) and formatted_chars."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = zip(batch["formatted"], batch["loss_starts"], batch["loss_ends"])
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "turns": [[{"role": r, "text": t} for r, t in read_turns(x)] for x in batch["formatted"]],
                "learned": ["".join(unescape(x[s:e]) for s, e in zip(starts, ends)) for x, starts, ends in spans],
                "formatted_chars": batch["formatted"].str.len()})

    return chats.mapInPandas(read, "conv_id long, turns array<struct<role: string, text: string>>, learned string, formatted_chars long")


def turn_events(conversations: DataFrame) -> DataFrame:
    """The event log of a table of whole turns (conv_id, turn, role, text)."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.lit(None).cast("long").alias("message"), "role", "text")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format whole turns and describe what is read back from the formatted texts, one row per conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(turn_events(conversations))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


ship_by_value(sys.modules[__name__])
