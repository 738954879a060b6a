"""Conversations as training windows with a loss mask.

A turn is written as ``### Role:`` and a line break, its text, then ``</turn>`` and a line break.
Inside texts, a backslash marks these control strings and the backslash itself.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>"
_CONTROL = re.compile(r"\\|</turn>|### ")
_ESCAPED = re.compile(r"\\(\\|</turn>|### )")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+):\n(?:[^\\<]++|\\(?:\\|</turn>|### )|<(?!/turn>))*+</turn>\n", re.S)
_TOKEN = re.compile(r"\w+|[^\w\s]")

WINDOWS = ("conv_id long, window int, text string, n_turns int, n_repeated int, "
           "loss array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def _role_out(role: str) -> str:
    return re.sub(r"[\\:]", lambda m: "\\" + m[0], role)


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: m[1], role, flags=re.S)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted window."""
    return [(_role_in(m[1]), unescape(m[0][len(m[1]) + 6:-len(END) - 1])) for m in _TURN.finditer(text)]


def _window(conv: int, number: int, turns: list[tuple[str, str, int]], repeated: int) -> dict:
    text, loss = [], []
    at = 0
    for i, (role, body, _) in enumerate(turns):
        head, body = f"### {_role_out(role)}:\n", escape(body)
        if role == "assistant" and i >= repeated:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        text += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return {"conv_id": conv, "window": number, "text": "".join(text), "n_turns": len(turns), "n_repeated": repeated, "loss": loss}


def windows_of(conv: int, turns: Iterable[tuple[str, str]], budget: int, history: int) -> Iterator[dict]:
    """Cut one conversation's turns, read once, into windows of whole turns."""
    system: list[tuple[str, str, int]] = []
    held: list[tuple[str, str, int]] = []
    used = repeated = number = 0
    for role, text in turns:
        turn = (role, text, len(_TOKEN.findall(text)) + 4)
        if len(held) > repeated and used + turn[2] > budget:
            yield _window(conv, number, held, repeated)
            number += 1
            recent = held[len(system):]
            sums = list(accumulate((t[2] for t in recent), initial=0))
            room = min(history, budget - sum(t[2] for t in system) - turn[2])
            held = system + recent[bisect_left(sums, sums[-1] - max(0, room)):]
            repeated, used = len(held), sum(t[2] for t in held)
        if role == "system" and not held:
            system = [turn]
        held.append(turn)
        used += turn[2]
    if held:
        yield _window(conv, number, held, repeated)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of conversations given as rows (conv_id, turn, role, text).

    Prefix sums of the turns' word counts choose windows of whole turns within ``budget``; a
    longer turn gets a window of its own. A window after the first repeats a leading system
    turn and up to ``history`` words of the latest turns. ``n_repeated`` counts these, and their
    texts are outside the loss mask, so every assistant text is trained on once. ``loss`` holds
    character ranges of the window's text.

    A null role or text counts as empty. Turns of equal number are ordered by role and text;
    repeated rows are repeated turns; rows with a null conv_id form one conversation. A task
    holds one window at a time, however long a conversation is.
    """
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for conv, group in groupby(rows, key=lambda r: None if pd.isna(r[0]) else int(r[0])):
            for window in windows_of(conv, ((r[2], r[3]) for r in group), budget, history):
                out.append(window)
                if len(out) == 500:
                    yield pd.DataFrame(out).astype({"conv_id": "Int64"})
                    out = []
        if out:
            yield pd.DataFrame(out).astype({"conv_id": "Int64"})

    clean = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(write, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """Check sums of conversations, read from their windows without the repeated turns:
    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for conv, group in groupby(rows, key=lambda r: None if pd.isna(r[0]) else int(r[0])):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            count = loss_chars = chars = 0
            for _, _, text, _, repeated, spans in group:
                chars += len(text)
                for role, body in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    count += 1
                for span in spans:
                    body = unescape(text[span["start"]:span["end"]])
                    loss.update(body.encode())
                    loss_chars += len(body)
            out.append((conv, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
