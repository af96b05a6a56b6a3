"""Conversations as training windows under a token budget.

A conversation becomes one or more windows of whole turns. Running sums of the turns' tokens decide
where a window ends and how far back the next one repeats turns as context. A system turn at the
start stands in every window. Only assistant texts that no earlier window held are targets of the
loss, so each is learned once.

Each turn is written as ``<s>[INST] role [/INST]text</s>``. Where a role or text itself holds one of
these marks, a backslash after the mark's first character takes its meaning away; marks that already
have backslashes get one more, so every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.llm.text_bytes import beside_texts
from thresher.llm.token_counts import byte_level_encoding, count_tokens

#: Tokens of a window, and those of them that repeated turns may take beside the system turn.
BUDGET, HISTORY = 1024, 256

_MARK = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_MASKED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.S)


def escape(text: str) -> str:
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _MASKED.sub(r"\1\2\3", text)


def turn_start(role: str) -> str:
    return f"<s>[INST] {escape(role)} [/INST]"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Windows:
    """The windows of one conversation; it holds the turns of one window and its history only."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple | None = None
        self.turns: list[tuple] = []  # tokens before the turn, its tokens, start, text, is a target
        self.fresh = 0  # turns before this one repeat an earlier window
        self.total = 0
        self.number = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[dict]:
        turn = (self.total, tokens, turn_start(role), escape(text), role == "assistant")
        fixed = self.system[1] if self.system and self.number else 0
        if len(self.turns) > self.fresh and fixed + self.total + tokens - self.turns[0][0] > self.budget:
            yield self.close()
            room = min(self.history, self.budget - tokens - (self.system[1] if self.system else 0))
            self.turns = [t for t in self.turns if self.total - t[0] <= room and t is not self.system]
            self.fresh = len(self.turns)
        if not self.total and not self.turns and role == "system":
            self.system = turn
        self.turns.append(turn)
        self.total += tokens

    def close(self) -> dict:
        parts = [(t, i >= self.fresh) for i, t in enumerate(self.turns)]
        if self.system and self.number:
            parts.insert(0, (self.system, False))
        text, loss, fresh = [], [], 0
        at = 0
        for (_, _, start, body, target), new in parts:
            if target and new:
                loss.append({"start": at + len(start), "end": at + len(start) + len(body)})
            text += [start, body, "</s>"]
            at += len(start) + len(body) + 4
            fresh = fresh if new else at
        self.number += 1
        return {"window": self.number - 1, "text": "".join(text), "fresh": fresh, "loss": loss}


def format_conversations(turns: DataFrame, definition: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of ``turns(conv_id, turn, role, text)``, in order within each partition.

    Returns conv_id, window (from 0), text, ``fresh`` (the character from which the turns are new) and
    ``loss`` (the spans of target texts, end exclusive). ``definition`` is the text of a byte-level
    BPE's JSON file, by which tokens are counted. A turn that exceeds the budget by itself still stays
    whole. Null roles and texts count as empty, rows without a conv_id are one conversation, repeated
    rows are turns of their own, and equal turn numbers are ordered by role and text.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)
    names = ["conv_id", "turn", "role"]
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])

    def count(texts: pa.Array, doc: pa.StructArray) -> list:
        encoding = byte_level_encoding(shared.value)
        return [[count_tokens(encoding, f"{turn_start(r)}{escape(t)}</s>") for r, t in zip(doc.field("role").to_pylist(), texts.to_pylist())]]

    counted = beside_texts(plain, [*names, "text"], "tokens long", count).select("doc.*", "tokens")
    kind = counted.schema["conv_id"].dataType.simpleString()
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = counted.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    result = f"conv_id {kind}, window long, text string, fresh long, loss array<struct<start:long,end:long>>"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_windows, kinds = None, None, None
        for batch in batches:
            if not len(batch):
                continue
            kinds = kinds or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("window", pa.int64()), ("text", pa.string()), ("fresh", pa.int64()),
                                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
            done = []
            for row in batch.to_pylist():
                if open_windows is None or row["conv_id"] != now:
                    if open_windows:
                        done.append({"conv_id": now} | open_windows.close())
                    now, open_windows = row["conv_id"], _Windows(budget, history)
                done += [{"conv_id": now} | w for w in open_windows.add(row["role"], row["text"], row["tokens"])]
            if done:
                yield pa.RecordBatch.from_pylist(done, kinds)
        if open_windows:
            yield pa.RecordBatch.from_pylist([{"conv_id": now} | open_windows.close()], kinds)

    return ordered.mapInArrow(fill, result)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says, one row for each conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn in order, and
    ``loss_sha256`` all target texts, both as read back from the formatted text. ``windows`` must come
    as ``format_conversations`` returns it, in order and whole within each partition.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    result = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_windows long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kinds = None, None

        def told() -> dict:
            return {"conv_id": now["conv_id"], "n_turns": now["turns"], "turns_sha256": now["all"].hexdigest(), "loss_chars": now["loss"],
                    "loss_sha256": now["targets"].hexdigest(), "formatted_chars": now["chars"], "n_windows": now["windows"]}

        for batch in batches:
            if not len(batch):
                continue
            kinds = kinds or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now:
                        done.append(told())
                    now = {"conv_id": row["conv_id"], "turns": 0, "all": hashlib.sha256(), "loss": 0, "targets": hashlib.sha256(), "chars": 0, "windows": 0}
                for role, text in read_turns(row["text"][row["fresh"] :]):
                    now["turns"] += 1
                    now["all"].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"] : span["end"]])
                    now["loss"] += len(target)
                    now["targets"].update(target.encode())
                now["chars"] += len(row["text"])
                now["windows"] += 1
            if done:
                yield pa.RecordBatch.from_pylist(done, kinds)
        if now:
            yield pa.RecordBatch.from_pylist([told()], kinds)

    return windows.mapInArrow(read, result)
