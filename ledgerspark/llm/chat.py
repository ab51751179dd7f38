r"""Chat formatting with prefix trees.

Conversations that begin with the same turns share them.  Sorted by their
turns, they come in depth-first order of the tree that their beginnings form,
so each task lays out its own range of the tree.  It fills sequences of a
bounded number of tokens; within a sequence, a shared turn is there once.
Every turn knows the spans of its ancestors, which are what its tokens attend
to besides themselves, and positions count along the path from the root.  A
conversation that has no room starts the next sequence, with all its turns.

A turn is written as ``<turn ROLE>``, a line break, the text, ``</turn>`` and a
line break.  A backslash goes before each control string and backslash inside
a text, so a text can hold the template's own marks and still be read back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 8192
SEQUENCE_CONVERSATIONS = 4096
USER_MARKS = re.compile(r"\\|(?=</?turn)")
ROLE_MARKS = re.compile(r"([\\<>])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

SEQUENCES = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("turns", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ancestors", pa.list_(pa.list_(pa.int32())))]))),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
    ]
)
SEQUENCE_COLUMNS = (
    "sequence_id long, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "turns array<struct<start:int,length:int,ancestors:array<array<int>>>>, conversations array<struct<conv_id:long,last_turn:int>>"
)


def escape(text: str) -> str:
    return USER_MARKS.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """The three parts of a formatted turn: its opening, the escaped text and its end."""
    return f"<turn {ROLE_MARKS.sub(r'\\\1', role)}>\n", escape(text), "</turn>\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one thread
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # in a text they are ordinary text
    return tokenizer


class _Sequence:
    """One sequence while it is filled."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.loss: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the conversation shares with the one before it."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, turn: tuple[str, str], parts: list[list[int]], loss: bool) -> None:
        start, length = len(self.ids), sum(map(len, parts))
        ancestors: list[list[int]] = []
        if self.path:
            parent = self.turns[self.path[-1][1]]
            ancestors = [*map(list, parent["ancestors"])]
            if ancestors and ancestors[-1][1] == parent["start"]:
                ancestors[-1][1] += parent["length"]
            else:
                ancestors.append([parent["start"], parent["start"] + parent["length"]])
        depth = sum(b - a for a, b in ancestors)
        for part, counted in zip(parts, (False, loss, False), strict=True):
            self.ids += part
            self.loss += [counted] * len(part)
        self.positions += range(depth, depth + length)
        self.path.append((turn, len(self.turns)))
        self.turns.append({"start": start, "length": length, "ancestors": ancestors})


def format_conversations(conversations: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, loss_role: str = "assistant") -> DataFrame:
    """Sequences of merged conversations.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and
    ``text``.  Turns go by ``turn`` (nulls first), then role and text; repeated
    rows are repeated turns.  Null roles and texts count as empty, rows without
    a conversation id form one conversation, and other columns are ignored.

    A row per sequence: ``token_ids``, ``position_ids``, ``loss_mask`` (true on
    the texts of ``loss_role``), ``turns`` with their span and the spans of
    their ancestors, and ``conversations`` with the last turn of each.  Only a
    conversation longer than ``sequence_tokens`` makes a longer sequence.
    """

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 33
        now = _Sequence()

        def encoded(turns: list[tuple[str, str]]) -> list[list[list[int]]]:
            parts = [part for turn in turns for part in format_turn(*turn)]
            ids = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            return [ids[k : k + 3] for k in range(0, len(ids), 3)]

        def finished() -> pa.RecordBatch:
            row = {"sequence_id": next_id, "token_ids": now.ids, "position_ids": now.positions, "loss_mask": now.loss}
            return pa.RecordBatch.from_pylist([row | {"turns": now.turns, "conversations": now.conversations}], SEQUENCES)

        for batch in batches:
            for conv_id, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                turns = [(t["role"], t["text"]) for t in own.as_py()]
                shared = now.shared(turns)
                new = encoded(turns[shared:])
                full = len(now.ids) + sum(len(p) for parts in new for p in parts) > sequence_tokens
                if now.conversations and (full or len(now.conversations) == SEQUENCE_CONVERSATIONS):
                    yield finished()
                    next_id, now = next_id + 1, _Sequence()
                    new, shared = encoded(turns[:shared]) + new, 0
                del now.path[shared:]
                for turn, parts in zip(turns[shared:], new, strict=True):
                    now.add(turn, parts, turn[0] == loss_role)
                now.conversations.append({"conv_id": conv_id, "last_turn": now.path[-1][1]})
        if now.conversations:
            yield finished()

    known = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *known)
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(laid_out, SEQUENCE_COLUMNS)


def read_conversations(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every conversation of the sequences: ``conv_id``, ``formatted``, ``turns`` (role and text) and ``loss_text``.

    Each is put together from the spans that its last turn attends to.
    ``loss_text`` is the unescaped text under the loss mask.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for row in batch.to_pylist():
                ids, loss, known = np.array(row["token_ids"]), np.array(row["loss_mask"], bool), {}
                for conversation in row["conversations"]:
                    last = conversation["last_turn"]
                    if last not in known:
                        known.clear()  # equal conversations follow each other
                        turn = row["turns"][last]
                        spans = [*turn["ancestors"], [turn["start"], turn["start"] + turn["length"]]]
                        at = np.concatenate([np.arange(a, b) for a, b in spans])
                        formatted = tokenizer.decode(ids[at].tolist(), skip_special_tokens=False)
                        under = tokenizer.decode(ids[at[loss[at]]].tolist(), skip_special_tokens=False)
                        turns = [{"role": role, "text": text} for role, text in parse_turns(formatted)]
                        known[last] = {"formatted": formatted, "turns": turns, "loss_text": unescape(under)}
                    yield pa.RecordBatch.from_pylist([{"conv_id": conversation["conv_id"]} | known[last]], READ)

    return sequences.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_text string")


READ = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
    ]
)
