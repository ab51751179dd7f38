"""Packing of documents into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows.  What is left
of each document is packed longest first, each piece into the open window with
the least room that still takes it.  A segment tree over the possible amounts
of room finds that window in logarithmic time.

Every task packs its own documents, in rounds of a bounded number of ids, so
nothing is shuffled and no task holds more than one round.  A round leaves a
few windows short, out of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.encoding import byte_batches, word_encoder

ROUND_IDS = 8 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class RoomTree:
    """Open windows by the room they have left."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The open window with the least room of ``length`` or more, and that room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset of each length (all at most ``size``), and the number of windows."""
    tree, windows = RoomTree(size), 0
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at, room = tree.take_tightest(n) or (windows, size)
        windows += room == size and at == windows
        window[i], offset[i] = at, size - room
        if room > n:
            tree.put(at, room - n)
    return window, offset, windows


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``size`` ids.

    A document is its text's ids and then ``end_id``.  One row per piece: the
    document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``token_ids`` (little-endian
    unsigned 32-bit).  A null or empty text is the end id alone; repeated rows
    are packed as documents of their own; null ids stay null; other columns are
    ignored; an empty table gives no piece.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 33
        rest, held = [], 0

        def out(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            for group in byte_batches(rows, lambda r: len(r[6]) + 48):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == 6 else pa.int64()) for k, c in enumerate(zip(*group, strict=True))],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
                )

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, rest, held
            window, offset, windows = best_fit_decreasing(np.array([r[2] for r in rest], np.int64), size)
            yield from out([(*r[:4], next_id + w, o, r[4]) for r, w, o in zip(rest, window.tolist(), offset.tolist(), strict=True)])
            next_id, rest, held = next_id + windows, [], 0

        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for group in byte_batches(rows, lambda r: len(r[1])):
                ids, counts = encoder.ids([text for _, text in group])
                full, end = [], 0
                for (doc, _), n in zip(group, counts.tolist(), strict=True):
                    own = np.append(ids[end : end + n], np.uint32(end_id)).astype("<u4")
                    end += n
                    for start in range(0, n + 1, size):
                        piece = own[start : start + size]
                        row = (doc, start, len(piece), n + 1)
                        if len(piece) == size:
                            full.append((*row, next_id, 0, piece.tobytes()))
                            next_id += 1
                        else:
                            rest.append((*row, piece.tobytes()))
                            held += len(piece)
                yield from out(full)
                if held >= ROUND_IDS:
                    yield from placed()
        if rest:
            yield from placed()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(packed, PIECES)


def sequences(pieces: DataFrame, size: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences of the packed pieces: ``sequence_id``, ``n_tokens`` and ``token_ids``.

    A sequence is padded with ``pad_id`` to ``size`` ids, unless its length is a
    power of two, which kernels take as it is.
    """
    used = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", F.hex("token_ids").alias("ids")))).alias("parts"),
    )
    ids = F.array_join(F.transform("parts", lambda p: p["ids"]), "")
    padded = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(F.lit(size))
    pad = pad_id.to_bytes(4, "little").hex().upper()
    return used.select("sequence_id", "n_tokens", F.unhex(F.rpad(ids, (8 * padded).cast("int"), pad)).alias("token_ids"))
