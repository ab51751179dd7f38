"""Token-id files in patched frame-of-reference blocks.

Ids are stored in blocks of 256.  A block subtracts its minimum and packs the
differences at the width that fits a chosen share of them.  The few that need
more bits go to the block's exception list.  An index gives the start of every
block, so a reader can open any span without unpacking the rest.

Layout of a file row (``payload`` little-endian):

* ``doc_ids``, ``doc_tokens`` - the documents in it, in order
* ``block_starts`` - byte offset of each block in ``payload``
* a block: minimum (u32), width (u8), 0 (u8), number of exceptions (u16), then
  ``8 * width`` u32 words holding 8 lanes of 32 packed values each, then the
  exceptions' positions (u8 each) and their full differences (u32 each)

The last block of a row is filled up with its minimum.  Rows hold whole
documents.  Spark's Parquet writer stores them, so a lost executor's attempt
leaves no partial file and any file system that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.encoding import byte_batches, word_encoder

BLOCK, LANES = 256, 8
ROWS = BLOCK // LANES
HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("zero", "u1"), ("patches", "<u2")])


def _lane_pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 256) values under ``width`` bits as (blocks, 8 * width) words."""
    rows = values.reshape(-1, ROWS, LANES).astype(np.uint32)
    words = np.zeros((len(rows), width, LANES), np.uint32)
    for i in range(ROWS):
        word, shift = divmod(i * width, 32)
        words[:, word] |= rows[:, i] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= rows[:, i] >> np.uint32(32 - shift)
    return words.reshape(len(rows), width * LANES)


def _lane_unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = words.reshape(-1, width, LANES)
    values = np.zeros((len(lanes), ROWS, LANES), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(ROWS if width else 0):
        word, shift = divmod(i * width, 32)
        values[:, i] = lanes[:, word] >> np.uint32(shift)
        if shift + width > 32:
            values[:, i] |= lanes[:, word + 1] << np.uint32(32 - shift)
        values[:, i] &= mask
    return values.reshape(len(lanes), BLOCK)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bit length of each value."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack_ids(ids: np.ndarray, percentile: float = 98.0) -> tuple[bytes, np.ndarray]:
    """The payload of ``ids`` and the byte offset of each block."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    n = -(-len(ids) // BLOCK)
    lows = np.minimum.reduceat(ids, np.arange(0, len(ids), BLOCK)).astype(np.uint32)
    blocks = np.repeat(lows, BLOCK)
    blocks[: len(ids)] = ids
    rest = blocks.reshape(n, BLOCK) - lows[:, None]
    bits = _bits(rest)
    rank = min(BLOCK - 1, int(np.ceil(BLOCK * percentile / 100)) - 1)
    widths = np.partition(bits, rank, axis=1)[:, rank]
    over = bits > widths[:, None]
    patches = over.sum(axis=1)
    sizes = HEAD.itemsize + 4 * LANES * widths.astype(np.int64) + 5 * patches
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    heads = np.zeros(n, HEAD)
    heads["low"], heads["width"], heads["patches"] = lows, widths, patches
    out[starts[:, None] + np.arange(HEAD.itemsize)] = heads.view(np.uint8).reshape(n, -1)
    for width in np.unique(widths).tolist():
        if width:
            at = np.flatnonzero(widths == width)
            packed = _lane_pack(rest[at] & np.uint32((1 << width) - 1), width).astype("<u4").view(np.uint8)
            out[starts[at, None] + HEAD.itemsize + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(over)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(patches) - patches, patches)
    tail = starts + HEAD.itemsize + 4 * LANES * widths.astype(np.int64)
    out[tail[block] + nth] = position
    values = rest[block, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(tail[block] + patches[block] + 4 * nth)[:, None] + np.arange(4)] = values
    return out.tobytes(), starts


def unpack_ids(payload: bytes, block_starts: np.ndarray, start: int, length: int) -> np.ndarray:
    """``length`` ids from position ``start`` on, opening only the blocks that hold them."""
    if length <= 0:
        return np.zeros(0, np.uint32)
    first = start // BLOCK
    starts = np.asarray(block_starts, np.int64)[first : (start + length - 1) // BLOCK + 1]
    data = np.frombuffer(payload, np.uint8)
    heads = data[starts[:, None] + np.arange(HEAD.itemsize)].view(HEAD)[:, 0]
    widths, patches = heads["width"].astype(np.int64), heads["patches"].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        words = data[starts[at, None] + HEAD.itemsize + np.arange(4 * LANES * width)].view("<u4")
        values[at] = _lane_unpack(words, width)
    block = np.repeat(np.arange(len(starts)), patches)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(patches) - patches, patches)
    tail = starts + HEAD.itemsize + 4 * LANES * widths
    full = data[(tail[block] + patches[block] + 4 * nth)[:, None] + np.arange(4)].view("<u4")[:, 0]
    values[block, data[tail[block] + nth]] = full
    values += heads["low"][:, None]
    return values.reshape(-1)[start - first * BLOCK :][:length]


FILE_ROW = (
    "part long, part_start long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, block_starts array<bigint>, payload binary"
)


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, percentile: float = 98.0) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text is the end id alone.  Null document ids come first,
    rows with equal ids follow each other in no set order, other columns are
    ignored, and an empty table gives a file without rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for group in byte_batches(rows, lambda r: len(r[1])):
                ids, counts = encoder.ids([text for _, text in group])
                ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                payload, starts = pack_ids(ids, percentile)
                row = (part, before, len(ids), [doc for doc, _ in group], counts + 1, starts, payload)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)
                before += len(ids)

    whole, many = pa.int64(), pa.list_(pa.int64())
    types = [whole, whole, whole, many, many, many, pa.binary()]
    names = [column.split()[0] for column in FILE_ROW.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, FILE_ROW).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the ids of all documents before it in the file.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["payload"], row["block_starts"], 0, row["n_tokens"]).astype("<u4")
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                own = [ids[a:b].tobytes() for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    rows = spark.read.schema(FILE_ROW).parquet(path)
    # One row per task that wrote the file, however large the file is.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    )
    placed = rows.join(F.broadcast(parts.select("part", "before")), "part").withColumn("start", F.coalesce("before", F.lit(0)) + F.col("part_start"))
    return placed.select("start", "n_tokens", "doc_ids", "doc_tokens", "block_starts", "payload").mapInArrow(
        decoded, "doc_id long, start long, n_tokens long, token_ids binary"
    )
