"""SimHash near-duplicates through a self-join of a binary trie.

Two fingerprints are linked when they differ in a few bits.  Fingerprints form
a binary trie.  The join walks pairs of its nodes together, counts the bits in
which their paths differ, and drops a pair once it exceeds the bit budget.

To share this work out, the 64 bits are cut into blocks.  Fingerprints that
differ in ``d`` bits agree on all but ``d`` blocks.  For each choice of ``d``
blocks, those blocks go to the bottom of the trie, and each subtree below
equal upper bits is joined in one task.  A subtree of distinct fingerprints is
bounded by its depth: 22 levels at most for two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components, joined_lows
from ledgerspark.session import run_dir

SEED = 42
CHUNK = 1 << 16
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    pairs = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[k : k + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long.

    Texts are compared with A-Z in lower case.  A text of fewer words than a
    shingle is one shingle; a null text has no words.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, bits long")


def block_layout(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each choice of ``max_bits`` blocks: the mask of the other bits, and shift and width of the chosen blocks."""
    n = max_bits + 4
    edges = [round(64 * k / n) for k in range(n + 1)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]
    layout = []
    for chosen in combinations(blocks, max_bits):
        below = sum(((1 << width) - 1) << shift for shift, width in chosen)
        layout.append((~below & (1 << 64) - 1, list(chosen)))
    return layout


def trie_pairs(values: np.ndarray, groups: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs in a group that differ in at most ``max_bits`` of their lowest ``depth`` bits.

    ``values`` are distinct in a group and sorted by group and value.  A node is
    the range of positions that share a path.
    """
    ones = [np.concatenate([[0], np.cumsum(values >> np.uint64(d) & np.uint64(1), dtype=np.int64)]) for d in range(depth)]
    lo = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    roots = np.stack([lo, np.append(lo[1:], len(values))])
    none = np.zeros((5, 0), np.int64)
    stack = [(depth, roots[:, roots[1] - roots[0] > 1], none)]
    while stack:
        level, nodes, pairs = stack.pop()
        if not nodes.size and not pairs.size:
            continue
        if not level:
            yield pairs[0], pairs[2]
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(level, nodes, pairs[:, :half]), (level, nodes[:, :0], pairs[:, half:])]
            continue
        level -= 1
        count = ones[level]
        lo, hi = nodes
        mid = hi - (count[hi] - count[lo])
        inner = np.concatenate([np.stack([lo, mid]), np.stack([mid, hi])], axis=1)
        alo, ahi, blo, bhi, errors = pairs
        amid, bmid = ahi - (count[ahi] - count[alo]), bhi - (count[bhi] - count[blo])
        met = np.concatenate(
            [
                np.stack([lo, mid, mid, hi, np.ones_like(lo)]),
                np.stack([alo, amid, blo, bmid, errors]),
                np.stack([amid, ahi, bmid, bhi, errors]),
                np.stack([alo, amid, bmid, bhi, errors + 1]),
                np.stack([amid, ahi, blo, bmid, errors + 1]),
            ],
            axis=1,
        )
        met = met[:, (met[1] > met[0]) & (met[3] > met[2]) & (met[4] <= max_bits)]
        stack.append((level, inner[:, inner[1] - inner[0] > 1], met))


def links(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect the same distinct ``bits`` as all pairs within ``max_bits`` do."""
    layout = block_layout(max_bits)
    depth = max(sum(width for _, width in chosen) for _, chosen in layout)

    def below(bits: np.ndarray, table: np.ndarray) -> np.ndarray:
        out = np.zeros(len(bits), np.uint64)
        for k, (_, chosen) in enumerate(layout):
            at = table == k
            for shift, width in chosen:
                out[at] = out[at] << np.uint64(width) | bits[at] >> np.uint64(shift) & np.uint64((1 << width) - 1)
        return out

    def joined(bits: np.ndarray, table: np.ndarray, upper: np.ndarray) -> pa.RecordBatch:
        lower = below(bits.view(np.uint64), table)
        order = np.lexsort((lower, upper, table))
        bits, lower, upper, table = bits[order], lower[order], upper[order], table[order]
        new = np.concatenate([[True], (upper[1:] != upper[:-1]) | (table[1:] != table[:-1])])
        low = joined_lows(len(bits), trie_pairs(lower, np.cumsum(new), depth, max_bits))
        at = np.flatnonzero(low != np.arange(len(low)))
        return pa.RecordBatch.from_arrays([pa.array(bits[at]), pa.array(bits[low[at]])], ["a", "b"])

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns, strict=True)]
            if not len(rows[0]):
                continue
            # The last subtree may go on in the next batch.
            last = (rows[1] == rows[1][-1]) & (rows[2] == rows[2][-1])
            cut = int(np.argmax(last))
            if cut:
                yield joined(*(r[:cut] for r in rows))
            held = [r[cut:] for r in rows]
        if len(held[0]):
            yield joined(*held)

    signed = [mask - (1 << 64) if mask >> 63 else mask for mask, _ in layout]
    tables = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("table"), F.col("bits").bitwiseAND(mask).alias("upper")) for k, mask in enumerate(signed)]))
    rows = values.select("bits", tables.alias("t")).select("bits", "t.table", "t.upper")
    return rows.repartition("table", "upper").sortWithinPartitions("table", "upper").mapInArrow(walked, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Fingerprints at ``max_bits`` differing bits or fewer are linked, documents
    without words (fingerprint zero) like any others.  ``component_id`` is the
    smallest document id that links reach.  Repeated rows give repeated rows.
    Null ids stay null and never become a component's id.  Other columns are
    ignored.
    """
    folder = run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.schema("doc_id long, bits long").parquet(f"{folder}/fingerprints")
    values = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(spark, links(values, max_bits))
    rooted = values.join(roots, values["bits"] == roots["node"], "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_value = rooted.join(smallest, "root").select("bits", "component_id")
    text = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return marked.join(by_value, "bits").select("doc_id", text.alias("fingerprint"), "component_id")
