"""Removal of long repeated passages through a compacted de Bruijn graph.

Every window of ``window`` words is an edge of the graph, from its first to its
last ``window - 1`` words.  A passage that documents share is a path of edges.

* **Paths.**  Each window has an anchor: the least hash among the shorter word
  sequences in it.  Equal windows have equal anchors, and neighbours mostly
  share theirs.  A run of windows with one anchor is a path of the graph and is
  kept as one row, so a text becomes a row per twenty or so words.
* **Compaction.**  Paths meet at their anchor in a join.  If all documents with
  an anchor read the same words there, the path does not branch, and it is
  compared as a whole.  Only where documents part are single windows compared,
  once for each distinct path.
* **Verification.**  The first document of a path is its source.  A path counts
  as repeated only if a second digest, taken from the bytes of its words, is
  the same at the source's coordinates.  Single windows must agree in a second
  digest too.

No group of copies is ever gathered: documents meet only in aggregates that
Spark combines before the shuffle, and in joins whose hot keys it can split.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerspark.llm.encoding import byte_batches
from ledgerspark.session import run_dir

WINDOW = 50
ANCHOR_WORDS = 10
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
EDGES = "words long, place int, doc_id long, edge long, digest long"
PATHS = "doc_id long, version long, start int, n int, anchor long, words long, bytes long"


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of pairs of hashes."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive items; equal sequences have equal hashes."""
    out, covered, power, step = None, 0, hashes, 1
    while True:
        if size & step:
            n = max(0, len(hashes) - covered - step + 1)
            out = power[:n] if out is None else _mix(out[:n], power[covered : covered + n])
            covered += step
        if covered == size:
            return out
        power = _mix(power[:-step], power[step:])
        step *= 2


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = size - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def word_hashes(words: list[bytes], digest: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> np.ndarray:
    return np.fromiter(map(digest, words), np.uint64, len(words))


def graph_paths(texts: list[bytes], window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """The paths of some texts: text number, first window, number of windows, anchor, digest of the words, digest of their bytes."""
    split = [text.split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = [word for own in split for word in own]
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    hashes = word_hashes(words)
    windows = sequence_hashes(hashes, window)
    span = window - anchor_words + 1
    anchors = sliding_minimum(sequence_hashes(hashes, anchor_words), span)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(texts)), counts)[: len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + window <= ends[text])  # windows in one text
    if not len(at):
        return graph_paths([], window, anchor_words)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (anchors[at[1:]] != anchors[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    first = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    # Periodic texts keep an anchor for long; a path's first and last window must cover all its words.
    new[(np.arange(len(at)) - first[run]) % span == 0] = True
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    start = at[first]
    digest = _mix(_mix(windows[start], windows[start + n - 1]), n.astype(np.uint64))
    joined = b" ".join(words)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    slices = zip(offsets[start].tolist(), (offsets[start + n + window - 1] - 1).tolist(), strict=True)
    checks = np.fromiter((xxhash.xxh64_intdigest(joined[a:b]) for a, b in slices), np.uint64, len(start))
    return text[start], start - (ends - counts)[text[start]], n, anchors[start], digest, checks


def covered_words(n_words: int, starts: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which words lie in runs of ``counts`` windows from ``starts`` on."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without some of its words and the white space after them."""
    spans = [m.span() for m in WORD.finditer(text)]
    keep, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8))).tolist()
    for first, last in zip(edges[::2], edges[1::2], strict=True):
        keep.append(text[at : spans[first][0]])
        at = spans[last][0] if last < len(spans) else len(text)
    return b"".join([*keep, text[at:]])


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``docs`` without passages that a document with a smaller ``doc_id`` has too.

    Each word in a window of ``window`` words that also starts in a document
    with a smaller id is cut out of ``text``, with the white space after it; all
    else stays as it is.  Windows are judged on the input.  ``n_words`` and
    ``n_removed`` are added and replace columns of these names.  Documents
    without an id or with a null text stay as they are, texts shorter than a
    window too, and rows with equal ids are never compared with each other.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for group in byte_batches(rows, lambda r: len(r[2])):
                text, start, n, *hashes = graph_paths([r[2] for r in group], window, anchor_words)
                keys = [np.array([r[k] for r in group], np.int64)[text] for k in (0, 1)]
                columns = [*keys, start.astype(np.int32), n.astype(np.int32), *(h.view(np.int64) for h in hashes)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [c.split()[0] for c in PATHS.split(", ")])

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, parts in zip(*batch.columns, strict=True):
                words = text.as_py().split()
                windows, digests = (sequence_hashes(word_hashes(words, h), window).view(np.int64) for h in (xxhash.xxh3_64_intdigest, xxhash.xxh64_intdigest))
                start, n, path = (c.to_numpy() for c in parts.values.flatten())
                place = np.concatenate([np.arange(k) for k in n])
                at = np.repeat(start, n) + place
                columns = np.repeat(path, n), place.astype(np.int32), np.full(len(at), doc.as_py()), windows[at], digests[at]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [c.split()[0] for c in EDGES.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                own = text.as_py()
                n_words.append(len((own or b"").split()))
                removed = np.zeros(0, bool)
                if repeats.is_valid:
                    removed = covered_words(n_words[-1], *(c.to_numpy() for c in repeats.values.flatten()), window)
                    own = without_words(own, removed)
                texts.append(own)
                n_removed.append(int(removed.sum()))
            kept = {c: batch.column(c) for c in batch.schema.names if c != "repeats"}
            kept |= {"text": pa.array(texts, pa.binary()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(kept.values()), list(kept))

    key, run = ["doc_id", "version"], F.struct("start", "n")
    folder = run_dir(spark, "substring")
    docs = docs.drop("n_words", "n_removed", "version", "repeats", "parts")
    # Two rows may share an id; the text's hash tells them apart.
    typed = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("binary"), "version": F.xxhash64("text")})
    texts = typed.select(*key, "text")
    texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(paths, PATHS).write.parquet(f"{folder}/paths")
    found = spark.read.schema(PATHS).parquet(f"{folder}/paths")

    anchors = found.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "start", "bytes")).alias("source"),
        F.max("doc_id").alias("last_doc"),
        (F.min("words") != F.max("words")).alias("branches"),
    )
    # Stored, so that the join meets two plain shuffles: only then can Spark split an anchor that many documents have.
    anchors.where("source.doc_id < last_doc").drop("last_doc").write.parquet(f"{folder}/anchors")
    shared = found.join(spark.read.parquet(f"{folder}/anchors").hint("merge"), "anchor")
    repeated = F.col("doc_id") > F.col("source.doc_id")
    whole = shared.where(~F.col("branches") & repeated & (F.col("bytes") == F.col("source.bytes")))
    whole.select(*key, run.alias("run")).write.parquet(f"{folder}/whole")

    # Each distinct path of a branching anchor is opened once, in its first document.
    branching = shared.where("branches").select(*key, "start", "n", "words")
    branching.write.parquet(f"{folder}/branching")
    branching = spark.read.parquet(f"{folder}/branching")
    opened = branching.groupBy("words").agg(F.min(F.struct(*key, "start", "n")).alias("at")).select("at.*", "words")
    parts = opened.groupBy(*key).agg(F.collect_list(F.struct("start", "n", "words")).alias("parts"))
    windows = texts.join(parts, key).select("doc_id", "text", "parts").mapInArrow(single_windows, EDGES)
    windows.write.parquet(f"{folder}/edges")
    edges = spark.read.schema(EDGES).parquet(f"{folder}/edges")
    first = edges.groupBy("edge", "digest").agg(F.min("doc_id").alias("first_doc"))
    readers = edges.join(first, ["edge", "digest"]).groupBy("words").agg(F.collect_list(F.struct("place", "first_doc")).alias("first"))
    readers.write.parquet(f"{folder}/readers")
    readers = spark.read.parquet(f"{folder}/readers").hint("merge")
    single = branching.join(readers, "words").select(*key, "start", F.explode(F.filter("first", lambda f: f["first_doc"] < F.col("doc_id"))).alias("edge"))
    runs = single.select(*key, F.struct((F.col("start") + F.col("edge.place")).alias("start"), F.lit(1).alias("n")).alias("run"))
    runs = runs.union(spark.read.parquet(f"{folder}/whole"))
    repeats = runs.groupBy(*key).agg(F.collect_list("run").alias("repeats"))
    out = typed.join(repeats, key, "left").drop("version")
    schema = StructType([*out.drop("repeats").schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return out.mapInArrow(cut, schema).withColumn("text", F.col("text").cast("string"))
