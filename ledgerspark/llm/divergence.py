"""How far the vocabulary of each source departs from the other sources of its language.

Term frequencies come from a single pass over the texts:

* **Blocks.**  A task indexes texts in memory: for each term, the documents that
  have it and how often.  Once a bounded number of words is held, the block is
  closed, and its postings leave as a run sorted by term.
* **Merge.**  Runs are dealt into shards by the hash of language and term.
  Within a shard Spark's external sort merges them through a heap, spilling if it
  must, and successive postings of a term add up to its frequency per source.
* **Pair corrections.**  Nearly all terms are absent from most sources, where they
  have the source's base share.  The distance of two sources is therefore
  summed as if no term was in both, from each source's few distinct shares.
  Terms that both have then stream by and correct the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.encoding import Numbered, ragged_take
from ledgerspark.session import run_dir

BLOCK_WORDS = 1 << 21
PAIRS = 1 << 20  # corrected at once
SHARE = 10**9  # shares are whole numbers of billionths
SMOOTHING = 5
SALT = 32
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()  # all else becomes a space
RUNS = "lang string, source string, term string, n long, docs long"
TERMS = "lang string, term string, n long, docs long, postings array<struct<source: string, n: long>>"
CORRECTIONS = "lang string, a string, b string, correction long"


def _starts(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        differs = column[1:] != column[:-1] if isinstance(column, np.ndarray) else pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        new[1:] |= differs
    return np.flatnonzero(new)


class Block:
    """An index of some texts, held in memory."""

    def __init__(self) -> None:
        self.terms, self.groups = Numbered(), Numbered()
        self.numbers: list[np.ndarray] = []
        self.owners: list[int] = []
        self.words = 0

    def add(self, group: tuple[str, str], text: bytes) -> None:
        words = text.translate(LETTERS).split()
        self.numbers.append(np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words)))
        self.owners.append(self.groups[group])
        self.words += len(words)

    def run(self) -> pa.RecordBatch:
        """Occurrences and documents of each term in each group, sorted by term; the empty term marks every group."""
        names = sorted(self.terms)
        place = np.zeros(len(names), np.int64)
        place[np.fromiter(map(self.terms.__getitem__, names), np.int64, len(names))] = np.arange(1, len(names) + 1)
        owners = np.array(self.owners)
        rank = np.empty(len(owners), np.int64)
        rank[np.argsort(owners, kind="stable")] = np.arange(len(owners))
        own = np.repeat(rank, np.fromiter(map(len, self.numbers), np.int64, len(owners)))
        postings, counts = np.unique(place[np.concatenate(self.numbers)] * len(owners) + own, return_counts=True)
        term, group = postings // len(owners), np.sort(owners)[postings % len(owners)]
        marks = len(self.groups)
        first = _starts(term, group)
        n = np.add.reduceat(counts, first) if len(first) else counts
        docs = np.diff(np.append(first, len(term)))
        group = pa.array(np.concatenate([np.arange(marks), group[first]]))
        columns = [
            pa.array([lang for lang, _ in self.groups], pa.string()).take(group),
            pa.array([source for _, source in self.groups], pa.string()).take(group),
            pa.array([b"", *names], pa.binary()).cast(pa.string()).take(pa.array(np.concatenate([np.zeros(marks, np.int64), term[first]]))),
            pa.array(np.concatenate([np.zeros(marks, np.int64), n])),
            pa.array(np.concatenate([np.zeros(marks, np.int64), docs])),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def indexed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run for each block of texts."""
    block = Block()
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            block.add((lang.as_py(), source.as_py()), text.as_py())
            if block.words >= BLOCK_WORDS:
                yield block.run()
                block = Block()
    if block.owners:
        yield block.run()


def merged_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each language and term, from postings sorted by language, term and source."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()
        if rows:
            held = _summed(rows[0])
            last = int(_starts(held["lang"], held["term"])[-1])  # may go on in the next batch
            if last:
                yield _by_term(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield _by_term(held)


def _summed(rows: pa.RecordBatch) -> pa.RecordBatch:
    first = _starts(rows["lang"], rows["term"], rows["source"])
    sums = {c: pa.array(np.add.reduceat(rows[c].to_numpy(), first)) for c in ("n", "docs")}
    kept = rows.take(pa.array(first))
    return pa.RecordBatch.from_arrays([sums.get(c, kept[c]) for c in rows.schema.names], rows.schema.names)


def _by_term(rows: pa.RecordBatch) -> pa.RecordBatch:
    first = _starts(rows["lang"], rows["term"])
    postings = pa.StructArray.from_arrays([rows["source"], rows["n"]], ["source", "n"])
    columns = [
        rows["lang"].take(pa.array(first)),
        rows["term"].take(pa.array(first)),
        *(pa.array(np.add.reduceat(rows[c].to_numpy(), first)) for c in ("n", "docs")),
        pa.ListArray.from_arrays(pa.array(np.append(first, len(rows)), pa.int32()), postings),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "n", "docs", "postings"])


def pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share add to the distance they have if no term is in both.

    A task holds one sum for each pair of sources it has met, as the result does.
    """
    groups = Numbered()
    keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        lists = batch.column("postings")
        sizes = lists.value_lengths().to_numpy()
        source, share, base = lists.flatten().flatten()
        names = zip(np.repeat(batch.column("lang").to_numpy(zero_copy_only=False), sizes), source.to_pylist(), strict=True)
        code = np.fromiter((groups[name] for name in names), np.int64, len(source))
        share, base = share.to_numpy(), base.to_numpy()
        after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(source)) - 1  # postings of the same term that follow
        upto = np.cumsum(after)
        at = 0
        while at < len(after):
            end = max(at + 1, int(np.searchsorted(upto, upto[at] - after[at] + PAIRS, "right")))
            left = np.repeat(np.arange(at, end), after[at:end])
            right = ragged_take(np.arange(len(source)), np.arange(at, end) + 1, after[at:end])
            own = np.abs(share[left] - share[right]) + np.abs(base[left] - base[right])
            other = np.abs(share[left] - base[right]) + np.abs(share[right] - base[left])
            pair = np.minimum(code[left], code[right]) << 32 | np.maximum(code[left], code[right])
            keys, sums = np.concatenate([keys, pair]), np.concatenate([sums, own - other])
            order = np.argsort(keys, kind="stable")
            first = _starts(keys[order])
            sums = np.add.reduceat(sums[order], first) if len(first) else sums
            keys, at = keys[order][first], end
    names = list(groups)
    pairs = [(names[key >> 32][0], *sorted((names[key >> 32][1], names[key & 0xFFFFFFFF][1]))) for key in keys.tolist()]
    columns = [*(pa.array([pair[k] for pair in pairs], pa.string()) for k in range(3)), pa.array(sums)]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "correction"])


def share(n: str, total: str, terms: str) -> Column:
    """A smoothed share of ``total`` in billionths, at least one, exact for counts of up to 20 digits."""
    return F.expr(f"1 + ({SHARE}BD * CAST({n} + {SMOOTHING} AS DECIMAL(20, 0))) div CAST(greatest({total} + {SMOOTHING} * {terms}, 1) AS DECIMAL(20, 0))")


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """For each language and source: its distance to every other source, and the terms it uses more than its language does.

    Terms are runs of ASCII letters, in lower case, and of all other characters
    outside ASCII.  A language keeps the terms that at least ``min_docs`` of its
    documents have.  A source's share of a term is smoothed, so that absent
    terms have a share too.

    Rows with ``part`` "pair" give in ``value`` the summed difference of all
    shares to the source ``item``.  Rows with "term" give the ``top_terms``
    kept terms ``item`` of the source whose share exceeds the language's most.
    ``rank`` counts from 1 by ``value``, largest first, then by ``item``.

    Null texts, languages and sources count as empty.  Each row is a document,
    repeated ones too.  Sources without kept terms are compared like any
    other.  Other columns are ignored.
    """
    folder = run_dir(spark, "divergence")
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    runs = docs.select(*text, F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(indexed_blocks, RUNS)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    shards.mapInArrow(merged_runs, TERMS).where((F.col("docs") >= min_docs) | (F.col("term") == "")).write.parquet(f"{folder}/terms")
    terms = spark.read.schema(TERMS).parquet(f"{folder}/terms")

    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if(F.col("term") != "").alias("terms"))
    postings = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("postings"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    totals.withColumn("base", share("0", "total", "terms")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    shares = postings.where("term <> ''").join(sources, ["lang", "source"])
    shares = shares.select("lang", "source", "term", "base", share("n", "total", "terms").alias("share"), share("lang_n", "lang_total", "terms").alias("usual"))
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    shared = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "base")).alias("postings"))
    corrections = shared.where(F.size("postings") > 1).select("lang", "postings").mapInArrow(pair_corrections, CORRECTIONS)
    corrections = corrections.groupBy("lang", "a", "b").agg(F.sum("correction").alias("correction"))
    levels = shares.groupBy("lang", "source", "share").count().groupBy("lang", "source").agg(F.collect_list(F.struct("share", "count")).alias("levels"))
    profiles = sources.select("lang", "source", "terms", "base").join(levels, ["lang", "source"], "left")

    def side(name: str, salt: Column) -> DataFrame:
        return profiles.select("lang", "terms", F.col("source").alias(name), F.col("base").alias(f"base_{name}"), F.col("levels").alias(f"levels_{name}"), salt.alias("salt"))

    def alone(levels: str, other: str, gap: Column) -> Column:
        """What the terms of one source add if the other has none of them."""
        none = F.array().cast("array<struct<share: bigint, count: bigint>>")
        return F.aggregate(F.coalesce(levels, none), F.lit(0).cast("long"), lambda total, x: total + x["count"] * (F.abs(x["share"] - F.col(other)) - gap))

    left = side("a", F.pmod(F.xxhash64("source"), F.lit(SALT)).cast("int"))
    right = side("b", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1)))).drop("terms")
    gap = F.abs(F.col("base_a") - F.col("base_b"))
    pairs = left.join(right, ["lang", "salt"]).where("a < b")
    pairs = pairs.select("lang", "a", "b", (F.col("terms") * gap + alone("levels_a", "base_b", gap) + alone("levels_b", "base_a", gap)).alias("apart"))
    pairs = pairs.join(corrections, ["lang", "a", "b"], "left")
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    value = (F.col("apart") + F.coalesce("correction", F.lit(0))).alias("value")
    distances = pairs.select("lang", value, F.inline(both)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    return distances.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
