"""Detection and removal of periodic runs: stretches of text that repeat the same words over and over.

A run repeats ``period`` words at least three times without a break.  Runs are
found through string synchronising sets, one scale after another:

* **Synchronising positions.**  At scale ``t`` every window of ``t`` words has a
  hash.  A position is chosen if the least hash among the windows that start in
  the next ``t + 1`` places is that of its own window or of the one after it.
  The choice depends only on the next ``2 t`` words, so a run chooses the same
  positions in each of its repetitions.
* **Proposed periods.**  Two successive chosen positions with the same two or
  three windows after them propose their distance as a period.  The scales
  4, 8, 16, ... cover all periods from 6 words on.
* **Highly periodic regions.**  Windows inside a run of a much smaller period
  are no candidates for the least hash, as their hashes repeat; those runs are
  known from the scales before.  Periods of up to 5 words are found by comparing
  neighbours directly.

Each proposal is compared word by word in both directions, which gives the
whole run or shows that there is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerspark.llm.encoding import Numbered, byte_batches
from ledgerspark.llm.substring import sliding_minimum, without_words

MIN_WORDS = 24
DIRECT = 5  # periods up to this are found without synchronising positions
FIRST_SCALE = 4
GROUP_BYTES = 2 << 20
RUN = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))
RUN_ARROW = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes, in which their order counts."""
    x = (left ^ right >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + right
    return (x ^ x >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)


def joined_texts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts as numbers, with a number of its own before each text and at the end, and where each text starts."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    table = Numbered()
    numbers = np.fromiter((table[word] for words in texts for word in words), np.int64, int(counts.sum()))
    borders = np.concatenate([[0], np.cumsum(counts)])
    return np.insert(numbers, borders, -1 - np.arange(len(borders))), borders[:-1] + np.arange(1, len(borders))


def repeated_stretches(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of each longest stretch that repeats ``period`` words three times or more."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    first, last = edges[::2], edges[1::2]
    whole = last - first >= 2 * period
    yield from zip(first[whole].tolist(), (last[whole] + period).tolist(), strict=True)


def stretch_around(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` that repeats ``period`` words.

    The numbers at both ends of ``words`` occur nowhere else, so each search ends.
    """
    first, last, step = at, at, 64
    while True:
        high = min(last + step, len(words) - period)
        differs = np.flatnonzero(words[last:high] != words[last + period : high + period])
        if len(differs):
            last += int(differs[0])
            break
        last, step = high, 2 * step
    step = 64
    while True:
        low = max(0, first - step)
        differs = np.flatnonzero(words[low:first] != words[low + period : first + period])
        if len(differs):
            first = low + int(differs[-1]) + 1
            break
        first, step = low, 2 * step
    return first, last + period


def synchronising_positions(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions chosen by the least hash of a window of ``scale`` words; ``periodic`` windows are no candidates."""
    none = np.uint64(2**64 - 1)
    candidates = np.where(periodic, none, hashes)
    least = sliding_minimum(candidates, scale + 1)
    return np.flatnonzero((least != none) & ((least == candidates[: len(least)]) | (least == candidates[scale:])))


def proposed_periods(hashes: np.ndarray, chosen: np.ndarray, scale: int, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of successive chosen positions that the same ``windows`` windows follow."""
    chosen = chosen[chosen < len(hashes) - (windows - 1) * scale]
    context = hashes[chosen]
    for k in range(1, windows):
        context = pair_hashes(context, hashes[chosen + k * scale])
    order = np.argsort(context, kind="stable")
    at, distance = chosen[order][:-1], np.diff(chosen[order])
    shortest = 3 * scale // 2 if windows == 2 else 2 * scale + 1
    good = (context[order][1:] == context[order][:-1]) & (distance >= shortest) & (distance <= windows * scale)
    at, distance = at[good], distance[good]
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    # A position close behind another of the same distance lies in the same stretch.
    new = np.ones(len(at), bool)
    new[1:] = (distance[1:] != distance[:-1]) | (np.diff(at) > windows * scale)
    return at[new], distance[new]


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs of at least three repetitions, as rows of start, end and smallest period, for texts as ``joined_texts`` gives them."""
    runs: dict[tuple[int, int], int] = {}  # in ascending order of periods, so that the smallest of a run is kept
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        for stretch in repeated_stretches(words, period):
            runs.setdefault(stretch, period)
    ends = np.append(starts[1:], len(words))
    size = np.concatenate([[0], np.repeat(ends - starts, ends - starts)])
    at = np.arange(len(words))
    hashes, scale = words.astype(np.uint64), 1
    while True:
        if scale >= FIRST_SCALE:
            # Runs of this scale's periods have four and a half times its length.
            long = size[at] > 9 * scale // 2
            at, hashes = at[long], hashes[long]
        if len(hashes) <= 3 * scale:
            break
        if scale >= FIRST_SCALE:
            change = np.zeros(len(words) + 1, np.int64)
            for (first, last), period in runs.items():
                if 3 * period <= scale <= last - first:
                    change[first] += 1
                    change[last - scale + 1] -= 1
            chosen = synchronising_positions(hashes, scale, np.cumsum(change)[at] > 0)
            for windows in (2, 3):
                for place, period in zip(*(a.tolist() for a in proposed_periods(hashes, chosen, scale, windows)), strict=True):
                    first, last = stretch_around(words, int(at[place]), period)
                    if last - first >= 3 * period:
                        runs.setdefault((first, last), period)
        hashes = pair_hashes(hashes[:-scale], hashes[scale:])
        at, scale = at[: len(hashes)], 2 * scale
    return np.array([(*stretch, period) for stretch, period in runs.items()], np.int64).reshape(-1, 3)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each periodic run of ``text`` cut down to its first repetition.

    ``runs`` lists all runs of at least ``min_words`` words and three
    repetitions by start and period, as word number from 0, length and smallest
    period in words; no neighbouring word goes on with the period.  ``n_words``
    counts the words before the cut.  Each word that lies in a run behind its
    first period goes, with the white space after it; all else stays as it is.

    A null text has no words and stays null.  Both columns replace those of
    the same names; all others stay, null ids and repeated rows too.  A text is
    held whole by one worker, however long it is.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((k, text.as_py()) for k, text in enumerate(batch.column("text")))
            for group in byte_batches(rows, lambda r: len(r[1] or b""), GROUP_BYTES):
                texts = [text for _, text in group]
                split = [(text or b"").split() for text in texts]
                words, starts = joined_texts(split)
                runs = find_runs(words, starts)
                runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                owner = np.searchsorted(starts, runs[:, 0], "right") - 1
                found: list[list[dict[str, int]]] = [[] for _ in texts]
                for k in np.unique(owner).tolist():
                    gone = np.zeros(len(split[k]), bool)
                    for first, last, period in (runs[owner == k] - [starts[k], starts[k], 0]).tolist():
                        found[k].append({"start": first, "length": last - first, "period": period})
                        gone[first + period : last] = True
                    texts[k] = without_words(texts[k], gone)
                part = batch.slice(group[0][0], len(group))
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                columns |= {"text": pa.array(texts, pa.binary()), "n_words": pa.array(map(len, split), pa.int64()), "runs": pa.array(found, RUN_ARROW)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    typed = docs.drop("n_words", "runs").withColumn("text", F.col("text").cast("binary"))
    schema = StructType([*typed.schema, StructField("n_words", LongType()), StructField("runs", RUN)])
    return typed.mapInArrow(collapsed, schema).withColumn("text", F.col("text").cast("string"))


def strongest_run(runs: str = "runs") -> Column:
    """The run with most repetitions, counted exactly; ties go to the smaller start, then to the smaller period."""

    def before(a: Column, b: Column) -> Column:
        left, right = b["length"] * a["period"], a["length"] * b["period"]
        return F.when(left != right, F.when(left < right, -1).otherwise(1)).otherwise(0)

    return F.get(F.array_sort(runs, before), F.lit(0))
