"""CSV files whose quoted values may run over several lines, read in parts of any size.

Whether a line feed ends a record depends on the quotes before it, up to the
start of the file.  Spark still reads a large file in several parts:

1. Each part is followed twice, as if it began outside and inside a quoted value.
   That gives one small row: where it would end, and how many records it would hold.
2. Chaining these rows tells where each part really begins.  Only the rows of
   files in several parts are needed for it, so there are as few as the input
   has parts of ``spark.sql.files.maxPartitionBytes``.
3. The parts are read again and cut into records.  Pieces of a record that
   crosses parts are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import run_dir

# From the start of a line: all fields that end on it, each with the comma after it.
WHOLE_FIELDS = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+')
OPEN_FIELD = re.compile(r'"[^"]*+(?:""[^"]*+)*+\Z')
CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+')
FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)'
QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)'
PARTS = "path string, part bigint, inside_after_outside boolean, inside_after_inside boolean, ends_from_outside bigint, ends_from_inside bigint"
PIECES = "path string, record_no bigint, part bigint, text string, open boolean"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is open at the end of a line, if one was ``inside`` at its start or not."""
    start = 0
    if inside:
        closing = CLOSING.match(line)
        if not closing:
            return True
        if closing.end() == len(line):
            return False
        start = closing.end() + 1
    return OPEN_FIELD.match(line, WHOLE_FIELDS.match(line, start).end()) is not None


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[tuple[str, bool]]]]:
    """The parts of files in a task, each with its lines and whether they hold a quote."""

    def rows() -> Iterator[tuple[str, int, str, bool]]:
        for batch in batches:
            quotes = pc.match_substring(batch.column("value"), '"')
            yield from zip(*(c.to_pylist() for c in (batch.column("path"), batch.column("part"), batch.column("value"), quotes)), strict=True)

    for key, own in groupby(rows(), key=lambda r: r[:2]):
        yield key, ((line, quoted) for _, _, line, quoted in own)


def followed_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, part), lines in _parts(batches):
        inside, ends = [False, True], [0, 0]
        for line, quoted in lines:
            for k in (0, 1):
                if quoted:
                    inside[k] = ends_inside(line, inside[k])
                ends[k] += not inside[k]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, part, *inside, *ends)], [c.split()[0] for c in PARTS.split(", ")])


def part_starts(parts: list) -> dict[tuple[str, int], tuple[int, bool]]:
    """For each further part of a file, the number of its first record and whether it begins inside a quoted value."""
    starts = {}
    for path, own in groupby(sorted(parts), key=lambda r: r[0]):
        record, inside = 1, False
        for _, part, *after in own:
            starts[path, part] = record, inside
            record, inside = record + after[2 + inside], after[inside]
    return starts


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files under ``folder``: ``path``, ``record_no`` from 1 and ``text``.

    A field that starts with a double quote runs to its closing quote, else to
    the end of the file; line feeds in it do not end the record.  Other quotes are
    plain text.  One carriage return before the line feed that ends a record is
    dropped.  A record is held whole by one worker.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")
    folder = run_dir(spark, "csv_records")
    lines.mapInArrow(followed_parts, PARTS).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    starts = part_starts([tuple(r) for r in parts.join(parts.where("part > 0").select("path"), "path", "left_semi").collect()])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, part), own in _parts(batches):
            record, inside = starts.get((path, part), (1, False))
            found, held = [], []
            for line, quoted in own:
                held.append(line)
                if quoted:
                    inside = ends_inside(line, inside)
                if not inside:
                    found.append((path, record, part, "\n".join(held), False))
                    record, held = record + 1, []
                if len(found) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)
                    found = []
            if held:
                found.append((path, record, part, "\n".join(held), True))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    names = [c.split()[0] for c in PIECES.split(", ")]
    lines.mapInArrow(pieces, PIECES).write.parquet(f"{folder}/pieces")
    stored = spark.read.schema(PIECES).parquet(f"{folder}/pieces")
    without_return = F.regexp_replace("text", r"\r\z", "")
    if not starts:
        text = F.when(F.col("open"), F.concat("text", F.lit("\n"))).otherwise(without_return)
        return stored.select("path", "record_no", text.alias("text"))
    # A piece that ends a record may belong to one that began in an earlier part.
    crossing = stored.where("open").select("path", "record_no").distinct()
    joined = stored.join(crossing, ["path", "record_no"], "left_semi").groupBy("path", "record_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "text"))), lambda p: p["text"]), "\n").alias("text"),
        F.every("open").alias("open"),
    )
    text = F.when(F.col("open"), F.concat("text", F.lit("\n"))).otherwise(without_return)
    whole = stored.join(crossing, ["path", "record_no"], "left_anti").select("path", "record_no", without_return.alias("text"))
    return whole.union(joined.select("path", "record_no", text.alias("text")))


def record_fields(record: str | Column) -> Column:
    """The values of a record: quotes undone, doubled ones inside meaning one, text behind a closing quote kept, empty ones null."""
    text = F.col(record) if isinstance(record, str) else record
    plain = F.split(text, ",", -1)
    fields = F.when(F.instr(text, '"') == 0, plain).otherwise(F.regexp_extract_all(text, F.lit(FIELD), 1))

    def value(field: Column) -> Column:
        inner = F.regexp_extract(field, QUOTED, 1)
        rest = F.substring(field, F.length(inner) + 3, F.length(field))
        return F.nullif(F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field), F.lit(""))

    return F.transform(fields, value)
