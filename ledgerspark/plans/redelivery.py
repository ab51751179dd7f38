"""Landed claim files added to a raw claim table, each content once.

Senders deliver files again: under another name, or with their lines in another
order.  Each file has a fingerprint of its content lines that does not depend on
their order, and a ledger keeps the fingerprints of all files seen.  A file whose
content is known adds no rows.

Every run writes its rows into a folder of its own and enters it in the ledger
afterwards.  Readers take only folders that the ledger names, so a run that ends
early leaves nothing behind and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sources.landing import ACCEPTED, BLANK, HEADER, claim_fields, classify_lines

CONTENT = ("n_lines", "sum_a", "sum_b")
LEDGER = (
    "file_name string, file_arrived_at timestamp, n_lines bigint, sum_a decimal(38,0), sum_b decimal(38,0), "
    "status string, original_file string, rows_added bigint, load string"
)
NEW, REDELIVERED, EMPTY = "new", "redelivered", "empty"


def file_contents(classified: DataFrame) -> DataFrame:
    """Per file: earliest arrival, fingerprint of its content, and number of claim rows.

    The content is all lines but the first and blank ones, without a trailing
    carriage return.  Its number of lines and the sums of two 64-bit hashes of
    them depend on how often each line occurs, but not on their order.
    """
    content = ~F.col("kind").isin(HEADER, BLANK)
    sums = [
        F.coalesce(F.sum(F.when(content, F.xxhash64(*salt, "text").cast("decimal(20,0)"))), F.lit(0)).cast("decimal(38,0)")
        for salt in ((), (F.lit("second"),))
    ]
    return classified.groupBy("file_name").agg(
        F.min("file_arrived_at").alias("file_arrived_at"),
        F.count_if(content).alias("n_lines"),
        sums[0].alias("sum_a"),
        sums[1].alias("sum_b"),
        F.count_if(F.col("kind") == ACCEPTED).alias("accepted"),
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each file of each run."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{root}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)


def read_claims(spark: SparkSession, root: str) -> DataFrame:
    """The raw claim rows of all finished runs, with the file, line and arrival they came from."""
    loads = read_ledger(spark, root).where("rows_added > 0").select("load").distinct()
    return spark.read.parquet(f"{root}/claims").join(loads, "load", "left_semi").drop("load")


def add_new_files(lines: DataFrame, root: str) -> DataFrame:
    """Add the accepted rows of landed files to the raw claim table under ``root``; returns a row for each file.

    ``status`` is "empty" without content, "redelivered" if an earlier file has
    the same content, by arrival and then by name, else "new".  ``original_file``
    names that earlier file.  Files of former runs count as earlier.
    ``rows_added`` is what this run added: nothing for a file that it sees again.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    classified = classify_lines(lines)
    files = write_table(file_contents(classified), f"{run_dir(spark, 'redelivery')}/files")
    known = read_ledger(spark, root).where(F.col("status") == NEW).groupBy(*CONTENT).agg(F.min("file_name").alias("known_file"))
    first = files.groupBy(*CONTENT).agg(F.min(F.struct("file_arrived_at", "file_name")).alias("first"))
    original = F.coalesce("known_file", "first.file_name")
    status = F.when(F.col("n_lines") == 0, EMPTY).when(original != F.col("file_name"), REDELIVERED).otherwise(NEW)
    report = files.join(first, [*CONTENT]).join(known, [*CONTENT], "left").select(
        "file_name",
        "file_arrived_at",
        *CONTENT,
        status.alias("status"),
        F.when(status == REDELIVERED, original).alias("original_file"),
        F.when((status == NEW) & F.col("known_file").isNull(), F.col("accepted")).otherwise(0).alias("rows_added"),
        F.lit(load).alias("load"),
    )
    report = write_table(report, f"{run_dir(spark, 'redelivery')}/report")
    added = report.where("rows_added > 0").select("file_name")
    if added.first():
        rows = classified.where(F.col("kind") == ACCEPTED).join(added, "file_name", "left_semi")
        lineage = [F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"), F.col("file_arrived_at").alias("arrived_at")]
        rows.select(*claim_fields(classified), *lineage).write.parquet(f"{root}/claims/load={load}")
    report.write.mode("append").parquet(f"{root}/ledger")
    return report.select("file_name", "status", "original_file", "rows_added")
