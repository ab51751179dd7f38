"""Named jobs over newly landed claim CSV files (given as raw text lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sources import tables
from ledgerspark.sources.landing import (
    ACCEPTED,
    claim_fields,
    accepted_rows,
    classify_lines,
    file_quality,
    header_status,
    rejected_lines,
    strip_cr,
)


def landed_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed rows shaped like raw claim records (file, line and arrival as lineage)."""
    classified = classify_lines(tables.landing_lines(spark, data_dir))
    return classified.where(F.col("kind") == ACCEPTED).select(
        *claim_fields(classified),
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_line"),
        F.col("file_arrived_at").alias("arrived_at"),
    )


def landed_claim_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed rows normalised like claim records."""
    return normalize_claims(landed_claim_rows(spark, data_dir), keep=("source_file", "source_line", "arrived_at"))


def landing_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed lines into claim rows; lines with a wrong field count go to a quarantine table."""
    classified = classify_lines(tables.landing_lines(spark, data_dir))
    write_table(rejected_lines(classified), f"{run_dir(spark, 'landing_quarantine')}/rejects")
    return accepted_rows(classified)


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined landed lines with sorted reason codes."""
    return rejected_lines(classify_lines(tables.landing_lines(spark, data_dir)))


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: its first line, header status, line count and whether it has CRLF endings."""
    lines = tables.landing_lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, strip_cr("line_text"))).alias("first_line"),
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.col("line_text").endswith("\r")).alias("crlf"),
    )
    return per_file.select(
        "file_name", "first_line", header_status(F.col("first_line")).alias("status"), "line_count", "crlf"
    )


def landing_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: accepted, skipped and rejected line counts (batch form of the stream monitor)."""
    return file_quality(classify_lines(tables.landing_lines(spark, data_dir)))
