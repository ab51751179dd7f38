"""Readers for the raw input tables, stored as Parquet under one data folder.

Each reader selects only the columns the jobs use so the Parquet scan prunes
the rest (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIM_RECORD_COLUMNS = (
    "claim_id",
    "policyholder_id",
    "region",
    "claim_urgency",
    "claim_amount",
    "claim_date",
    "source_file",
    "source_line",
    "arrived_at",
)
POLICYHOLDER_RECORD_COLUMNS = (
    "policyholder_id",
    "policyholder_name",
    "region",
    "source_file",
    "source_line",
    "extracted_at",
)
LANDING_LINE_COLUMNS = ("file_name", "line_no", "line_text", "file_arrived_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def claim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows: six text business fields plus load lineage."""
    return read_table(spark, data_dir, "claim_records").select(*CLAIM_RECORD_COLUMNS)


def policyholder_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw policyholder extract rows: three text fields plus extract lineage."""
    return read_table(spark, data_dir, "policyholder_records").select(*POLICYHOLDER_RECORD_COLUMNS)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of newly landed claim CSV files."""
    return read_table(spark, data_dir, "landing_lines").select(*LANDING_LINE_COLUMNS)
