"""Delimited files read against explicit schemas (never inferred).

Fields bind by position; short rows are padded with nulls and long rows
truncated by Spark's permissive parser.  ``corrupt_column`` keeps the raw text
of rows whose field count is wrong so they can be quarantined, and
``check_header`` makes the read fail when the header names differ from the
schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_csv_with_schema(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    header: bool = True,
    sep: str = ",",
    check_header: bool = False,
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read CSV file(s) or a folder (partition folders become columns) with a fixed schema."""
    read_schema = schema
    if corrupt_column:
        read_schema = StructType([*schema.fields, StructField(corrupt_column, StringType(), True)])
    reader = (
        spark.read.schema(read_schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", not check_header)
    )
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)
