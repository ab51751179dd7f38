"""Delivered claims and policyholder CSV files loaded from a folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import CLAIM_TEXT_FIELDS, POLICYHOLDER_TEXT_FIELDS
from ledgerspark.plans.exports import CLAIMS_FILE_END, POLICYHOLDERS_FILE_END
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sources.csv_records import read_records, record_fields
from ledgerspark.sources.landing import BLANK_PATTERN


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of the claims and policyholder files under ``folder``.

    ``file_name`` is the path below ``folder``, and ``record_no`` counts all
    records from 1.  The first record of a file is its header; it, blank records
    and other files are left out.  ``accepted`` tells whether the number of
    ``fields`` fits the kind of file.  Records that do not fit also go to a
    quarantine table, with the reason.
    """
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    name = F.expr(f"substring(path, instr(path, '{root}') + {len(root)})").alias("file_name")
    wanted = F.when(F.col("file_name").endswith(CLAIMS_FILE_END), len(CLAIM_TEXT_FIELDS)).when(
        F.col("file_name").endswith(POLICYHOLDERS_FILE_END), len(POLICYHOLDER_TEXT_FIELDS)
    )
    records = read_records(spark, folder).select(name, "record_no", "text").withColumn("wanted", wanted)
    data = records.where(F.col("wanted").isNotNull() & (F.col("record_no") > 1) & ~F.col("text").rlike(BLANK_PATTERN))
    data = data.withColumn("fields", record_fields(F.col("text")))
    target = run_dir(spark, "csv_files")
    loaded = write_table(data.withColumn("accepted", F.size("fields") == F.col("wanted")), f"{target}/records")
    reason = F.when(F.size("fields") > F.col("wanted"), "long_row").otherwise("short_row").alias("reason")
    write_table(loaded.where(~F.col("accepted")).select("file_name", "record_no", "text", reason), f"{target}/quarantine")
    return loaded.select("file_name", "record_no", "fields", "accepted")
