"""Named jobs over the claim and policyholder tables: cleaning, dimension, join, gold.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame, where
``data_dir`` holds the raw tables as Parquet.  Jobs that build a table write
it under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import CLEAN_CLAIM_COLUMNS, CRITICAL_CLAIM_COLUMNS
from ledgerspark.functions.derive import currency_display
from ledgerspark.functions.digest import hash_id, md4_hex_values
from ledgerspark.functions.parse import amount_malformed, date_malformed
from ledgerspark.operators.dedup import keep_first_loaded, missing_fields
from ledgerspark.operators.enrich import missing_policyholder
from ledgerspark.operators.lookup import lookup_enrich as enrich_by_lookup
from ledgerspark.operators.normalize import conform_schema as conform
from ledgerspark.operators.normalize import normalize_policyholders
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sources import tables


def normalize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw claim row normalised and typed, with its source file and line."""
    return ClaimRun(spark, data_dir).normalized()


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per claim_id under a total order; nothing filtered."""
    return ClaimRun(spark, data_dir).latest()


def claims_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the clean claim table; returns the written table."""
    clean = ClaimRun(spark, data_dir).clean()
    return write_table(clean, f"{run_dir(spark, 'claims_silver')}/claims_clean")


def filter_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept claim versions that cleaning drops, with the sorted names of their null critical fields."""
    latest = ClaimRun(spark, data_dir).latest()
    missing = missing_fields(CRITICAL_CLAIM_COLUMNS)
    return latest.select(
        "claim_id", "policyholder_id", "claim_amount", "claim_date", missing.alias("missing")
    ).where(F.size("missing") > 0)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows forced into the clean claim schema (missing columns as typed nulls)."""
    return conform(tables.claim_records(spark, data_dir))


def policyholder_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the current policyholder dimension; returns the written table."""
    dim = ClaimRun(spark, data_dir).dimension()
    return write_table(dim, f"{run_dir(spark, 'policyholder_dimension')}/policyholders")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First loaded row per cleaned policyholder id (first-wins policy)."""
    raw = tables.policyholder_records(spark, data_dir)
    cleaned = normalize_policyholders(raw, keep=("source_file", "source_line", "extracted_at"))
    return keep_first_loaded(cleaned)


def join_left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims with their policyholder's name and home region and a match flag."""
    return ClaimRun(spark, data_dir).joined()


def join_left_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims whose policyholder is missing from the dimension."""
    run = ClaimRun(spark, data_dir)
    return missing_policyholder(run.clean(), run.dimension(), run.broadcast)


def gold_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-level gold rows with the MD4 hash_id."""
    return ClaimRun(spark, data_dir).gold()


def currency_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every clean claim amount."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.select("claim_id", "claim_amount", currency_display("claim_amount").alias("display"))


def hash_id_md4(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD4 digest of every clean claim id (vectorised pandas UDF)."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.select("claim_id", hash_id("claim_id", "md4").alias("hash_id"))


def hash_id_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 digest of every clean claim id (built-in, code-generated)."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.select("claim_id", hash_id("claim_id", "md5").alias("hash_id"))


def malformed_rows(raw: DataFrame) -> DataFrame:
    """Claim rows whose amount or date text is malformed, with the reasons.

    Quarantine instead of failure: the run keeps going and the bad rows stay
    visible.  Rows are filtered before the copies of a file line are merged,
    so only the rejected rows reach the shuffle on the line identity.
    """
    bad_amount = amount_malformed("claim_amount")
    bad_date = date_malformed("claim_date")
    flagged = raw.select(
        "source_file", "source_line", "claim_id", bad_amount.alias("bad_amount"), bad_date.alias("bad_date")
    ).where(F.col("bad_amount") | F.col("bad_date"))
    empty = F.array().cast("array<string>")
    reasons = F.concat(
        F.when(F.col("bad_amount"), F.array(F.lit("bad_amount"))).otherwise(empty),
        F.when(F.col("bad_date"), F.array(F.lit("bad_date"))).otherwise(empty),
    )
    # Copies of a file line are equal in every column, so distinct merges them
    # with a hash aggregate on plain keys.
    return flagged.distinct().select(
        "source_file", F.col("source_line").cast("bigint").alias("source_line"), "claim_id", reasons.alias("reasons")
    )


def claims_raw_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded claim rows whose amount or date text is malformed, with the reasons."""
    return malformed_rows(tables.claim_records(spark, data_dir))


def digest_service(ids: pd.Series) -> pd.Series:
    """Local stand-in for a remote digest service: MD4 hex per id.

    Like the service it stands for, it has no value for an empty id (the
    request path would be empty), which the lookup turns into null.
    """
    digests = md4_hex_values(ids.astype(object))
    return digests.where(ids.astype(str) != "", None)


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims with hash_id fetched once per distinct claim id from the digest service."""
    clean = ClaimRun(spark, data_dir).clean()
    return enrich_by_lookup(clean, "claim_id", digest_service, "hash_id")


__all__ = [n for n in dir() if not n.startswith("_")] + ["CLEAN_CLAIM_COLUMNS"]
