"""Erasure of policyholders' personal data from stored tables after a privacy request.

Extract rows, the policyholder dimension and its history are stored in buckets of
the policyholder id, gold by claim month.  An erasure rewrites only the buckets
and months that hold data of the people it names.  Their claims stay in gold,
without a name.  An erasure that ends early is repeated whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import trim_spaces
from ledgerspark.operators.enrich import left_enrich
from ledgerspark.plans.claims import claims_silver_build
from ledgerspark.plans.exports import gold_by_month
from ledgerspark.plans.gold_refresh import MAX_ROWS_PER_FILE, MONTH, read_gold
from ledgerspark.plans.history import policyholder_versions
from ledgerspark.plans.stages import policyholder_dimension
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import folder_values, replace_folders, write_table
from ledgerspark.sources import tables

BUCKET = "policyholder_bucket"
BY_POLICYHOLDER = ("raw", "dimension", "history")
ERASED_FLEET = tuple(f"PH_{n}" for n in range(501, 521))


def store_by_policyholder(rows: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Store rows with a ``policyholder_id`` in buckets of the cleaned id."""
    bucket = F.pmod(F.xxhash64(trim_spaces("policyholder_id")), F.lit(buckets)).cast("int")
    return write_table(rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET), path, [BUCKET])


def _named(ids: list[str]) -> Column:
    """Whether a row's cleaned policyholder id is one of ``ids``; never null."""
    return F.coalesce(trim_spaces("policyholder_id").isin(ids), F.lit(False))


def erase_rows(spark: SparkSession, path: str, ids: list[str], staging: str) -> list[int]:
    """Remove all rows of the policyholders ``ids``; returns the buckets that were rewritten."""
    stored = spark.read.parquet(path)
    buckets = folder_values(stored.where(_named(ids)), BUCKET)
    if buckets:
        replace_folders(stored.where(F.col(BUCKET).isin(buckets) & ~_named(ids)), path, BUCKET, buckets, staging)
    return buckets


def _with_owner(gold: DataFrame, claims: DataFrame, ids: list[str]) -> DataFrame:
    """Gold rows with ``erased``, whether their claim belongs to one of ``ids``."""
    theirs = claims.where(_named(ids)).select("claim_id", F.lit(True).alias("erased"))
    return gold.join(theirs, "claim_id", "left").withColumn("erased", F.col("erased").isNotNull())


def erase_names(spark: SparkSession, path: str, claims: DataFrame, ids: list[str], staging: str) -> list[str]:
    """Blank the names on gold rows of the policyholders ``ids``; returns the months that were rewritten.

    ``claims`` are the clean claims, which tell whose claim a gold row is.
    """
    gold = read_gold(spark, path)
    months = folder_values(_with_owner(gold.where("policyholder_name IS NOT NULL"), claims, ids).where("erased"), MONTH)
    if months:
        rows = _with_owner(gold.where(F.col(MONTH).isin(months)), claims, ids)
        rows = rows.withColumn("policyholder_name", F.when(~F.col("erased"), F.col("policyholder_name"))).drop("erased")
        replace_folders(rows, path, MONTH, months, staging, MAX_ROWS_PER_FILE)
    return months


def _row_counts(spark: SparkSession, path: str, claims: DataFrame, ids: list[str]) -> DataFrame:
    """Stored rows, and those that an erasure would change, per table and month of gold."""
    rows = F.count(F.lit(1)).alias("stored")
    gold = _with_owner(read_gold(spark, f"{path}/gold"), claims, ids).groupBy(F.lit("gold").alias("table_name"), F.col(MONTH))
    counts = gold.agg(rows, F.count_if(F.col("erased") & F.col("policyholder_name").isNotNull()).alias("affected"))
    for name in BY_POLICYHOLDER:
        found = spark.read.parquet(f"{path}/{name}").agg(rows, F.count_if(_named(ids)).alias("affected"))
        counts = counts.union(found.select(F.lit(name), F.lit(None).cast("string"), "stored", "affected"))
    return counts


def erase_policyholders(spark: SparkSession, path: str, claims: DataFrame, ids: list[str], work: str) -> DataFrame:
    """Erase the policyholders ``ids`` from the tables raw, dimension, history and gold under ``path``.

    Returns the rows stored before and after, and those changed, per table and
    month of gold.  ``work`` is a new folder for this run.  Ids that occur
    nowhere are no error, and a second run writes nothing.
    """
    # Stored, these few claims have a known size, so stored gold is not shuffled to meet them.
    claims = write_table(claims.where(_named(ids)).select("claim_id", "policyholder_id"), f"{work}/claims")
    before = write_table(_row_counts(spark, path, claims, ids), f"{work}/before")
    for name in BY_POLICYHOLDER:
        erase_rows(spark, f"{path}/{name}", ids, f"{work}/{name}")
    erase_names(spark, f"{path}/gold", claims, ids, f"{work}/gold")
    after = _row_counts(spark, path, claims, ids).select(F.col("table_name").alias("_table"), F.col(MONTH).alias("_month"), F.col("stored").alias("rows_after"))
    same = (F.col("table_name") == F.col("_table")) & F.col(MONTH).eqNullSafe(F.col("_month"))
    report = before.join(after, same, "left").select(
        "table_name", MONTH, F.col("stored").alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"), F.col("affected").alias("rows_changed")
    )
    return write_table(report, f"{work}/report")


def policyholder_erasure(spark: SparkSession, data_dir: str, erase_ids: tuple[str, ...] = ERASED_FLEET) -> DataFrame:
    """Rows changed in each stored table when the policyholders ``erase_ids`` are erased."""
    base = run_dir(spark, "erasure")
    raw = tables.read_table(spark, data_dir, "policyholder_records")
    claims = claims_silver_build(spark, data_dir)
    store_by_policyholder(raw, f"{base}/stored/raw")
    dimension = store_by_policyholder(policyholder_dimension(raw), f"{base}/stored/dimension").drop(BUCKET)
    store_by_policyholder(policyholder_versions(spark, data_dir), f"{base}/stored/history")
    write_table(gold_by_month(left_enrich(claims, dimension)), f"{base}/stored/gold", [MONTH], max_records_per_file=MAX_ROWS_PER_FILE)
    return erase_policyholders(spark, f"{base}/stored", claims, list(erase_ids), f"{base}/run")
