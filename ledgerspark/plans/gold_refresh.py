"""Stored gold brought up to date with new claim rows by rewriting only the months that change.

A refresh works from the claims that the new rows really change:

1. The new rows meet the stored versions of their claims, which gives the
   winners that change.
2. Gold rows of their old and new versions are compared, which gives the claim
   months that change.
3. Each of these months is written anew: its stored rows without the changed
   claims, and the changed claims that now belong to it.  The rows are shuffled
   once, by month.
4. The claim versions are stored last.  A run that ends early is repeated
   whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerspark.config import CLEAN_CLAIMS_SCHEMA, CRITICAL_CLAIM_COLUMNS, GOLD_COLUMNS
from ledgerspark.functions.derive import classify_prefix, source_system_id
from ledgerspark.functions.digest import hash_id
from ledgerspark.operators.dedup import drop_incomplete, keep_latest_claims, keep_top_by
from ledgerspark.operators.enrich import gold_rows, left_enrich
from ledgerspark.operators.merge import changed_claims, stored_versions
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.plans.exports import gold_by_month
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import folder_values, overwrite_folders, write_table
from ledgerspark.sinks.state import VersionedState

MONTH = "claim_period"
MAX_ROWS_PER_FILE = 1_000_000
MADE_FROM_ID = {"claim_type": classify_prefix, "source_system_id": source_system_id, "hash_id": hash_id}
GOLD_SCHEMA = StructType([StructField(c, StringType()) for c in [*(c for c in GOLD_COLUMNS if c != MONTH), MONTH]])


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_COLUMNS)


def gold_of(claims: DataFrame, dimension: DataFrame) -> DataFrame:
    """Gold rows of claim versions; incomplete ones have none."""
    return gold_rows(left_enrich(drop_incomplete(claims, CRITICAL_CLAIM_COLUMNS), dimension))


def monthly_gold(claims: DataFrame, dimension: DataFrame) -> DataFrame:
    """``gold_of`` claim versions, brought together by claim month before the digests are made."""
    return gold_by_month(left_enrich(drop_incomplete(claims, CRITICAL_CLAIM_COLUMNS), dimension))


def build_gold(state: VersionedState, claims: DataFrame, dimension: DataFrame, path: str) -> None:
    """Store the claim versions of normalised rows and, by claim month, their gold rows."""
    state.commit(keep_latest_claims(claims))
    write_table(monthly_gold(state.read(CLEAN_CLAIMS_SCHEMA), dimension), path, [MONTH], max_records_per_file=MAX_ROWS_PER_FILE)


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gold rows that are on one side only; each side has one row per claim."""
    rows = before.unionByName(after)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_sides")).where("_sides = 1")


def month_sizes(gold: DataFrame) -> dict[str, int]:
    """The number of gold rows of each claim month; it reads no column but the month."""
    return {r[MONTH]: r["count"] for r in gold.groupBy(MONTH).count().collect()}


def merged_months(stored: DataFrame, gone: DataFrame, new: DataFrame, sizes: dict[str, int] | None = None) -> DataFrame:
    """The ``stored`` gold rows of whole months without those of ``gone``, and the ``new`` ones; new rows replace stored ones.

    All are dealt by month, a large month in several parts, so that the writer
    needs no further shuffle.  What follows from the claim ids is made after it.
    ``sizes`` are the ``month_sizes`` of ``stored``, if they are known.
    """
    largest = max((month_sizes(stored) if sizes is None else sizes).values(), default=0)
    part = F.pmod(F.xxhash64("claim_id"), F.lit(1 + largest // MAX_ROWS_PER_FILE))
    sides = [rows.drop(*MADE_FROM_ID).withColumn("_order", F.lit(i)) for i, rows in enumerate((new, gone, stored))]
    rows = sides[0].unionByName(sides[1]).unionByName(sides[2]).withColumn("_part", part)
    kept = keep_top_by(rows.repartition(MONTH, "_part"), [MONTH, "_part", "claim_id"], [F.col("_order")]).where("_order <> 1")
    return kept.withColumns({name: make("claim_id") for name, make in MADE_FROM_ID.items()}).select(*GOLD_COLUMNS)


def months_with_claims(gold: DataFrame, months: list[str]) -> list[str]:
    """Those of ``months`` that have ``gold`` rows; only their rows are read."""
    return folder_values(gold.where(F.col(MONTH).isin(months)), MONTH) if months else []


def refresh_gold(state: VersionedState, claims: DataFrame, dimension: DataFrame, path: str, batch_id: str | None = None) -> list[str]:
    """Bring the gold at ``path`` up to date with normalised claim rows; returns the months that changed.

    ``state`` and ``path`` are as ``build_gold`` leaves them.  Folders of other
    months keep their files.  A month left without claims keeps an empty file
    and no rows.  Repeating a refresh writes nothing and returns no month.
    """
    spark, staging = state.spark, run_dir(state.spark, "gold_refresh")
    incoming = write_table(keep_latest_claims(claims), f"{staging}/incoming")
    stored = write_table(stored_versions(state, incoming), f"{staging}/before")
    changed = write_table(changed_claims(stored, incoming), f"{staging}/claims")
    # Columns made from the claim ids alone can't differ, and are made once the months are merged.
    gone = write_table(gold_of(state.only(stored, changed), dimension).drop(*MADE_FROM_ID), f"{staging}/replaced")
    new = write_table(gold_of(changed, dimension).drop(*MADE_FROM_ID), f"{staging}/gold")
    months = folder_values(differing_rows(gone, new), MONTH)
    if months:
        old, gone, new = (rows.where(F.col(MONTH).isin(months)) for rows in (read_gold(spark, path), gone, new))
        sizes = month_sizes(old)
        rows = merged_months(old, gone, new, sizes)
        # A month can only be left without claims if it has no more rows than it loses.
        small = [month for month, lost in month_sizes(gone).items() if sizes.get(month, 0) <= lost]
        overwrite_folders(rows, path, MONTH, set(small) - set(months_with_claims(rows, small)), MAX_ROWS_PER_FILE)
    state.upsert(changed, batch_id)
    return months


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gold after the landed files were added, each row with whether its claim month changed."""
    run, base = ClaimRun(spark, data_dir), run_dir(spark, "gold_incremental")
    dimension = write_table(run.dimension(), f"{base}/policyholders")
    state = VersionedState(spark, f"{base}/state", "claim_id")
    build_gold(state, normalize_claims(run.claim_records()), dimension, f"{base}/gold")
    months = refresh_gold(state, normalize_claims(landed_claim_rows(spark, data_dir)), dimension, f"{base}/gold")
    return read_gold(spark, f"{base}/gold").withColumn("month_changed", F.col(MONTH).isin(months))
