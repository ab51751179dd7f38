"""Named jobs over time: dimension history, upserts, snapshots and late-change scopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import CLEAN_CLAIM_COLUMNS, CRITICAL_CLAIM_COLUMNS
from ledgerspark.operators.dedup import drop_incomplete, keep_latest_claims, keep_latest_extract, winner_changes
from ledgerspark.operators.history import attribute_history, changed_months
from ledgerspark.operators.merge import merge_claim_versions, merge_policyholders
from ledgerspark.operators.normalize import normalize_claims, normalize_policyholders
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.stages import clean_claims, policyholder_dimension
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sinks.state import VersionedState
from ledgerspark.sources import tables

UTC = dt.timezone.utc
DEFAULT_CUTOFF = dt.datetime(2025, 12, 1, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _cleaned_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.policyholder_records(spark, data_dir)
    return normalize_policyholders(raw, keep=("source_file", "source_line", "extracted_at"))


def policyholder_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per period in which a policyholder's name and region stayed the same."""
    return attribute_history(
        _cleaned_extract_rows(spark, data_dir),
        key="policyholder_id",
        time_col="extracted_at",
        attrs=["policyholder_name", "region"],
        tie_break=["source_line", "source_file"],
    )


def policyholder_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned policyholder dimension (valid_from / valid_to / is_current), written as a table."""
    return write_table(policyholder_versions(spark, data_dir), f"{run_dir(spark, 'policyholder_history')}/history")


def policyholder_upsert_merge(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge extracts from ``cutoff`` on into the stored dimension of earlier extracts."""
    rows = _cleaned_extract_rows(spark, data_dir)
    before = F.col("extracted_at") < F.lit(cutoff)
    state = VersionedState(spark, f"{run_dir(spark, 'policyholder_upsert')}/policyholders", "policyholder_id")
    state.commit(keep_latest_extract(rows.where(before)))
    return merge_policyholders(state, keep_latest_extract(rows.where(~before)))


def claims_as_of(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean claims computed only from rows that had arrived by ``as_of``."""
    return clean_claims(raw.where(F.col("arrived_at") <= F.lit(as_of)))


def claims_as_of_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The clean claim table as it stood at ``as_of``."""
    return claims_as_of(tables.claim_records(spark, data_dir), as_of)


def policyholder_dimension_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The current policyholder dimension as it stood at ``as_of``.

    Only extracts taken by then count, so an old join can be reproduced
    exactly.  The time filter reaches the Parquet scan.
    """
    raw = tables.policyholder_records(spark, data_dir)
    return policyholder_dimension(raw.where(F.col("extracted_at") <= F.lit(as_of)))


def late_affected_months(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Claim months whose clean claims changed because of rows that arrived after ``cutoff``.

    Only claims with a later row can change, so only they are compared.
    """
    late = F.coalesce(F.col("arrived_at") > F.lit(cutoff), F.lit(True))
    rows = normalize_claims(tables.claim_records(spark, data_dir).withColumn("late", late), keep=("late",))
    changes = winner_changes(rows, "late").where("late")
    old, new = (
        drop_incomplete(changes.select("claim_id", f"{side}.*"), CRITICAL_CLAIM_COLUMNS) for side in ("before", "after")
    )
    compare = [c for c in CLEAN_CLAIM_COLUMNS if c != "claim_id"]
    return changed_months(old, new, "claim_id", "claim_date", compare)


def claims_upsert_merge(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Merge the accepted landed rows into the claim version state, rewriting only touched buckets."""
    state = VersionedState(spark, f"{run_dir(spark, 'claim_state')}/state", "claim_id", buckets)
    state.commit(keep_latest_claims(normalize_claims(tables.claim_records(spark, data_dir))))
    landed = normalize_claims(landed_claim_rows(spark, data_dir))
    return merge_claim_versions(state, landed, batch_id="landed")

