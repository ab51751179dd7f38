"""Claim-to-policyholder joins and the gold projection.

The dimension is one row per policyholder id.  With ``broadcast="auto"``
both sides are shuffled by policyholder and the dimension's part is hashed, so
the claims are neither sorted nor held: a hot fleet account costs a task no more
memory than any other, and a dimension that grows with the data is never sent
whole to an executor.  ``"force"`` is for callers who know the dimension is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import CLEAN_CLAIM_COLUMNS, GOLD_COLUMNS, JOINED_COLUMNS
from ledgerspark.functions.derive import (
    classify_prefix,
    currency_display,
    priority_flag,
    source_system_id,
)
from ledgerspark.functions.digest import hash_id
from ledgerspark.functions.parse import year_month

MATCHED = "_matched"


def _dimension_side(dim: DataFrame, broadcast: str) -> DataFrame:
    right = dim.select(
        "policyholder_id",
        F.col("policyholder_name"),
        F.col("region").alias("policyholder_region"),
        F.lit(True).alias(MATCHED),
    )
    if broadcast == "force":
        return F.broadcast(right)
    if broadcast not in ("auto", "never"):
        raise ValueError("broadcast must be 'auto', 'force' or 'never'")
    return right.hint("shuffle_hash")


def match_policyholders(rows: DataFrame, dim: DataFrame, broadcast: str = "auto") -> DataFrame:
    """Any rows with a policyholder_id plus policyholder_name, policyholder_region and ``_matched``.

    For totals per policyholder: aggregate the claims first and match the
    totals, so that a fleet account's claims never meet in one join task.
    """
    joined = rows.join(_dimension_side(dim, broadcast), "policyholder_id", "left")
    return joined.withColumn(MATCHED, F.coalesce(F.col(MATCHED), F.lit(False)))


def left_enrich(
    claims: DataFrame,
    dim: DataFrame,
    broadcast: str = "auto",
    with_match_flag: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every claim with its policyholder's name and home region, matched or not.

    Matching is exact and case-sensitive on policyholder_id; null ids match
    nothing and the dimension holds no empty ids.  region_matches_policyholder
    is null when either region is null, else exact equality.  With
    ``with_match_flag`` a boolean ``_matched`` column tells matched rows apart
    even when the dimension's own name and region are null.  Columns named
    in ``carry`` are kept in front of the joined columns.
    """
    right = _dimension_side(dim, broadcast)
    joined = claims.select(*carry, *CLEAN_CLAIM_COLUMNS).join(right, "policyholder_id", "left")
    cols = [F.col(c) for c in (*carry, *JOINED_COLUMNS[:-1])]
    cols.append((F.col("region") == F.col("policyholder_region")).alias("region_matches_policyholder"))
    if with_match_flag:
        cols.append(F.coalesce(F.col(MATCHED), F.lit(False)).alias(MATCHED))
    return joined.select(*cols)


def missing_policyholder(claims: DataFrame, dim: DataFrame, broadcast: str = "auto") -> DataFrame:
    """Claims whose policyholder_id equals no dimension id (null and empty kept)."""
    right = dim.select("policyholder_id")
    if broadcast == "force":
        right = F.broadcast(right)
    return claims.join(right, "policyholder_id", "left_anti").select(*claims.columns)


def gold_rows(joined: DataFrame, digest: str = "md4") -> DataFrame:
    """Claim-level gold: business line, urgency, display amount, month, source, digest."""
    return joined.select(
        "claim_id",
        "policyholder_name",
        "region",
        classify_prefix("claim_id").alias("claim_type"),
        priority_flag("claim_amount").alias("claim_priority"),
        currency_display("claim_amount").alias("claim_amount"),
        year_month("claim_date").alias("claim_period"),
        source_system_id("claim_id").alias("source_system_id"),
        hash_id("claim_id", digest).alias("hash_id"),
    ).select(*GOLD_COLUMNS)


def typed_gold_rows(joined: DataFrame, digest: str = "md4") -> DataFrame:
    """Gold with the decimal amount and the date kept; display text is derived on export."""
    return joined.select(
        "claim_id",
        "policyholder_name",
        "region",
        classify_prefix("claim_id").alias("claim_type"),
        priority_flag("claim_amount").alias("claim_priority"),
        "claim_amount",
        "claim_date",
        source_system_id("claim_id").alias("source_system_id"),
        hash_id("claim_id", digest).alias("hash_id"),
        year_month("claim_date").alias("claim_period"),
    )
