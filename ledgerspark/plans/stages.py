"""The shared stages of the claim run, as lazy DataFrames over the raw tables.

Every named job composes these; nothing here triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.config import CRITICAL_CLAIM_COLUMNS
from ledgerspark.operators.dedup import drop_incomplete, keep_latest_claims, keep_latest_extract
from ledgerspark.operators.enrich import gold_rows, left_enrich
from ledgerspark.operators.normalize import normalize_claims, normalize_policyholders
from ledgerspark.sources import tables

LINEAGE = ("source_file", "source_line")


def normalized_claims(raw: DataFrame, keep: tuple[str, ...] = LINEAGE) -> DataFrame:
    """Raw claim rows parsed and normalised, one per input row, lineage first."""
    return normalize_claims(raw, keep=keep)


def latest_claims(raw: DataFrame) -> DataFrame:
    """One latest version per claim_id (null ids one group), nothing filtered."""
    return keep_latest_claims(normalize_claims(raw))


def clean_claims(raw: DataFrame) -> DataFrame:
    """The clean claim table: latest version per claim, incomplete winners dropped.

    De-duplication runs before the completeness filter on purpose: when the
    latest version lacks a critical field the claim disappears instead of an
    older, complete version coming back.
    """
    return drop_incomplete(latest_claims(raw), CRITICAL_CLAIM_COLUMNS)


def policyholder_dimension(raw: DataFrame, tie_break: tuple[str, ...] = ("source_line", "source_file")) -> DataFrame:
    """One cleaned row per policyholder id from the latest extract that has it."""
    cleaned = normalize_policyholders(raw, keep=("source_file", "source_line", "extracted_at"))
    return keep_latest_extract(cleaned, tie_break=tie_break)


class ClaimRun:
    """Lazy stages of one claim run over a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, broadcast: str = "auto"):
        self.spark = spark
        self.data_dir = data_dir
        self.broadcast = broadcast

    def claim_records(self) -> DataFrame:
        return tables.claim_records(self.spark, self.data_dir)

    def policyholder_records(self) -> DataFrame:
        return tables.policyholder_records(self.spark, self.data_dir)

    def normalized(self) -> DataFrame:
        return normalized_claims(self.claim_records())

    def latest(self) -> DataFrame:
        return latest_claims(self.claim_records())

    def clean(self) -> DataFrame:
        return clean_claims(self.claim_records())

    def dimension(self) -> DataFrame:
        return policyholder_dimension(self.policyholder_records())

    def joined(self, with_match_flag: bool = False) -> DataFrame:
        return left_enrich(self.clean(), self.dimension(), self.broadcast, with_match_flag)

    def gold(self, digest: str = "md4") -> DataFrame:
        return gold_rows(self.joined(), digest)
