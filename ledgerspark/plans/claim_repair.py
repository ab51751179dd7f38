"""Quarantined claim rows repaired and cleaned again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import CRITICAL_CLAIM_COLUMNS
from ledgerspark.functions.parse import amount_malformed, date_malformed, parse_amount, parse_date
from ledgerspark.functions.text import trim_spaces
from ledgerspark.operators.dedup import claim_version
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.operators.repair import repair_claims, repaired_amount, repaired_date
from ledgerspark.plans.claims import malformed_rows
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sources import tables


def _clean(version: str) -> Column:
    """A claim's winning version, or null where cleaning drops it."""
    complete = F.lit(True)
    for c in CRITICAL_CLAIM_COLUMNS[1:]:
        complete = complete & F.col(f"{version}.{c}").isNotNull()
    return F.when(complete, F.col(version)).alias(version)


def _computed(rows: DataFrame) -> DataFrame:
    """The same rows, behind a generator: Spark then computes their columns once instead of repeating them in each later expression."""
    return rows.select(F.inline(F.array(F.struct("*"))))


def repair_effects(raw: DataFrame) -> DataFrame:
    """The claims whose clean row differs once malformed texts are repaired.

    Only claims with a malformed text can differ, so the others' rows are left out first.
    Both winners of a claim, with and without repairs, come from one aggregate over its rows.
    """
    raw = raw.withColumn("claim_id", trim_spaces("claim_id"))
    malformed = raw.where(amount_malformed("claim_amount") | date_malformed("claim_date")).select("claim_id").distinct()
    raw = raw.join(malformed.hint("shuffle_hash"), "claim_id", "left_semi")
    repairs = {"_amount": repaired_amount("claim_amount"), "_date": repaired_date("claim_date")}
    rows = normalize_claims(_computed(raw.withColumns(repairs)), keep=tuple(repairs))
    rows = _computed(rows.withColumns({"_amount": parse_amount("_amount"), "_date": parse_date("_date")})).withColumn("before", claim_version())
    rows = rows.withColumns({"claim_amount": F.col("_amount"), "claim_date": F.col("_date")}).withColumn("after", claim_version())
    winners = rows.groupBy("claim_id").agg(F.min("before").alias("before"), F.min("after").alias("after"))
    both = winners.select("claim_id", _clean("before"), _clean("after")).where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "recovered").when(F.col("after").isNull(), "lost").otherwise("changed")
    return both.select(
        "claim_id",
        change.alias("change"),
        F.col("before.claim_amount").alias("amount_before"),
        F.col("after.claim_amount").alias("amount_after"),
        F.col("before.claim_date").alias("date_before"),
        F.col("after.claim_date").alias("date_after"),
    )


def replay_repaired(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The effects of repairing ``raw``, and the rows that stay in quarantine with their reasons; both are stored under ``path``."""
    effects = write_table(repair_effects(raw), f"{path}/effects")
    return effects, write_table(malformed_rows(_computed(repair_claims(raw))), f"{path}/quarantine")


def claims_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims that come back, change or disappear when quarantined amount and date texts are repaired."""
    return replay_repaired(tables.claim_records(spark, data_dir), run_dir(spark, "claim_repair"))[0]
