"""Approximate statistics: heavy keys, distinct policyholders, amount quantiles.

They use Spark's mergeable sketches (frequent items, HyperLogLog++, the
Greenwald-Khanna quantile summary), which are combined map-side, so their
shuffles carry summaries, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.parse import year_month
from ledgerspark.functions.text import trim_spaces
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sources import tables


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with exact row counts.

    Spark's frequent-items summary (support ``support`` < ``share``) returns a
    candidate set of at most 1/support keys that contains every key above the
    support; the candidates are then counted exactly with a filter on that
    bounded, broadcast set.  Null and empty keys count in the total but are
    not candidates.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{key} string, est_rows bigint, share double")
    found = df.stat.freqItems([key], support).first()[0]
    candidates = [k for k in found if k is not None and k != ""]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{key} string, est_rows bigint, share double")
    counted = (
        df.where(F.col(key).isin(candidates))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .where(F.col("est_rows") >= F.lit(share * total))
    )
    return counted.select(key, "est_rows", (F.col("est_rows") / F.lit(float(total))).alias("share"))


def approx_heavy_policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policyholders holding at least 1% of all raw claim rows (skew check before joins and writes)."""
    raw = tables.claim_records(spark, data_dir)
    return heavy_keys(raw.select(trim_spaces("policyholder_id").alias("policyholder_id")), "policyholder_id")


def approx_distinct_policyholders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct policyholders (HyperLogLog++) and exact rows per claim month."""
    n = ClaimRun(spark, data_dir).normalized().where(F.col("claim_date").isNotNull())
    return n.groupBy(year_month("claim_date").alias("year_month")).agg(
        F.approx_count_distinct("policyholder_id", rsd).alias("distinct_policyholders"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile clean claim amount per region."""
    clean = ClaimRun(spark, data_dir).clean()
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    per_region = clean.groupBy("region").agg(F.count(F.lit(1)).alias("claim_count"), q.alias("_q"))
    return per_region.select(
        "region",
        "claim_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


SKETCH_BITS = 14  # a standard error of 0.8 %


def monthly_summaries(claims: DataFrame) -> DataFrame:
    """Per claim month: number of rows, and sketches of the distinct policyholder and claim ids.

    Sketches of any months can be merged, and an id that several of them have
    still counts once.  Rows without a date are left out.
    """
    # Hashed first, since sketches pass over empty text.
    sketches = [
        F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_BITS).alias(name)
        for c, name in (("policyholder_id", "policyholders"), ("claim_id", "claims"))
    ]
    dated = claims.where(F.col("claim_date").isNotNull())
    return dated.groupBy(F.trunc("claim_date", "month").alias("month")).agg(F.count("*").alias("rows"), *sketches)


def counts_over_periods(summaries: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """Rows and distinct ids in the ``months`` calendar months up to each month that has rows, from stored summaries alone."""
    ends = summaries.select(F.col("month").alias("last"))
    span = F.explode(F.array(*map(F.lit, spans))).alias("months")
    reach = F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("ahead")
    parts = summaries.select("*", span).select("*", reach).withColumn("last", F.add_months("month", F.col("ahead")))
    merged = parts.join(ends, "last").groupBy("last", "months").agg(
        F.sum("rows").alias("row_count"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"distinct_{c}") for c in ("policyholders", "claims")],
    )
    return merged.select(year_month("last").alias("last_month"), "months", "row_count", "distinct_policyholders", "distinct_claims")


def distinct_counts_any_period(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (3, 12, 36)) -> DataFrame:
    """Approximate distinct policyholders and claims over the last quarter, year and three years of every month."""
    summaries = monthly_summaries(ClaimRun(spark, data_dir).normalized())
    return counts_over_periods(write_table(summaries, f"{run_dir(spark, 'monthly_summaries')}/summaries"), spans)
