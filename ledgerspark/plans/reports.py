"""Named reporting jobs: rollups, profiles, distributions and load audits.

All are aggregations with map-side partial aggregation; windows only run over
already aggregated rows (one per policyholder-month or region-month), so a
fleet account with many claims never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.config import TOTAL_TYPE, URGENT_THRESHOLD
from ledgerspark.functions.derive import classify_prefix, is_urgent, priority_flag, source_system_id
from ledgerspark.functions.parse import amount_malformed, parse_amount, parse_date, utc_date, year_month
from ledgerspark.functions.text import normalize_region, region_allowed
from ledgerspark.operators.closeness import close_groups
from ledgerspark.operators.enrich import MATCHED, match_policyholders
from ledgerspark.plans.claims import claims_silver_build
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.sources import tables


def _total(c: str):
    return F.sum(c).cast(TOTAL_TYPE)


def monthly_totals(joined: DataFrame) -> DataFrame:
    """Total amount and claim count per (policyholder_id, year_month)."""
    return joined.groupBy("policyholder_id", year_month("claim_date").alias("year_month")).agg(
        _total("claim_amount").alias("total_amount"), F.count(F.lit(1)).alias("claim_count")
    )


def policyholder_monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claim totals per policyholder and calendar month (matched or not)."""
    return monthly_totals(ClaimRun(spark, data_dir).joined())


def sort_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly policyholder totals in a stable global order (range-partitioned sort)."""
    return monthly_totals(ClaimRun(spark, data_dir).joined()).orderBy("policyholder_id", "year_month")


def claim_type_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims and their total amount per business line."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.groupBy(classify_prefix("claim_id").alias("claim_type")).agg(
        F.count(F.lit(1)).alias("claim_count"), _total("claim_amount").alias("total_amount")
    )


def urgency_flag(spark: SparkSession, data_dir: str, threshold: Decimal = URGENT_THRESHOLD) -> DataFrame:
    """Clean claims per (sender's urgency word, derived urgency)."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.groupBy(
        F.col("claim_priority").alias("sender_priority"),
        priority_flag("claim_amount", threshold).alias("derived_priority"),
    ).agg(F.count(F.lit(1)).alias("claim_count"))


def source_system_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims per source system id (text after the last '_' of the claim id)."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.groupBy(source_system_id("claim_id").alias("source_system_id")).agg(
        F.count(F.lit(1)).alias("claim_count")
    )


def region_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claim volume, amount and urgent count per cleaned region and month."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.groupBy("region", year_month("claim_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        _total("claim_amount").alias("total_amount"),
        F.count_if(is_urgent("claim_amount")).alias("urgent_count"),
    )


def region_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month: total, count, the previous calendar month's total and the change in percent.

    The previous month is found by joining the (small) monthly table to itself
    shifted by one month, so a month without claims is not bridged.
    """
    clean = ClaimRun(spark, data_dir).clean()
    month = F.trunc("claim_date", "month")
    monthly = clean.groupBy("region", month.alias("_m")).agg(
        _total("claim_amount").alias("total_amount"), F.count(F.lit(1)).alias("claim_count")
    )
    prev = monthly.select(
        F.col("region").alias("_pr"),
        F.add_months("_m", 1).alias("_pm"),
        F.col("total_amount").alias("prev_total_amount"),
    )
    joined = monthly.join(
        prev, F.col("region").eqNullSafe(F.col("_pr")) & (F.col("_m") == F.col("_pm")), "left"
    )
    prev_d = F.col("prev_total_amount").cast("double")
    change = F.when(prev_d != 0, (F.col("total_amount").cast("double") - prev_d) / prev_d * 100)
    return joined.select(
        "region",
        year_month("_m").alias("year_month"),
        "total_amount",
        "claim_count",
        "prev_total_amount",
        change.alias("change_pct"),
    )


def policyholder_cumulative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per policyholder over its months with claims."""
    monthly = monthly_totals(ClaimRun(spark, data_dir).joined())
    w = Window.partitionBy("policyholder_id").orderBy("year_month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "policyholder_id",
        "year_month",
        "total_amount",
        F.sum("total_amount").over(running).cast(TOTAL_TYPE).alias("cumulative_amount"),
        F.sum("claim_count").over(running).cast("bigint").alias("cumulative_count"),
        F.row_number().over(w).alias("month_index"),
    )


def _region_totals(run: ClaimRun) -> DataFrame:
    """Clean claims per (policyholder_id, region) with the policyholder's home region."""
    totals = run.clean().groupBy("policyholder_id", "region").agg(
        F.count(F.lit(1)).alias("claims"),
        _total("claim_amount").alias("amount"),
        F.max("claim_amount").alias("largest"),
        F.min("claim_date").alias("first_date"),
        F.max("claim_date").alias("last_date"),
    )
    return match_policyholders(totals, run.dimension(), run.broadcast)


def _claims_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("claims"))), F.lit(0))


def _regions_differ() -> Column:
    return F.col("region") != F.col("policyholder_region")


def policyholder_claim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim policyholder id: counts, amounts, date span, regions used, mismatches, known."""
    return _region_totals(ClaimRun(spark, data_dir)).groupBy("policyholder_id").agg(
        F.sum("claims").alias("claim_count"),
        _total("amount").alias("total_amount"),
        F.max("largest").alias("max_amount"),
        F.min("first_date").alias("first_claim_date"),
        F.max("last_date").alias("last_claim_date"),
        F.count("region").alias("region_count"),
        _claims_where(_regions_differ()).alias("mismatched_claims"),
        F.max(MATCHED).alias("known"),
    )


def top_policyholders_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` policyholders with the largest total clean claim amount (top-k, not a full sort)."""
    run = ClaimRun(spark, data_dir)
    totals = run.clean().groupBy("policyholder_id").agg(
        _total("claim_amount").alias("total_amount"), F.count(F.lit(1)).alias("claim_count")
    )
    order = [F.col("total_amount").desc(), F.col("policyholder_id").asc_nulls_last()]
    top = match_policyholders(totals.orderBy(*order).limit(k), run.dimension(), run.broadcast)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "policyholder_id",
        "policyholder_name",
        "total_amount",
        "claim_count",
    )


def policyholder_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched policyholder: claims, region mismatches and unknown comparisons."""
    return _region_totals(ClaimRun(spark, data_dir)).where(F.col(MATCHED)).groupBy("policyholder_id").agg(
        F.max("policyholder_region").alias("policyholder_region"),
        F.sum("claims").alias("claim_count"),
        _claims_where(_regions_differ()).alias("mismatch_count"),
        _claims_where(_regions_differ().isNull()).alias("unknown_count"),
    )


def claim_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest clean claim date and the claim count per business line."""
    clean = ClaimRun(spark, data_dir).clean()
    return clean.groupBy(classify_prefix("claim_id").alias("claim_type")).agg(
        F.min("claim_date").alias("min_date"),
        F.max("claim_date").alias("max_date"),
        F.count(F.lit(1)).alias("claim_count"),
    )


def orphan_claims_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim month: clean claims, those with an unknown policyholder, their amount and ids."""
    j = ClaimRun(spark, data_dir).joined(with_match_flag=True)
    orphan = ~F.col(MATCHED)
    out = j.groupBy(year_month("claim_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(orphan).alias("orphan_claims"),
        F.coalesce(F.sum(F.when(orphan, F.col("claim_amount"))), F.lit(0)).cast(TOTAL_TYPE).alias("orphan_amount"),
        F.count_distinct(F.when(orphan, F.col("policyholder_id"))).alias("orphan_ids"),
    )
    return out.withColumn("orphan_share", F.col("orphan_claims") / F.col("claims"))


def region_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw region text of both tables with its normal form and domain check."""
    regions = (
        tables.claim_records(spark, data_dir).select("region")
        .unionAll(tables.policyholder_records(spark, data_dir).select("region"))
        .where(F.col("region").isNotNull())
    )
    counted = regions.groupBy(F.col("region").alias("raw_region")).agg(F.count(F.lit(1)).alias("row_count"))
    norm = normalize_region("raw_region")
    return counted.select(
        "raw_region",
        norm.alias("normalized"),
        F.coalesce(region_allowed(norm), F.lit(False)).alias("allowed"),
        "row_count",
    )


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw amount text parsed, or marked malformed."""
    raw = tables.claim_records(spark, data_dir).select("claim_amount").where(F.col("claim_amount").isNotNull())
    distinct = raw.distinct()
    return distinct.select(
        F.col("claim_amount").alias("raw_amount"),
        parse_amount("claim_amount").alias("amount"),
        amount_malformed("claim_amount").alias("malformed"),
    )


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text parsed strictly, or marked malformed."""
    raw = tables.claim_records(spark, data_dir).select("claim_date").where(F.col("claim_date").isNotNull())
    parsed = parse_date("claim_date")
    return raw.distinct().select(
        F.col("claim_date").alias("raw_date"), parsed.alias("claim_date"), parsed.isNull().alias("malformed")
    )


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days claim rows arrive after their loss date, per UTC arrival month."""
    raw = tables.claim_records(spark, data_dir)
    rows = raw.select(parse_date("claim_date").alias("d"), utc_date("arrived_at").alias("a")).where(
        F.col("d").isNotNull()
    )
    lag = F.datediff("a", "d")
    return rows.groupBy(year_month("a").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag > 7).alias("late_7"),
        F.count_if(lag > 90).alias("late_90"),
        F.count_if(lag > 365).alias("late_365"),
    )


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines loaded more than once, and whether all their copies are identical."""
    raw = tables.claim_records(spark, data_dir)
    row = F.struct(*[F.col(c) for c in raw.columns])
    grouped = raw.groupBy("source_file", "source_line").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return grouped.where(F.col("copies") > 1).select(
        "source_file", "source_line", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def suspected_double_claims(spark: SparkSession, data_dir: str, max_gap: int = 30) -> DataFrame:
    """Clean claims that may have been submitted twice under different ids.

    They name the same policyholder and amount, and their loss dates follow each
    other by at most ``max_gap`` days.
    """
    claims = claims_silver_build(spark, data_dir).where("policyholder_id <> ''")
    claims = claims.select("claim_id", "policyholder_id", "claim_amount", "claim_date")
    return close_groups(claims, ["policyholder_id", "claim_amount"], "claim_date", "claim_id", max_gap)


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim id: rows loaded, distinct versions, distinct amounts and dates, arrival span."""
    raw = tables.claim_records(spark, data_dir)
    from ledgerspark.operators.normalize import normalize_claims

    n = normalize_claims(raw, keep=("arrived_at",)).where(F.col("claim_id").isNotNull())
    version = ["policyholder_id", "region", "claim_priority", "claim_amount", "claim_date"]
    # One shuffle, by claim_id, serves both aggregates.
    versions = n.repartition("claim_id").groupBy("claim_id", *version).agg(
        F.count(F.lit(1)).alias("rows"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    return versions.groupBy("claim_id").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.size(F.collect_set("claim_amount")).cast("bigint").alias("amount_values"),
        F.size(F.collect_set("claim_date")).cast("bigint").alias("date_values"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )


def profile_table(spark: SparkSession, data_dir: str, table: str = "claim_records") -> DataFrame:
    """Row count and, per column, null count and exact distinct count of a raw table."""
    df = tables.read_table(spark, data_dir, table)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_d{i}").alias("distinct_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return stats.select(F.inline(per_column))
