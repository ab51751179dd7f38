"""Named jobs that follow claims through their versions: line accounting, reserving and state sizing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.config import CRITICAL_CLAIM_COLUMNS, TOTAL_TYPE
from ledgerspark.functions.parse import utc_date, year_month
from ledgerspark.operators.dedup import keep_latest_claims, winner_changes
from ledgerspark.operators.history import same_values
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.plans.history import policyholder_versions
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.sources import tables

VERSION_COLUMNS = ["policyholder_id", "region", "claim_priority", "claim_amount", "claim_date"]


def _complete(prefix: str) -> Column:
    """Whether a version has every critical field but the claim id, which its caller has checked."""
    found = F.lit(True)
    for c in CRITICAL_CLAIM_COLUMNS[1:]:
        found = found & F.col(f"{prefix}{c}").isNotNull()
    return found


def claim_row_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every loaded claim line: kept, superseded, incomplete or without a claim id.

    A line loaded several times is one row with its number of copies.
    """
    rows = ClaimRun(spark, data_dir).normalized()
    lines = rows.groupBy("source_file", "source_line").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("claim_id", *VERSION_COLUMNS)).alias("line")
    )
    winners = keep_latest_claims(rows.where(F.col("claim_id").isNotNull()))
    winners = winners.select("claim_id", *[F.col(c).alias(f"_w_{c}") for c in VERSION_COLUMNS])
    outcome = (
        F.when(F.col("claim_id").isNull(), F.lit("no_claim_id"))
        .when(~same_values(VERSION_COLUMNS, right_prefix="_w_"), F.lit("superseded"))
        .when(~_complete("_w_"), F.lit("incomplete"))
        .otherwise(F.lit("kept"))
    )
    return (
        lines.select("source_file", "source_line", "copies", "line.*")
        .join(winners, "claim_id", "left")
        .select("source_file", "source_line", "claim_id", "copies", outcome.alias("outcome"))
    )


def region_match_at_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean claim's region against its policyholder's home region on the loss date and now.

    A policyholder's versions travel as one array (at most one entry per
    extract), so claims are joined once, on the policyholder alone.
    """
    versions = policyholder_versions(spark, data_dir).groupBy("policyholder_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "region")).alias("versions")
    )
    loss = F.timestamp_seconds(F.unix_date("claim_date").cast("bigint") * 86400)
    at_loss = F.filter("versions", lambda v: (v["valid_from"] <= loss) & (v["valid_to"].isNull() | (v["valid_to"] > loss)))
    now = F.filter("versions", lambda v: v["valid_to"].isNull())
    claims = ClaimRun(spark, data_dir).clean().join(versions, "policyholder_id", "left")
    found = claims.select(
        "claim_id", "policyholder_id", "claim_date", "region", F.get(at_loss, 0).alias("at_loss"), F.get(now, 0).alias("now")
    )
    return found.select(
        "claim_id",
        "policyholder_id",
        "claim_date",
        "region",
        F.col("at_loss").isNotNull().alias("known_at_loss"),
        F.col("at_loss.region").alias("region_at_loss"),
        F.col("now.region").alias("region_now"),
        (F.col("region") == F.col("at_loss.region")).alias("matches_at_loss"),
        (F.col("region") == F.col("now.region")).alias("matches_now"),
    )


def _booking(version: str, sign: int) -> Column:
    """What a version adds to its loss month, or takes from it; null when it is incomplete."""
    return F.when(
        _complete(f"{version}."),
        F.struct(
            F.trunc(f"{version}.claim_date", "month").alias("loss"),
            F.lit(sign).alias("claims"),
            (F.col(f"{version}.claim_amount") * sign).cast(TOTAL_TYPE).alias("amount"),
        ),
    )


def _arrived_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows with ``month``, the first day of the UTC month they arrived in."""
    raw = tables.claim_records(spark, data_dir).where(F.col("arrived_at").isNotNull())
    return raw.withColumn("month", F.trunc(utc_date("arrived_at"), "month"))


def _booked(arrived: DataFrame) -> DataFrame:
    """What each month of arrivals adds to the claims and amounts of each loss month.

    When a claim's standing version changes, the old one is taken out of its
    loss month and the new one added.  Sums of these bookings give every
    month-end without computing the clean table once per month.
    """
    changes = winner_changes(normalize_claims(arrived, keep=("month",)).where(F.col("claim_id").isNotNull()), "month")
    changes = changes.where(~F.col("before").eqNullSafe(F.col("after")))
    bookings = changes.select("month", F.inline(F.array_compact(F.array(_booking("before", -1), _booking("after", 1)))))
    return bookings.groupBy("loss", "month").agg(F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))


def loss_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and amounts per loss month as known at the end of each month with arrivals, for reserving."""
    arrived = _arrived_claims(spark, data_dir)
    months = arrived.select("month").distinct()
    last = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    by_month = Window.partitionBy("loss").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    standing = _booked(arrived).select(
        "loss",
        F.sum("claims").over(by_month).alias("claim_count"),
        F.sum("amount").over(by_month).cast(TOTAL_TYPE).alias("incurred_amount"),
        F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    valued = standing.where("claim_count > 0").withColumn("month", F.explode("months")).join(months, "month", "left_semi")
    return valued.select(
        year_month("loss").alias("loss_month"),
        year_month("month").alias("valuation_month"),
        F.months_between("month", "loss").cast("int").alias("development_months"),
        "claim_count",
        "incurred_amount",
    )


def loss_reserve_projection(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Expected final amount and reserve of the last ``horizon`` loss months, by the chain-ladder method.

    The factor of age ``d`` is the growth from age ``d`` to ``d + 1`` of all loss
    months since the first arrivals that have reached both ages.  Everything
    after the bookings works on one row per loss month and month of arrivals.
    """
    arrived = _arrived_claims(spark, data_dir)
    first, last = (F.lit(m).cast("date") for m in arrived.agg(F.min("month"), F.max("month")).first())
    # Rows that came before their own loss month ended belong to age 0.
    age = F.greatest(F.months_between("month", "loss").cast("int"), F.lit(0))
    booked = _booked(arrived).select("loss", "claims", "amount", age.alias("age"), F.months_between(last, "loss").cast("int").alias("reached"))

    ages = F.sequence(F.greatest(F.col("age") - 1, F.lit(0)), F.least(F.col("reached"), F.lit(horizon)) - 1)
    growing = booked.where((F.col("loss") >= first) & (F.col("reached") >= F.greatest("age", F.lit(1))) & (F.col("age") <= horizon))
    grown = growing.withColumn("d", F.explode(ages)).groupBy("d").agg(
        F.sum("amount").alias("later"), F.sum(F.when(F.col("age") <= F.col("d"), F.col("amount"))).alias("sooner")
    )
    factor = F.when(F.col("sooner") > 0, F.col("later").cast("double") / F.col("sooner").cast("double")).otherwise(1.0)
    steps = spark.range(horizon).select(F.col("id").cast("int").alias("d")).join(grown, "d", "left").select("d", factor.alias("factor"))
    to_final = steps.select(F.explode(F.sequence(F.lit(0), "d")).alias("reached"), "factor").groupBy("reached").agg(F.product("factor").alias("factor_to_final"))

    known = booked.where(F.col("reached").between(0, horizon - 1)).groupBy("loss", "reached").agg(
        F.sum("claims").alias("claims"), F.sum("amount").cast(TOTAL_TYPE).alias("known_amount")
    )
    final = F.col("known_amount").cast("double") * F.col("factor_to_final")
    return known.where("claims > 0").join(to_final, "reached").select(
        year_month("loss").alias("loss_month"),
        F.col("reached").alias("development_months"),
        "known_amount",
        "factor_to_final",
        final.alias("final_amount"),
        (final - F.col("known_amount").cast("double")).alias("reserve"),
    )


def claims_upsert_touched_buckets(
    spark: SparkSession, data_dir: str, bucket_counts: tuple[int, ...] = (64, 1024, 16384)
) -> DataFrame:
    """Buckets of the claim version state that each landed file touches and changes, per bucket count.

    Files count as merged one after the other in order of arrival.  A good
    bucket count is one where a file changes few of the buckets.
    """
    files = tables.landing_lines(spark, data_dir).groupBy("file_name").agg(F.min("file_arrived_at").alias("arrived"))
    files = files.select("file_name", F.struct("arrived", "file_name").alias("batch"))
    landed = normalize_claims(landed_claim_rows(spark, data_dir), keep=("source_file",))
    landed = landed.join(files, F.col("source_file").eqNullSafe(F.col("file_name"))).drop("source_file", "file_name")
    ids = landed.select(F.col("claim_id").alias("_id")).distinct()
    stored = normalize_claims(tables.claim_records(spark, data_dir))
    stored = stored.join(ids, F.col("claim_id").eqNullSafe(F.col("_id")), "left_semi")
    merged = winner_changes(landed.unionByName(stored, allowMissingColumns=True), "batch").where(F.col("batch").isNotNull())
    counts = F.explode(F.array(*[F.lit(n) for n in bucket_counts])).alias("buckets")
    claims = merged.select("batch.file_name", "claim_id", (~F.col("before").eqNullSafe(F.col("after"))).alias("changed"), counts)
    per_bucket = claims.groupBy("file_name", "buckets", F.pmod(F.xxhash64("claim_id"), "buckets").alias("bucket")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("changed").alias("changed")
    )
    per_file = per_bucket.groupBy(F.col("file_name").alias("_file"), F.col("buckets").alias("_buckets")).agg(
        F.sum("claims").alias("claim_count"),
        F.sum("changed").alias("changed_claims"),
        F.count(F.lit(1)).alias("touched_buckets"),
        F.count_if(F.col("changed") > 0).alias("rewritten_buckets"),
    )
    same = F.col("file_name").eqNullSafe(F.col("_file")) & (F.col("buckets") == F.col("_buckets"))
    measures = ("claim_count", "changed_claims", "touched_buckets", "rewritten_buckets")
    return files.select("file_name", counts).join(per_file, same, "left").select(
        "file_name", "buckets", *[F.coalesce(c, F.lit(0)).alias(c) for c in measures]
    )
