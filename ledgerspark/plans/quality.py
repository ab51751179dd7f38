"""Named data-quality jobs: the nine-rule report, its summary and gate, and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import CRITICAL_CLAIM_COLUMNS, SEVERITY_ERROR, SEVERITY_WARNING
from ledgerspark.functions.parse import utc_date, year_month
from ledgerspark.functions.text import region_outside_domain, trim_spaces
from ledgerspark.operators.dedup import claim_version, dealt_finely, drop_incomplete, keep_latest_claims
from ledgerspark.operators.enrich import left_enrich, missing_policyholder
from ledgerspark.operators.quality import (
    enforce_gate,
    gate_decision,
    quality_report,
    report_after_loads,
    report_by_group,
    rule_catalogue,
    rules_by_month,
    summarize,
    tolerated_report,
    violations,
)
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.operators.spelling import one_error_apart
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.stages import ClaimRun, normalized_claims
from ledgerspark.session import run_dir
from ledgerspark.sources import tables

REPORT_JSON_SCHEMA = (
    "summary struct<total_rules: bigint, errors: bigint, warnings: bigint>, "
    "results array<struct<rule_id: string, description: string, severity: string, passed: boolean, "
    "failed_count: bigint, sample_ids: array<string>>>"
)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as one JSON document ``{summary, results}`` and return its rule rows.

    The report has one row per rule (nine), so gathering it into one
    document is bounded.  The returned rows are read back from the file.
    """
    order = F.array(*[F.lit(r.rule_id) for r in rule_catalogue()])
    entry = F.struct(F.array_position(order, F.col("rule_id")).alias("_o"), *[F.col(c) for c in report.columns])
    failed = ~F.col("passed")
    doc = report.agg(
        F.struct(
            F.count(F.lit(1)).alias("total_rules"),
            F.count_if(failed & (F.col("severity") == SEVERITY_ERROR)).alias("errors"),
            F.count_if(failed & (F.col("severity") == SEVERITY_WARNING)).alias("warnings"),
        ).alias("summary"),
        F.sort_array(F.collect_list(entry)).alias("r"),
    ).select("summary", F.transform("r", lambda x: x.dropFields("_o")).alias("results"))
    doc.repartition(1).write.mode("overwrite").json(path)
    back = report.sparkSession.read.schema(REPORT_JSON_SCHEMA).json(path)
    return back.select(F.inline("results"))


def _clean_join(run: ClaimRun) -> DataFrame:
    """Clean claims with their policyholders.

    Claims are dealt by id into small parts before their versions are sorted, so
    that no task sorts a whole input file or a large share of the claims.  Rows
    without an id are never clean and would all meet in one part.
    """
    rows = normalize_claims(run.claim_records()).where(F.col("claim_id").isNotNull())
    clean = drop_incomplete(keep_latest_claims(dealt_finely(rows, "claim_id")), CRITICAL_CLAIM_COLUMNS)
    return left_enrich(clean, run.dimension(), run.broadcast, with_match_flag=True)


def _normalized_join(run: ClaimRun) -> DataFrame:
    return left_enrich(run.normalized(), run.dimension(), run.broadcast, with_match_flag=True)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine rules over clean claims, clean policyholders and their join; report written as JSON."""
    run = ClaimRun(spark, data_dir)
    report = quality_report(spark, _clean_join(run))
    return write_report(report, f"{run_dir(spark, 'dq_report')}/report")


def dq_report_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same nine rules over every normalised claim row, before de-duplication and filtering."""
    run = ClaimRun(spark, data_dir)
    return quality_report(spark, _normalized_join(run))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules in the report and how many ERROR and WARNING rules failed."""
    return summarize(quality_report(spark, _clean_join(ClaimRun(spark, data_dir))))


def dq_gate(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Write the report, then decide; with ``gate`` on a failed ERROR rule raises ``QualityGateError``."""
    report = dq_report(spark, data_dir)
    decision = gate_decision(report)
    enforce_gate(decision, enabled=gate)
    return decision


def dq_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation behind the report as (rule_id, id)."""
    return violations(_clean_join(ClaimRun(spark, data_dir)))


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids on more than one normalised row (null is a value), with their row counts."""
    n = ClaimRun(spark, data_dir).normalized()
    return n.groupBy("claim_id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised rows missing each critical field (malformed amount/date counts as missing)."""
    n = ClaimRun(spark, data_dir).normalized()
    names = ["claim_id", "policyholder_id", "claim_date", "claim_amount"]
    counts = n.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in names])
    return counts.select(F.inline(pairs))


def dq_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised rows whose region is outside the allowed set (null passes)."""
    n = ClaimRun(spark, data_dir).normalized()
    return n.where(region_outside_domain("region")).select("source_file", "source_line", "claim_id", "region")


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised rows with a negative claimed amount."""
    n = ClaimRun(spark, data_dir).normalized()
    return n.where(F.col("claim_amount") < 0).select("source_file", "source_line", "claim_id", "claim_amount")


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policyholder ids named by clean claims but absent from the dimension, with claim counts."""
    run = ClaimRun(spark, data_dir)
    counts = run.clean().groupBy("policyholder_id").agg(F.count(F.lit(1)).alias("claim_count"))
    return missing_policyholder(counts, run.dimension(), run.broadcast)


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims whose region differs from the policyholder's home region."""
    j = ClaimRun(spark, data_dir).joined()
    cond = F.col("region").isNotNull() & F.col("policyholder_region").isNotNull()
    return j.where(cond & (F.col("region") != F.col("policyholder_region"))).select(
        "claim_id", "policyholder_id", "region", "policyholder_region"
    )


def dq_rules_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule failures of normalised claims per claim month (null month one group)."""
    n = ClaimRun(spark, data_dir).normalized()
    return rules_by_month(n, year_month("claim_date"))


def dq_report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine rules per UTC arrival month of the raw claim rows, to see which loads brought which failures.

    Each month's normalised rows are checked on their own (repeats and
    missing policyholders within the month) against the current dimension.
    """
    run = ClaimRun(spark, data_dir)
    rows = normalized_claims(run.claim_records(), keep=("arrived_at",)).withColumn(
        "arrival_month", year_month(utc_date("arrived_at"))
    )
    joined = left_enrich(rows, run.dimension(), run.broadcast, with_match_flag=True, carry=("arrival_month",))
    return report_by_group(joined, "arrival_month")


def dq_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine rules per source file of the raw claim rows, to tell which senders' files carry failures.

    Each file's normalised rows are checked on their own, so uniqueness finds
    claim ids repeated inside one file (resent lines included).
    """
    run = ClaimRun(spark, data_dir)
    joined = left_enrich(run.normalized(), run.dimension(), run.broadcast, with_match_flag=True, carry=("source_file",))
    return report_by_group(joined, "source_file")


def agg_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each stage of the claim run, from one scan of each table.

    Claims are reduced to their winning version and then to counts per
    policyholder id, which meet the extract rows of the same id.
    """
    run = ClaimRun(spark, data_dir)
    versions = run.normalized().groupBy("claim_id").agg(F.count(F.lit(1)).alias("rows"), F.min(claim_version()).alias("v"))
    complete = F.col("claim_id").isNotNull()
    for c in CRITICAL_CLAIM_COLUMNS[1:]:
        complete = complete & F.col(f"v.{c}").isNotNull()
    claims = versions.groupBy("v.policyholder_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("latest"), F.count_if(complete).alias("clean")
    )
    extracts = run.policyholder_records().groupBy(trim_spaces("policyholder_id").alias("policyholder_id")).agg(
        F.count(F.lit(1)).alias("extracts")
    )
    known = F.coalesce(F.col("extracts").isNotNull() & (F.col("policyholder_id") != ""), F.lit(False))
    stages = {
        "raw_claims": F.sum("rows"),
        "raw_policyholders": F.sum("extracts"),
        "clean_policyholders": F.count_if(known),
        "deduplicated": F.sum("latest"),
        "clean_claims": F.sum("clean"),
        "joined": F.sum("clean"),
        "unmatched": F.sum(F.when(~known, F.col("clean"))),
        "gold": F.sum("clean"),
    }
    counts = claims.join(extracts, "policyholder_id", "full").agg(*[c.alias(name) for name, c in stages.items()])
    pairs = [F.struct(F.lit(name).alias("stage"), F.coalesce(name, F.lit(0)).alias("row_count")) for name in stages]
    return counts.select(F.inline(F.array(*pairs)))


def dq_rule_tolerance(spark: SparkSession, data_dir: str, tolerances: dict[str, float] | None = None) -> DataFrame:
    """The nine rules, each passing while its failed share is at most its tolerance (2 % by default)."""
    if tolerances is None:
        tolerances = {r.rule_id: 0.02 for r in rule_catalogue()}
    return tolerated_report(_clean_join(ClaimRun(spark, data_dir)), tolerances)


def agg_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claim policyholder ids (null one value) with row counts and whether each is known."""
    run = ClaimRun(spark, data_dir)
    per_id = run.normalized().groupBy("policyholder_id").agg(F.count(F.lit(1)).alias("claim_rows"))
    known_ids = run.dimension().select("policyholder_id", F.lit(True).alias("_known"))
    return per_id.join(known_ids, "policyholder_id", "left").select(
        "policyholder_id", F.coalesce(F.col("_known"), F.lit(False)).alias("known"), "claim_rows"
    )


def dq_report_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine rules after each day's landed files, with the failures that the day brought and cleared.

    A file belongs to the UTC day of its first arrival.
    """
    run = ClaimRun(spark, data_dir)
    lines = tables.landing_lines(spark, data_dir)
    loads = lines.groupBy(F.col("file_name").alias("source_file")).agg(utc_date(F.min("file_arrived_at")).alias("load_date"))
    before = normalize_claims(run.claim_records()).withColumn("load_date", F.lit(None).cast("date"))
    landed = normalize_claims(landed_claim_rows(spark, data_dir), keep=("source_file",)).join(loads, "source_file")
    return report_after_loads(before.unionByName(landed.drop("source_file")), run.dimension(), loads)


def unknown_policyholder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known policyholder ids at most one typing error from each unknown one, with the claims that speak for them.

    Claims are counted per unknown id and region first, so a frequent id costs
    no more than a rare one.
    """
    run = ClaimRun(spark, data_dir)
    dimension = run.dimension()
    counts = run.clean().groupBy("policyholder_id", F.col("region").alias("claim_region")).agg(F.count(F.lit(1)).alias("n"))
    unknown = missing_policyholder(counts, dimension, run.broadcast).withColumnRenamed("policyholder_id", "unknown_id")
    known = dimension.select(F.col("policyholder_id").alias("known_id"), "region")
    pairs = one_error_apart(unknown.select("unknown_id"), known.select("known_id"), "unknown_id", "known_id")
    evidence = pairs.join(known, "known_id").join(unknown, "unknown_id")
    return evidence.groupBy("unknown_id", "known_id", "distance").agg(
        F.sum("n").alias("claim_count"),
        F.coalesce(F.sum(F.when(F.col("claim_region") == F.col("region"), F.col("n"))), F.lit(0)).alias("region_claims"),
    )
