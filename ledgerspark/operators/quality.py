"""Data-quality rules evaluated in one pass, with a report, a summary and a gate.

All nine rules are read off one joined claim frame ``J`` (one row per claim
with its policyholder attributes and a ``_matched`` flag):

* row rules (not-null, domain, non-negative, region consistency) become an
  array of violation structs per row, exploded with ``inline`` - one scan;
* uniqueness is a count per claim_id (partial aggregation map-side);
* referential integrity is the distinct policyholder ids of unmatched rows.

The drill-down ``violations`` frame is the union of these.  The report
instead reads the joined frame once: every row emits all its candidate
``(rule_id, id)`` pairs (row-rule failures, its claim_id for uniqueness, its
policyholder_id when unmatched), one aggregate on ``(rule_id, id)`` gives the
failing units, and both the failed counts and the ten smallest sample ids
come from that single shuffle.  The sample pick is a ``row_number() <= 10``
filter that Spark turns into a partial per-task limit before the exchange, so
even a rule failing on billions of rows moves only ten ids per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.config import ALLOWED_REGIONS, CRITICAL_CLAIM_COLUMNS, SEVERITY_ERROR, SEVERITY_WARNING
from ledgerspark.functions.text import region_outside_domain
from ledgerspark.operators.dedup import dealt_finely, drop_incomplete, winner_changes
from ledgerspark.operators.enrich import MATCHED, left_enrich

SAMPLE_SIZE = 10


@dataclass(frozen=True, eq=False)
class Rule:
    rule_id: str
    description: str
    severity: str
    # Row rules: predicate that is true for a failing row, id column reported.
    predicate: Column | None = None
    id_column: str = "claim_id"


def row_rules(allowed=ALLOWED_REGIONS) -> list[Rule]:
    return [
        Rule("NOT_NULL_CLAIM_ID", "claim_id must not be null", SEVERITY_ERROR, F.col("claim_id").isNull()),
        Rule(
            "NOT_NULL_POLICYHOLDER_ID",
            "policyholder_id must not be null",
            SEVERITY_ERROR,
            F.col("policyholder_id").isNull(),
        ),
        Rule("NOT_NULL_CLAIM_DATE", "claim_date must not be null", SEVERITY_ERROR, F.col("claim_date").isNull()),
        Rule(
            "NOT_NULL_CLAIM_AMOUNT", "claim_amount must not be null", SEVERITY_ERROR, F.col("claim_amount").isNull()
        ),
        Rule(
            "DOMAIN_REGION",
            "region must be one of " + ", ".join(allowed) + " (any case)",
            SEVERITY_ERROR,
            region_outside_domain("region", allowed),
        ),
        Rule(
            "VALID_AMOUNT_NON_NEGATIVE",
            "claim_amount must not be negative",
            SEVERITY_ERROR,
            F.coalesce(F.col("claim_amount") < 0, F.lit(False)),
        ),
    ]


def consistency_rule() -> Rule:
    return Rule(
        "CONSISTENCY_REGION_MATCH",
        "claim region should equal the policyholder's home region",
        SEVERITY_WARNING,
        F.col("policyholder_region").isNotNull()
        & F.col("region").isNotNull()
        & (F.col("region") != F.col("policyholder_region")),
    )


UNIQUENESS = Rule("UNIQUENESS_CLAIM_ID", "claim_id must be unique", SEVERITY_ERROR)
REFERENTIAL = Rule(
    "RI_CLAIMS_POLICYHOLDER",
    "every claim policyholder_id must exist among clean policyholders",
    SEVERITY_ERROR,
    id_column="policyholder_id",
)


def rule_catalogue(allowed=ALLOWED_REGIONS) -> list[Rule]:
    """The nine rules in report order."""
    rr = row_rules(allowed)
    return [UNIQUENESS, *rr, REFERENTIAL, consistency_rule()]


def _row_rule_violations(joined: DataFrame, rules: list[Rule]) -> DataFrame:
    items = [
        F.when(r.predicate, F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.id_column).alias("id")))
        for r in rules
    ]
    found = F.array_compact(F.array(*items))
    return joined.select(F.inline(found))


def violations(joined: DataFrame, allowed=ALLOWED_REGIONS) -> DataFrame:
    """Every violation as ``(rule_id, id)``.

    ``joined`` carries the clean claim columns, policyholder_region and the
    ``_matched`` flag.  Row rules give one row per failing row (the id may be
    null); uniqueness one row per repeated claim_id value (null is a value);
    referential integrity one row per distinct missing policyholder_id (null
    counts once).
    """
    rows = _row_rule_violations(joined, [*row_rules(allowed), consistency_rule()])
    dup = (
        joined.groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(UNIQUENESS.rule_id).alias("rule_id"), F.col("claim_id").alias("id"))
    )
    orphans = (
        joined.where(~F.col(MATCHED))
        .select("policyholder_id")
        .distinct()
        .select(F.lit(REFERENTIAL.rule_id).alias("rule_id"), F.col("policyholder_id").alias("id"))
    )
    return rows.unionByName(dup).unionByName(orphans)


def _catalogue_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    rows = [(i, r.rule_id, r.description, r.severity) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, "ord int, rule_id string, description string, severity string")


def _candidate_counts(joined: DataFrame, allowed=ALLOWED_REGIONS, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(*keys, rule_id, id, n)``: how many rows of each key emit each candidate.

    Every joined row emits its row-rule failures, a uniqueness candidate (its
    claim_id) and, when unmatched, a referential candidate (its
    policyholder_id).  Nearly every claim_id occurs once, so counting before the
    shuffle would keep a task's whole input in memory and save nothing.  The
    candidates are dealt by id into small parts first and counted there.
    """
    rules = [*row_rules(allowed), consistency_rule()]
    items = [
        F.when(r.predicate, F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.id_column).alias("id")))
        for r in rules
    ]
    items.append(F.struct(F.lit(UNIQUENESS.rule_id).alias("rule_id"), F.col("claim_id").alias("id")))
    items.append(
        F.when(~F.col(MATCHED), F.struct(F.lit(REFERENTIAL.rule_id).alias("rule_id"), F.col("policyholder_id").alias("id")))
    )
    candidates = joined.select(*keys, F.inline(F.array_compact(F.array(*items))))
    return dealt_finely(candidates, "id").groupBy(*keys, "rule_id", "id").agg(F.count(F.lit(1)).alias("n"))


def _failing(n: Column) -> Column:
    """A candidate is a failing unit unless it is a claim_id seen only once."""
    return (F.col("rule_id") != UNIQUENESS.rule_id) | (n > 1)


def _weight(n: Column) -> Column:
    """What a failing unit adds to failed_count: one per id for uniqueness and
    referential integrity, whose unit is the id, else its rows."""
    per_unit = F.col("rule_id").isin(UNIQUENESS.rule_id, REFERENTIAL.rule_id)
    return F.when(per_unit, F.lit(1)).otherwise(n)


def violation_units(joined: DataFrame, allowed=ALLOWED_REGIONS) -> DataFrame:
    """``(rule_id, id, n, weight)``: one row per failing unit, from one pass over ``joined``.

    One aggregate on ``(rule_id, id)`` yields ``n`` rows per id; uniqueness
    keeps ids with ``n > 1``.
    """
    per_id = _candidate_counts(joined, allowed).where(_failing(F.col("n")))
    return per_id.withColumn("weight", _weight(F.col("n")))


def report_from_units(
    spark: SparkSession, units: DataFrame, rules: list[Rule] | None = None, samples: int = SAMPLE_SIZE
) -> DataFrame:
    """One row per rule: passed, failed_count and up to ``samples`` smallest failing ids.

    ``units`` is read by two consumers (counts and samples) that share its
    single shuffle.
    """
    rules = rules or rule_catalogue()
    counts = units.groupBy("rule_id").agg(F.sum("weight").alias("failed_count"))
    # Null ids sort last and are dropped after ranking, so this branch reads
    # exactly the same aggregate as ``counts`` and Spark reuses its shuffle.
    rank = F.row_number().over(Window.partitionBy("rule_id").orderBy(F.col("id").asc_nulls_last()))
    picked = (
        units.select("rule_id", "id", rank.alias("r"))
        .where((F.col("r") <= samples) & F.col("id").isNotNull())
        .groupBy("rule_id")
        .agg(F.array_sort(F.collect_list("id")).alias("sample_ids"))
    )
    cat = _catalogue_frame(spark, rules)
    failed = F.coalesce(F.col("failed_count"), F.lit(0)).cast("bigint")
    return (
        cat.join(F.broadcast(counts), "rule_id", "left")
        .join(F.broadcast(picked), "rule_id", "left")
        .orderBy("ord")
        .select(
            "rule_id",
            "description",
            "severity",
            (failed == 0).alias("passed"),
            failed.alias("failed_count"),
            F.coalesce(F.col("sample_ids"), F.array().cast("array<string>")).alias("sample_ids"),
        )
    )


def quality_report(spark: SparkSession, joined: DataFrame, allowed=ALLOWED_REGIONS) -> DataFrame:
    """The nine-rule report over one joined claim frame."""
    return report_from_units(spark, violation_units(joined, allowed), rule_catalogue(allowed))


def tolerated_report(joined: DataFrame, tolerances: dict[str, float], allowed=ALLOWED_REGIONS) -> DataFrame:
    """Per rule, the share of what it checks that fails, and whether that is within its tolerance.

    ``tolerances`` maps rule ids to shares from 0 to 1; rules not named
    tolerate nothing.  Uniqueness checks distinct claim ids and referential
    integrity distinct policyholder ids (null is one value), the others rows.
    """
    rules = rule_catalogue(allowed)
    unknown = set(tolerances) - {r.rule_id for r in rules}
    if unknown:
        raise ValueError(f"no such rules: {sorted(unknown)}")
    if not all(0 <= t <= 1 for t in tolerances.values()):
        raise ValueError("tolerances must lie between 0 and 1")
    units = {UNIQUENESS.rule_id: "claim_ids", REFERENTIAL.rule_id: "policyholder_ids"}
    # Every claim row is a uniqueness candidate, so the candidates tell rows and distinct claim ids too.
    n = F.col("n")
    per_rule = _candidate_counts(joined, allowed).groupBy("rule_id").agg(
        F.sum(F.when(_failing(n), _weight(n))).alias("failed_count"), F.sum(n).alias("rows"), F.count(F.lit(1)).alias("claim_ids")
    )
    claims = per_rule.where(F.col("rule_id") == UNIQUENESS.rule_id).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "claim_ids")])
    checked = claims.crossJoin(joined.agg(F.count_distinct(F.struct("policyholder_id")).alias("policyholder_ids")))
    entries = [
        F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.severity).alias("severity"),
            F.lit(float(tolerances.get(r.rule_id, 0))).alias("tolerance"),
            F.col(units.get(r.rule_id, "rows")).alias("checked_count"),
        )
        for r in rules
    ]
    report = checked.select(F.inline(F.array(*entries))).join(per_rule.select("rule_id", "failed_count"), "rule_id", "left")
    report = report.withColumn("failed_count", F.coalesce("failed_count", F.lit(0)).cast("bigint"))
    share = F.when(F.col("checked_count") == 0, F.lit(0.0)).otherwise(F.try_divide("failed_count", "checked_count"))
    return report.withColumn("failed_share", share).select(
        "rule_id", "severity", "tolerance", "checked_count", "failed_count", "failed_share",
        (F.col("failed_share") <= F.col("tolerance")).alias("passed"),
    )


def summarize(report: DataFrame) -> DataFrame:
    """total_rules, errors (failed ERROR rules), warnings (failed WARNING rules)."""
    failed = ~F.col("passed")
    return report.agg(
        F.count(F.lit(1)).alias("total_rules"),
        F.count_if(failed & (F.col("severity") == SEVERITY_ERROR)).alias("errors"),
        F.count_if(failed & (F.col("severity") == SEVERITY_WARNING)).alias("warnings"),
    )


def gate_decision(report: DataFrame) -> DataFrame:
    """errors, warnings and ``proceed`` (true exactly when no ERROR rule failed)."""
    s = summarize(report)
    return s.select("errors", "warnings", (F.col("errors") == 0).alias("proceed"))


class QualityGateError(RuntimeError):
    """Raised when the gate is on and at least one ERROR rule failed."""


def enforce_gate(decision: DataFrame, enabled: bool = True) -> dict:
    """Collect the one-row decision; raise ``QualityGateError`` if it says stop."""
    row = decision.first()
    result = {"errors": row["errors"], "warnings": row["warnings"], "proceed": row["proceed"]}
    if enabled and not result["proceed"]:
        raise QualityGateError(f"{result['errors']} ERROR rule(s) failed; gold is not written")
    return result


def rules_by_month(normalized: DataFrame, month: Column, allowed=ALLOWED_REGIONS) -> DataFrame:
    """Rows and failing rows of the six row rules per month, in one aggregate."""
    rules = row_rules(allowed)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(r.predicate).alias(f"f{i}") for i, r in enumerate(rules)
    ]
    per_month = normalized.groupBy(month.alias("year_month")).agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"f{i}").alias("failed_count")) for i, r in enumerate(rules)]
    )
    return per_month.select("year_month", "rows", F.inline(pairs)).select(
        "year_month", "rule_id", "rows", F.col("failed_count").cast("bigint")
    )


def report_by_group(
    joined: DataFrame, group: str, allowed=ALLOWED_REGIONS, samples: int = SAMPLE_SIZE
) -> DataFrame:
    """The nine-rule report evaluated inside each value of the ``group`` column.

    Rules hold within a group: uniqueness counts claim ids repeated among the
    group's rows, referential integrity the distinct missing policyholder ids
    among them.  One row per group and rule: ``rows`` (the group's row
    count), ``passed``, ``failed_count`` and up to ``samples`` smallest
    failing ids.

    It is the one-pass report with the group added to the aggregate key.
    The nine rows of a group are unpacked from conditional sums over its
    candidates, so a group without failures still reports nine passing rules
    and no group-by-rule product is ever joined.  Every row emits a
    uniqueness candidate, hence every group shows up and its row count is
    the sum of those candidates.
    """
    rules = rule_catalogue(allowed)
    per_id = _candidate_counts(joined, allowed, keys=(group,))
    n = F.col("n")
    fails = _failing(n)
    aggs = [F.sum(F.when(F.col("rule_id") == UNIQUENESS.rule_id, n)).alias("rows")] + [
        F.sum(F.when((F.col("rule_id") == r.rule_id) & fails, _weight(n))).alias(f"f{i}") for i, r in enumerate(rules)
    ]
    per_group = per_id.groupBy(group).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.severity).alias("severity"),
                F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failed_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    counts = per_group.select(group, F.col("rows").cast("bigint").alias("rows"), F.inline(entries))
    rank = F.row_number().over(Window.partitionBy(group, "rule_id").orderBy(F.col("id").asc_nulls_last()))
    picked = (
        per_id.where(fails)
        .select(group, "rule_id", "id", rank.alias("r"))
        .where((F.col("r") <= samples) & F.col("id").isNotNull())
        .groupBy(F.col(group).alias("_g"), F.col("rule_id").alias("_rule"))
        .agg(F.array_sort(F.collect_list("id")).alias("sample_ids"))
    )
    # Null-safe keys: a null group keeps its samples, and no not-null filter
    # is inferred down into the candidate scan, so both branches share it.
    on = F.col(group).eqNullSafe(F.col("_g")) & F.col("rule_id").eqNullSafe(F.col("_rule"))
    return (
        counts.join(picked, on, "left")
        .orderBy(group, "ord")
        .select(
            group,
            "rule_id",
            "severity",
            "rows",
            (F.col("failed_count") == 0).alias("passed"),
            "failed_count",
            F.coalesce(F.col("sample_ids"), F.array().cast("array<string>")).alias("sample_ids"),
        )
    )


def report_after_loads(rows: DataFrame, dimension: DataFrame, loads: DataFrame, allowed=ALLOWED_REGIONS) -> DataFrame:
    """The nine rules after each load of claims, with the ids whose failures the load brought and cleared.

    ``rows`` are normalised claims with the ``load_date`` that brought them, null
    for those there before the first load.  ``loads`` lists all load dates; each
    has nine rows, also if it changed nothing.

    Only versions that a load makes or unmakes count: a claim's old version
    withdraws its failures and the new one adds its own.  The running sum of
    both gives an id's failures after each load, so no claim is checked again.
    """
    changes = winner_changes(rows, "load_date").where(~F.col("before").eqNullSafe(F.col("after")))
    old, new = (
        changes.where(F.col(side).isNotNull()).select("load_date", F.lit(sign).alias("_sign"), "claim_id", f"{side}.*")
        for side, sign in (("before", -1), ("after", 1))
    )
    claims = drop_incomplete(old.unionByName(new), CRITICAL_CLAIM_COLUMNS)
    joined = left_enrich(claims, dimension, with_match_flag=True, carry=("load_date", "_sign"))
    signed = _candidate_counts(joined, allowed, keys=("load_date", "_sign"))
    units = signed.groupBy("rule_id", "id", "load_date").agg(F.sum(F.col("_sign") * F.col("n")).alias("change"))
    after = F.sum("change").over(Window.partitionBy("rule_id", "id").orderBy("load_date"))
    units = units.select("rule_id", "load_date", after.alias("after"), (after - F.col("change")).alias("before"))

    def failures(n: Column) -> Column:
        return F.when((n > 0) & _failing(n), _weight(n)).otherwise(0)

    now, then = failures(F.col("after")), failures(F.col("before"))
    per_load = units.groupBy(F.col("load_date").alias("_load"), F.col("rule_id").alias("_rule")).agg(
        F.sum(now - then).alias("change"),
        F.count_if((now > 0) & (then == 0)).alias("new"),
        F.count_if((now == 0) & (then > 0)).alias("cleared"),
    )
    rules = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.severity).alias("severity")) for r in rule_catalogue(allowed)]
    start = loads.sparkSession.range(1).select(F.lit(None).cast("date").alias("load_date"))
    every = loads.select("load_date").where("load_date IS NOT NULL").distinct().union(start).select("load_date", F.inline(F.array(*rules)))
    found = every.join(per_load, F.col("load_date").eqNullSafe(F.col("_load")) & (F.col("rule_id") == F.col("_rule")), "left")
    # Nine rows for each load, so these windows stay small.
    failed = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("rule_id").orderBy("load_date"))
    report = found.select(
        "load_date",
        "rule_id",
        "severity",
        (failed == 0).alias("passed"),
        failed.alias("failed_count"),
        F.coalesce("new", F.lit(0)).alias("new_failures"),
        F.coalesce("cleared", F.lit(0)).alias("cleared_failures"),
    )
    return report.where(F.col("load_date").isNotNull())
