"""The report after each load equals the report over all claims loaded by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.enrich import left_enrich
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.operators.quality import quality_report, report_after_loads, violations
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.quality import dq_report_after_load
from ledgerspark.plans.stages import ClaimRun, clean_claims

FIELDS = "claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, claim_date string, load_date date"


def test_failures_brought_and_cleared(spark):
    first, second, third = (dt.date(2024, 5, d) for d in (1, 2, 3))
    rows = spark.createDataFrame(
        [
            ("A", "P1", "Mars", "", "10", "2024-01-01", None),
            ("B", "P8", "East", "", "10", "2024-01-01", None),
            ("C", "P1", "East", "", "-5", "2024-01-01", None),
            ("A", "P1", "East", "", "10", "2024-01-02", first),  # the region is corrected
            ("D", "P8", "Mars", "", "10", "2024-01-01", first),  # P8 was unknown before
            ("C", "P1", "East", "", None, "2024-02-01", third),  # the new winner lacks its amount
            ("A", "P1", "Mars", "", "10", "2023-01-01", third),  # loses to the stored version
        ],
        FIELDS,
    )
    holders = spark.createDataFrame([("P1", "Ann", "East")], "policyholder_id string, policyholder_name string, region string")
    loads = spark.createDataFrame([(first,), (second,), (third,)], "load_date date")
    found = report_after_loads(normalize_claims(rows, keep=("load_date",)), holders, loads).collect()
    assert len(found) == 27
    changed = {(r.load_date.day, r.rule_id): (r.failed_count, r.new_failures, r.cleared_failures) for r in found if r.failed_count or r.cleared_failures}
    assert changed == {
        (1, "DOMAIN_REGION"): (1, 1, 1),
        (1, "RI_CLAIMS_POLICYHOLDER"): (1, 0, 0),
        (1, "VALID_AMOUNT_NON_NEGATIVE"): (1, 0, 0),
        (1, "CONSISTENCY_REGION_MATCH"): (0, 0, 1),
        (2, "DOMAIN_REGION"): (1, 0, 0),
        (2, "RI_CLAIMS_POLICYHOLDER"): (1, 0, 0),
        (2, "VALID_AMOUNT_NON_NEGATIVE"): (1, 0, 0),
        (3, "DOMAIN_REGION"): (1, 0, 0),
        (3, "RI_CLAIMS_POLICYHOLDER"): (1, 0, 0),
        (3, "VALID_AMOUNT_NON_NEGATIVE"): (0, 0, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_those_over_all_claims(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    run = ClaimRun(spark, data)
    found = dq_report_after_load(spark, data).collect()
    days = sorted({r.load_date for r in found})
    assert len(found) == 9 * len(days)
    landed = landed_claim_rows(spark, data)

    def joined(until):
        rows = run.claim_records().unionByName(landed.where(F.to_date("arrived_at") <= until))
        return left_enrich(clean_claims(rows), run.dimension(), with_match_flag=True)

    for k in (len(days) // 2, len(days) - 1):
        report = {r.rule_id: (r.severity, r.passed, r.failed_count) for r in quality_report(spark, joined(days[k])).collect()}
        now, then = ({tuple(r) for r in violations(joined(day)).collect()} for day in (days[k], days[k - 1]))
        for r in found:
            if r.load_date == days[k]:
                assert (r.severity, r.passed, r.failed_count) == report[r.rule_id]
                assert r.new_failures == sum(rule == r.rule_id for rule, _ in now - then)
                assert r.cleared_failures == sum(rule == r.rule_id for rule, _ in then - now)
