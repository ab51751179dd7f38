"""The per-group quality report equals the single report run on each group's rows alone."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators.enrich import MATCHED
from ledgerspark.operators.quality import quality_report, report_by_group

SCHEMA = (
    "g string, claim_id string, policyholder_id string, region string, claim_amount decimal(18,2), "
    f"claim_date date, policyholder_region string, {MATCHED} boolean"
)


def _rows():
    d = dt.date(2024, 3, 1)
    # Made-up joined claims: a repeated id, an unknown policyholder, an out-of-domain
    # region, a negative amount, missing fields, a region mismatch, a null group,
    # and a group without any failure.
    return [
        ("a", "CL_1", "PH_1", "East", Decimal("10.00"), d, "East", True),
        ("a", "CL_1", "PH_1", "East", Decimal("12.00"), d, "East", True),
        ("a", "CL_2", "PH_2", "West", Decimal("5.00"), d, "East", True),
        ("a", None, None, None, None, None, None, False),
        (None, "CL_3", "PH_9", "Mars", Decimal("1.00"), d, None, False),
        (None, "CL_4", "PH_9", "north", Decimal("-5.00"), d, None, False),
        (None, "CL_4", "PH_1", "North", Decimal("3.00"), None, "East", True),
        ("b", "CL_5", "PH_1", "East", Decimal("7.00"), d, "East", True),
    ]


def test_report_by_group_equals_report_per_group(spark):
    joined = spark.createDataFrame(_rows(), SCHEMA)
    got = {(r["g"], r["rule_id"]): r for r in report_by_group(joined, "g").collect()}
    for g in ("a", "b", None):
        part = joined.where(F.col("g").eqNullSafe(F.lit(g))).drop("g")
        n = part.count()
        for r in quality_report(spark, part).collect():
            row = got[(g, r["rule_id"])]
            assert (row["rows"], row["passed"], row["failed_count"], list(row["sample_ids"])) == (
                n, r["passed"], r["failed_count"], list(r["sample_ids"])
            ), (g, r["rule_id"])
    assert len(got) == 3 * 9
    assert all(got[("b", rule)]["passed"] for (g, rule) in got if g == "b")
    assert got[(None, "RI_CLAIMS_POLICYHOLDER")]["sample_ids"] == ["PH_9"]
    assert got[(None, "UNIQUENESS_CLAIM_ID")]["sample_ids"] == ["CL_4"]
