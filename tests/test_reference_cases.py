"""The claim run on small inputs, with whole results written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.config import CLAIMS_INPUT_SCHEMA, POLICYHOLDERS_INPUT_SCHEMA
from ledgerspark.operators.enrich import gold_rows, left_enrich
from ledgerspark.operators.quality import (
    QualityGateError,
    enforce_gate,
    gate_decision,
    quality_report,
    summarize,
)
from ledgerspark.plans.reports import monthly_totals
from ledgerspark.plans.stages import clean_claims, policyholder_dimension
from ledgerspark.sources.csv import read_csv_with_schema

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def claims(spark, rows):
    df = spark.createDataFrame(rows, CLAIMS_INPUT_SCHEMA)
    return df.select("*", F.lit("claims.csv").alias("source_file"),
                     (F.monotonically_increasing_id() + 2).alias("source_line"), F.lit(T0).alias("arrived_at"))


def policyholders(spark, rows):
    df = spark.createDataFrame([(i + 2, *r) for i, r in enumerate(rows)], "source_line long, " + POLICYHOLDERS_INPUT_SCHEMA.simpleString()[7:-1].replace(":", " "))
    return df.select("policyholder_id", "policyholder_name", "region", F.lit("ph.csv").alias("source_file"),
                     "source_line", F.lit(T0).alias("extracted_at"))


def test_policyholder_normalisation(spark):
    raw = policyholders(spark, [(" PH_101 ", " John Doe ", " east "), ("PH_101", "John X", "EAST"),
                                ("PH_237", "Jane Smith", "West"), (None, "Nobody", "North")])
    got = sorted(tuple(r) for r in policyholder_dimension(raw).collect())
    assert got == [("PH_101", "John Doe", "East"), ("PH_237", "Jane Smith", "West")]


@pytest.fixture(scope="module")
def joined(spark):
    # Made up: one match, one claim from another region, one negative amount, one unknown policyholder and region.
    rows = [
        ("CL_1", "PH_1", "East", "Low", "10.50", "2024-03-01"),
        ("CL_2", "PH_1", "West", "Low", "4.50", "2024-03-31"),
        ("RX_3", "PH_2", "West", "High", "-2", "2024-04-01"),
        ("RX_4", "PH_8", "Centre", "High", "7", "2024-04-02"),
    ]
    dim = policyholder_dimension(policyholders(spark, [("PH_1", "Ada Example", "East"), ("PH_2", None, "West")]))
    return left_enrich(clean_claims(claims(spark, rows)), dim, with_match_flag=True)


def test_joined_and_monthly_tables(joined):
    columns = ("claim_id", "policyholder_name", "policyholder_region", "region_matches_policyholder", "_matched")
    assert {tuple(r) for r in joined.select(*columns).collect()} == {
        ("CL_1", "Ada Example", "East", True, True),
        ("CL_2", "Ada Example", "East", False, True),
        ("RX_3", None, "West", True, True),
        ("RX_4", None, None, None, False),
    }
    assert {tuple(r) for r in monthly_totals(joined).collect()} == {
        ("PH_1", "2024-03", Decimal("15.00"), 2),
        ("PH_2", "2024-04", Decimal("-2.00"), 1),
        ("PH_8", "2024-04", Decimal("7.00"), 1),
    }


def test_all_nine_rules_and_gate(spark, joined):
    report = quality_report(spark, joined)
    assert [(r["rule_id"], r["failed_count"], r["sample_ids"]) for r in report.collect()] == [
        ("UNIQUENESS_CLAIM_ID", 0, []),
        ("NOT_NULL_CLAIM_ID", 0, []),
        ("NOT_NULL_POLICYHOLDER_ID", 0, []),
        ("NOT_NULL_CLAIM_DATE", 0, []),
        ("NOT_NULL_CLAIM_AMOUNT", 0, []),
        ("DOMAIN_REGION", 1, ["RX_4"]),
        ("VALID_AMOUNT_NON_NEGATIVE", 1, ["RX_3"]),
        ("RI_CLAIMS_POLICYHOLDER", 1, ["PH_8"]),
        ("CONSISTENCY_REGION_MATCH", 1, ["CL_2"]),
    ]
    assert tuple(summarize(report).first()) == (9, 3, 1)
    with pytest.raises(QualityGateError):
        enforce_gate(gate_decision(report))


def test_shipped_csv_gold(spark, tmp_path):
    # Made-up claims and policyholders; the files have no final newline.
    (tmp_path / "claims.csv").write_text(
        "claim_id,policyholder_id,region,claim_urgency,claim_amount,claim_date\n"
        "CL_472,PH_101,West,High,1500.75,2023-01-15\nRX_819,PH_101,West,Low,4200.00,2023-02-10\n"
        "CX_235,PH_237,South,High,4500.50,2023-03-05\nCL_627,PH_115,North,Low,2800.25,2023-04-20\n"
        "RX_394,PH_237,South,High,1800.00,2023-05-12\nCL_153,PH_152,South,Low,5100.00,2023-06-08"
    )
    (tmp_path / "ph.csv").write_text(
        "policyholder_id,policyholder_name,region\nPH_101,John Doe,West\nPH_237,Jane Smith,South\n"
        "PH_287,Alice Brown,North\nPH_152,Bob Johnson,South\nPH_115,Abhi,North"
    )
    c = read_csv_with_schema(spark, str(tmp_path / "claims.csv"), CLAIMS_INPUT_SCHEMA)
    p = read_csv_with_schema(spark, str(tmp_path / "ph.csv"), POLICYHOLDERS_INPUT_SCHEMA)
    c = c.select("*", F.lit("c").alias("source_file"), F.lit(1).cast("long").alias("source_line"), F.lit(T0).alias("arrived_at"))
    p = p.select("*", F.lit("p").alias("source_file"), F.lit(1).cast("long").alias("source_line"), F.lit(T0).alias("extracted_at"))
    joined = left_enrich(clean_claims(c), policyholder_dimension(p), with_match_flag=True)
    s = summarize(quality_report(spark, joined)).first()
    assert (s["errors"], s["warnings"]) == (0, 0)
    gold = {r["claim_id"]: tuple(r) for r in gold_rows(joined).collect()}
    assert gold["CL_472"] == ("CL_472", "John Doe", "West", "Coinsurance", "Normal", "$1,500.75", "2023-01", "472",
                              "8caffebad1f05b03c86c8a7e2031b270")
    assert gold["RX_819"][3:] == ("Reinsurance", "Urgent", "$4,200.00", "2023-02", "819", "1369c228720621ae6c14eeb2e7b267df")
    assert gold["CX_235"][3:] == ("Unknown", "Urgent", "$4,500.50", "2023-03", "235", "8e102bd27ea9ff3d405457a0d15c8eba")
    assert gold["CL_627"][1:] == ("Abhi", "North", "Coinsurance", "Normal", "$2,800.25", "2023-04", "627",
                                  "a91a53a5a17ed643a4c36e8398aad91e")
    assert gold["RX_394"][8] == "70c48f9c1650cb0488a16322330b6102"
    assert gold["CL_153"][4:] == ("Urgent", "$5,100.00", "2023-06", "153", "c02fb465900a918db3fec3380d93fb22")


def test_latest_version_wins_and_incomplete_latest_drops_claim(spark):
    rows = [
        ("CL_1", "PH_1", "East", "Low", "10.00", "2023-01-01"),
        ("CL_1", "PH_1", "East", "Low", "20.00", "2023-02-01"),
        ("CL_2", "PH_2", "East", "Low", "5.00", "2022-01-01"),
        ("CL_2", "PH_2", "East", "Low", "", "2023-01-01"),
        ("CL_3", "PH_b", "West", "Low", "7.00", "2023-03-03"),
        ("CL_3", "PH_a", "West", "Low", "7.00", "2023-03-03"),
        ("CL_4", "PH_4", "West", "Low", "abc", "2023-03-03"),
        (None, "PH_5", "West", "Low", "1.00", "2023-03-03"),
    ]
    got = {r["claim_id"]: r for r in clean_claims(claims(spark, rows)).collect()}
    assert set(got) == {"CL_1", "CL_3"}
    assert got["CL_1"]["claim_amount"] == Decimal("20.00")
    assert got["CL_3"]["policyholder_id"] == "PH_a"
