"""Repaired claims, claims sent twice and projected reserves, with results written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators.closeness import close_groups
from ledgerspark.operators.repair import repair_claims
from ledgerspark.plans.claim_repair import replay_repaired
from ledgerspark.plans.claim_versions import loss_reserve_projection

FIELDS = "claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, claim_date string"
UTC = dt.timezone.utc


def test_repaired_texts(spark):
    cases = [
        ("$1,200.00", "5/1/2023", "1,200.00", "2023-01-05"),
        ("1 0.5", "2023-1-5", "10.5", "2023-01-05"),
        ("12.3.4", "31/02/2023", "12.3.4", "31/02/2023"),
        (" 7 ", " 2023-01-05T10:00:00 ", " 7 ", "2023-01-05"),
        ("$", "2023-01-05 10:00", "$", "2023-01-05 10:00"),
        (None, "", None, ""),
    ]
    rows = spark.createDataFrame([(a, d) for a, d, _, _ in cases], "claim_amount string, claim_date string")
    assert [tuple(r) for r in repair_claims(rows).collect()] == [(a, d) for _, _, a, d in cases]


def test_replay_shows_recovered_changed_and_lost_claims(spark, tmp_path):
    rows = [
        ("CL_1", "P1", "East", "Low", "$10", "2024-01-05"),
        ("CL_2", "P1", "East", "Low", "20", "2024-01-05"),
        ("CL_2", "P1", "East", "Low", "25", "6/1/2024"),
        ("CL_3", "P1", "East", "Low", "30", "2024-01-05"),
        ("CL_3", "P1", "East", "Low", "abc", "2024-2-5"),  # dated later, but its amount stays malformed
        ("CL_4", "P1", "East", "Low", "40", "2024-01-05"),
    ]
    raw = spark.createDataFrame([(*r, "f.csv", n) for n, r in enumerate(rows, 2)], FIELDS + ", source_file string, source_line long")
    effects, quarantine = replay_repaired(raw, str(tmp_path / "replay"))
    jan = dt.date(2024, 1, 5)
    assert {tuple(r) for r in effects.collect()} == {
        ("CL_1", "recovered", None, Decimal("10.00"), None, jan),
        ("CL_2", "changed", Decimal("20.00"), Decimal("25.00"), jan, dt.date(2024, 1, 6)),
        ("CL_3", "lost", Decimal("30.00"), None, jan, None),
    }
    assert [(r.source_line, r.reasons) for r in quarantine.collect()] == [(6, ["bad_amount"])]


def test_groups_of_close_days(spark):
    days = {"a": 1, "b": 1, "c": 11, "d": 21, "e": 32, "f": None}
    rows = [(i, "P1", d and dt.date(2024, 1, 1) + dt.timedelta(d)) for i, d in days.items()] + [("g", "P2", dt.date(2024, 1, 2)), ("h", None, dt.date(2024, 1, 2))]
    found = close_groups(spark.createDataFrame(rows, "id string, owner string, day date"), ["owner"], "day", "id", 10)
    assert {(r.id, r.group_id, r.group_size) for r in found.collect()} == {(i, "a", 4) for i in "abcd"}


def test_reserve_of_two_known_months(spark, tmp_path):
    rows = [
        ("CL_1", "100", "2024-01-05", dt.datetime(2024, 1, 9, tzinfo=UTC)),
        ("CL_2", "50", "2024-01-06", dt.datetime(2024, 2, 9, tzinfo=UTC)),
        ("CL_3", "80", "2024-02-06", dt.datetime(2024, 2, 9, tzinfo=UTC)),
    ]
    rows = [(i, "P1", "East", "Low", amount, day, "f.csv", n, at) for n, (i, amount, day, at) in enumerate(rows, 2)]
    table = spark.createDataFrame(rows, FIELDS + ", source_file string, source_line long, arrived_at timestamp")
    table.write.parquet(str(tmp_path / "claim_records.parquet"))
    found = {r.loss_month: tuple(r)[1:] for r in loss_reserve_projection(spark, str(tmp_path)).collect()}
    # January grew from 100 to 150 within a month, so February is expected to do the same.
    assert found["2024-01"] == (1, Decimal("150.00"), 1.0, 150.0, 0.0)
    assert found["2024-02"] == (0, Decimal("80.00"), pytest.approx(1.5), pytest.approx(120.0), pytest.approx(40.0))
