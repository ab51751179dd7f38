"""What the jobs carry through their shuffles and hold in memory before them."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.config import CLEAN_CLAIMS_SCHEMA
from ledgerspark.operators.enrich import left_enrich
from ledgerspark.operators.quality import tolerated_report, violation_units
from ledgerspark.plans.claim_repair import repair_effects
from ledgerspark.plans.exports import gold_by_month, landed_gold
from ledgerspark.plans.quality import dq_report_normalized, dq_rule_tolerance, dq_summary, dq_violations
from ledgerspark.plans.reports import claim_version_history
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import dealt_to_files, write_table
from ledgerspark.sinks.state import VersionedState


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def joined_claims(spark, broadcast="force"):
    claims = [("CL_1", "PH_1", "East", None, "Low", Decimal("5.00"), dt.date(2025, 1, 1)),
              ("CL_1", "PH_9", "Moon", None, "Low", Decimal("-5.00"), dt.date(2025, 2, 1))]
    dimension = spark.createDataFrame([("PH_1", "Ann", "East")], "policyholder_id string, policyholder_name string, region string")
    return left_enrich(spark.createDataFrame(claims, CLEAN_CLAIMS_SCHEMA), dimension, broadcast, with_match_flag=True)


def test_candidates_are_counted_after_the_shuffle(spark):
    units = violation_units(joined_claims(spark))
    assert "HashAggregate" not in plan(units).split("Exchange hashpartitioning", 1)[1]
    found = {(r["id"], r["n"]) for r in units.collect()}
    assert found == {("CL_1", 2), ("CL_1", 1), ("PH_9", 1)}


def test_quality_rules_hold_small_parts(spark, sf_small):
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {parts}), REPARTITION_BY_NUM" in plan(violation_units(joined_claims(spark)))
    summary = dq_summary(spark, sf_small)
    assert "WindowGroupLimit" not in plan(summary).rsplit(f", {parts}), REPARTITION_BY_NUM", 1)[1]


@pytest.mark.parametrize("job", [dq_report_normalized, dq_summary, dq_rule_tolerance, dq_violations])
def test_quality_rules_deal_rows_straight_to_their_parts(spark, sf_small, job):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert set(re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan(job(spark, sf_small)))) == {"200"}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_tolerated_report_keeps_no_map_of_all_claim_ids(spark):
    report = tolerated_report(joined_claims(spark), {})
    assert "Expand" not in plan(report)
    checked = {r["rule_id"]: r["checked_count"] for r in report.collect()}
    assert (checked["UNIQUENESS_CLAIM_ID"], checked["RI_CLAIMS_POLICYHOLDER"], checked["DOMAIN_REGION"]) == (1, 2, 2)


def test_gold_digests_are_made_after_the_shuffle(spark):
    gold = gold_by_month(joined_claims(spark))
    above, below = plan(gold).split("Exchange hashpartitioning", 1)
    assert "ArrowEvalPython" in above and "ArrowEvalPython" not in below
    assert {r["claim_period"] for r in gold.collect()} == {"2025-01", "2025-02"}


def test_version_history_shuffles_each_row_once(spark, tmp_path):
    rows = [("CL_1", "PH_1", "East", "Low", amount, date, "f.csv", i, dt.datetime(2025, 3, i))
            for i, (amount, date) in enumerate([("5", "2025-01-01"), ("5", "2025-01-01"), ("6", "2025-01-01"), (None, None)], 1)]
    schema = ("claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, "
              "claim_date string, source_file string, source_line long, arrived_at timestamp")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/claim_records.parquet")
    history = claim_version_history(spark, str(tmp_path))
    assert plan(history).count("Exchange hashpartitioning") == 1 and "Expand" not in plan(history)
    got = history.select("row_count", "distinct_versions", "amount_values", "date_values", F.dayofmonth("last_arrival")).first()
    assert tuple(got) == (4, 3, 2, 1, 4)


def test_claims_are_not_sorted_to_meet_policyholders(spark):
    joined = joined_claims(spark, "auto")
    assert "ShuffledHashJoin" in plan(joined) and "Sort " not in plan(joined)
    assert {(r["policyholder_id"], r["policyholder_name"], r["_matched"]) for r in joined.collect()} == {("PH_1", "Ann", True), ("PH_9", None, False)}


def test_repair_compares_only_claims_with_malformed_texts(spark):
    rows = [("CL_1", "P1", "East", "Low", "5", "2025-01-01"), (" CL_2", "P1", "East", "Low", "$5", "2025-01-01"), ("CL_2", "P1", "East", "Low", "4", "2025-01-01")]
    schema = "claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, claim_date string"
    effects = repair_effects(spark.createDataFrame(rows, schema))
    aggregate, join = plan(effects).split("LeftSemi", 1)
    assert "min(" in aggregate and "min(" not in join
    assert [tuple(r)[:4] for r in effects.collect()] == [("CL_2", "changed", Decimal("4.00"), Decimal("5.00"))]


def test_compaction_shuffles_rows_once(spark, tmp_path):
    source = write_table(spark.range(10).selectExpr("id", "'m' AS month"), str(tmp_path / "rows"), ["month"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = dealt_to_files(source, "month", 4)
        assert "BroadcastHashJoin" in plan(dealt) and "SortMergeJoin" not in plan(dealt)
        assert sorted(r["id"] for r in dealt.collect()) == list(range(10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_landed_gold_digests_are_made_after_the_shuffle(spark, sf_small):
    assert "ArrowEvalPython" in plan(landed_gold(spark, sf_small)).split("Exchange", 1)[0]


def test_state_ranks_versions_only_among_several_additions(spark):
    schema = StructType.fromDDL("k string, n int")
    state = VersionedState(spark, run_dir(spark, "test_one_addition"), "k", buckets=1)
    state.commit(spark.createDataFrame([("a", 0), (None, 0), ("b", 0)], schema))
    for n in (1, 2):
        state.upsert(spark.createDataFrame([("a", n), (None, n)], schema))
        rows = state.read(schema)
        assert ("Window" in plan(rows)) == (n > 1)
        assert {tuple(r) for r in rows.collect()} == {("a", n), (None, n), ("b", 0)}


def test_state_without_whole_versions_reads_additions_once(spark):
    schema = StructType.fromDDL("k string, n int")
    state = VersionedState(spark, run_dir(spark, "test_only_additions"), "k", buckets=2)
    for n in (1, 2):
        state.upsert(spark.createDataFrame([("a", n), (None, n), (f"b{n}", n)], schema))
    keys = spark.createDataFrame([("a",), (None,), ("b1",), ("c",)], "k string")
    for rows, expected in ((state.read(schema), {("a", 2), (None, 2), ("b1", 1), ("b2", 2)}), (state.read(schema, keys=keys), {("a", 2), (None, 2), ("b1", 1)})):
        assert plan(rows).count("FileScan parquet") == 1
        assert sorted(map(str, rows.collect())) == sorted(map(str, spark.createDataFrame(list(expected), schema).collect()))


def test_state_reads_each_version_once_for_some_keys(spark):
    schema = StructType.fromDDL("k string, n int")
    state = VersionedState(spark, run_dir(spark, "test_keys_once"), "k", buckets=2)
    state.commit(spark.createDataFrame([("a", 0), (None, 0), ("b", 0), ("b", 9), ("d", 0)], schema))
    for rows in ([("a", 1), (None, 1)], [("a", 2)], [("a", 3), ("e", 3)]):
        state.upsert(spark.createDataFrame(rows, schema))
    rows = state.read(schema, keys=spark.createDataFrame([("a",), (None,), ("b",), ("c",)], "k string"))
    assert plan(rows).count("FileScan parquet") == 2
    assert sorted(map(str, rows.collect())) == sorted(map(str, spark.createDataFrame([("a", 3), (None, 1), ("b", 0), ("b", 9)], schema).collect()))
