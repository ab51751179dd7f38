"""Gold refreshed in place equals gold built anew, and only changed months are written."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.config import GOLD_COLUMNS
from ledgerspark.operators.enrich import gold_rows, left_enrich
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.plans import gold_refresh
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.stages import ClaimRun, clean_claims
from ledgerspark.sinks.state import VersionedState

FIELDS = "claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, claim_date string"


def files(path):
    return {os.path.relpath(f, path): os.stat(f).st_ino for f in glob.glob(f"{path}/*/*.parquet")}


def test_refresh_of_hand_written_claims(spark, tmp_path):
    def claims(*rows):
        return normalize_claims(spark.createDataFrame(rows, FIELDS))

    holders = spark.createDataFrame([("P1", "Ann", "East"), ("P2", None, None)], "policyholder_id string, policyholder_name string, region string")
    state, path = VersionedState(spark, str(tmp_path / "state"), "claim_id", 4), str(tmp_path / "gold")
    first = [
        ("CL_1", "P1", "east", "Low", "10", "2024-01-05"),
        ("CL_2", "P1", "east", "Low", "20", "2024-02-05"),
        ("CL_3", "P2", "", "Low", "30", "2024-03-05"),
        ("CL_4", "P1", "west", "Low", "40", "2024-04-05"),
        ("CL_5", "P9", "west", "Low", "50", "2024-05-05"),
        (None, "P1", "west", "Low", "60", "2024-06-05"),
    ]
    gold_refresh.build_gold(state, claims(*first), holders, path)
    before = files(path)
    batch = claims(
        ("CL_1", "P1", "east", "Low", "10", "2024-02-09"),  # moves to February, the only claim of January
        ("CL_3", "P2", "", "Low", "30", "2023-12-05"),  # older than the stored version
        ("CL_4", "P1", "west", "Low", None, "2024-04-07"),  # the new winner lacks its amount, and April is left empty
        ("CL_5", "P8", "west", "Low", "50", "2024-05-05"),  # another unknown policyholder: the gold row stays
        ("CL_6", "P1", "west", "Low", "70", "2024-07-05"),
    )
    assert gold_refresh.refresh_gold(state, batch, holders, path) == ["2024-01", "2024-02", "2024-04", "2024-07"]
    rows = {(r.claim_id, r.claim_period, r.claim_amount, r.region) for r in gold_refresh.read_gold(spark, path).collect()}
    assert rows == {
        ("CL_1", "2024-02", "$10.00", "East"),
        ("CL_2", "2024-02", "$20.00", "East"),
        ("CL_3", "2024-03", "$30.00", ""),
        ("CL_5", "2024-05", "$50.00", "West"),
        ("CL_6", "2024-07", "$70.00", "West"),
    }
    after = files(path)
    untouched = {f for f in before if f.startswith(("claim_period=2024-03", "claim_period=2024-05"))}
    assert untouched and all(after[f] == before[f] for f in untouched)
    assert gold_refresh.refresh_gold(state, batch, holders, path) == []
    assert files(path) == after


def test_refresh_reads_only_the_stored_versions_of_new_claims(spark, tmp_path, monkeypatch):
    def claims(*rows):
        return normalize_claims(spark.createDataFrame([(i, "P1", "east", "Low", amount, date) for i, amount, date in rows], FIELDS))

    holders = spark.createDataFrame([("P1", "Ann", "East")], "policyholder_id string, policyholder_name string, region string")
    state, path = VersionedState(spark, str(tmp_path / "state"), "claim_id", 4), str(tmp_path / "gold")
    first = [("CL_1", "10", "2024-01-05"), ("CL_2", "20", "2024-01-06"), ("CL_3", "30", "2024-03-05"), ("CL_4", "40", "2024-04-05")]
    gold_refresh.build_gold(state, claims(*first), holders, path)
    read, stored = state.read, []
    monkeypatch.setattr(state, "read", lambda *args, **kwargs: stored.append(len(args)) or read(*args, **kwargs))
    # January loses one of two claims, March its only one, and April keeps its claim with another amount.
    batch = claims(("CL_1", "10", "2024-05-05"), ("CL_3", "30", "2024-05-06"), ("CL_4", "41", "2024-04-05"), (None, "1", "2024-01-01"))
    upsert = state.upsert
    monkeypatch.setattr(state, "upsert", lambda *args: None)  # as if the run ended before the claims were stored
    for _ in range(2):
        assert gold_refresh.refresh_gold(state, batch, holders, path) == ["2024-01", "2024-03", "2024-04", "2024-05"]
        rows = {(r.claim_id, r.claim_period, r.claim_amount) for r in gold_refresh.read_gold(spark, path).collect()}
        assert rows == {("CL_2", "2024-01", "$20.00"), ("CL_4", "2024-04", "$41.00"), ("CL_1", "2024-05", "$10.00"), ("CL_3", "2024-05", "$30.00")}
        monkeypatch.setattr(state, "upsert", upsert)
    assert gold_refresh.refresh_gold(state, batch, holders, path) == []
    assert stored == [3, 3, 3]  # once a refresh, and with the keys to read


def test_months_are_merged_in_one_shuffle(spark):
    def gold(*rows):
        return spark.createDataFrame([(i, name, "East", None, "Normal", "$1.00", month, None, None) for i, name, month in rows], ", ".join(f"{c} string" for c in GOLD_COLUMNS))

    stored = gold(("CL_1", "Ann", "2024-01"), ("CL_2", "Bo", "2024-01"), ("CL_3", "Cy", "2024-02"))
    rows = gold_refresh.merged_months(stored, gold(("CL_1", "Ann", "2024-01"), ("CL_3", "Cy", "2024-02")), gold(("CL_1", "Ann", "2024-02"), ("CL_3", "Di", "2024-02")))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = {(r.claim_id, r.policyholder_name, r.claim_period, r.claim_type, len(r.hash_id)) for r in rows.collect()}
    assert found == {("CL_2", "Bo", "2024-01", "Coinsurance", 32), ("CL_1", "Ann", "2024-02", "Coinsurance", 32), ("CL_3", "Di", "2024-02", "Coinsurance", 32)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_gold_built_anew(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    run = ClaimRun(spark, data)
    found = gold_refresh.gold_incremental_refresh(spark, data).cache()
    everything = clean_claims(run.claim_records().unionByName(landed_claim_rows(spark, data)))
    expected = gold_rows(left_enrich(everything, run.dimension())).cache()
    rows = found.select(*GOLD_COLUMNS)
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0
    old = run.gold()
    changed = {r[0] for r in old.exceptAll(expected).union(expected.exceptAll(old)).select("claim_period").distinct().collect()}
    assert {r[0] for r in found.where(F.col("month_changed")).select("claim_period").distinct().collect()} == changed & {r[0] for r in expected.select("claim_period").distinct().collect()}
