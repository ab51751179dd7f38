"""Erased policyholders leave every stored table; what does not concern them is not written again."""

import glob
import os

from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.plans import erasure
from ledgerspark.plans.gold_refresh import MONTH, gold_of, read_gold
from ledgerspark.sinks.files import write_table

PEOPLE = "policyholder_id string, policyholder_name string, region string"
CLAIMS = "claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, claim_date string"


def files(path):
    return {os.path.relpath(f, path): os.stat(f).st_ino for f in glob.glob(f"{path}/*/*/*.parquet")}


def test_erasure_of_made_up_people(spark, tmp_path):
    # All people and claims here are made up for the test.
    path = str(tmp_path / "stored")
    people = spark.createDataFrame([("P1", "Ann", "East"), ("P2", "Bo", "West"), ("P3", None, "West"), ("p1", "Cy", "East")], PEOPLE)
    raw = people.union(spark.createDataFrame([(" P1 ", "Ann", "east"), ("P1", "Ann", "East"), (None, "Nobody", None)], PEOPLE))
    rows = [
        ("CL_1", "P1", "East", "Low", "10", "2024-01-05"),
        ("CL_2", "P2", "East", "Low", "20", "2024-01-06"),
        ("CL_3", "P2", "East", "Low", "30", "2024-02-05"),
        ("CL_4", "P3", "East", "Low", "40", "2024-03-05"),
    ]
    claims = normalize_claims(spark.createDataFrame(rows, CLAIMS))
    for name, table in (("raw", raw), ("dimension", people), ("history", people)):
        erasure.store_by_policyholder(table, f"{path}/{name}", 8)
    write_table(gold_of(claims, people), f"{path}/gold", [MONTH])
    before = files(path)

    report = erasure.erase_policyholders(spark, path, claims, ["P1", "P3", "P99"], str(tmp_path / "first"))
    assert {tuple(r) for r in report.collect()} == {
        ("raw", None, 7, 3, 4),
        ("dimension", None, 4, 2, 2),
        ("history", None, 4, 2, 2),
        ("gold", "2024-01", 2, 2, 1),
        ("gold", "2024-02", 1, 1, 0),
        ("gold", "2024-03", 1, 1, 0),
    }
    owned = spark.read.parquet(str(tmp_path / "first" / "claims"))
    assert {r.claim_id for r in owned.collect()} == {"CL_1", "CL_4"}  # only these meet the stored gold
    left = {r.policyholder_id for r in spark.read.parquet(f"{path}/raw").collect()}
    assert left == {"P2", "p1", None}
    names = {(r.claim_id, r.policyholder_name) for r in read_gold(spark, f"{path}/gold").collect()}
    assert names == {("CL_1", None), ("CL_2", "Bo"), ("CL_3", "Bo"), ("CL_4", None)}
    after = files(path)
    months = {f for f in before if f.startswith("gold") and "2024-01" not in f}
    assert len(months) == 2 and all(after[f] == before[f] for f in months)

    again = erasure.erase_policyholders(spark, path, claims, ["P1", "P3", "P99"], str(tmp_path / "second"))
    assert all(r.rows_changed == 0 and r.rows_before == r.rows_after for r in again.collect())
    assert files(path) == after
