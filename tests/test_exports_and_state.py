"""Sinks round-trip exactly, bound their files, and the state table survives torn writes."""

import glob
from collections import Counter
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.config import CLEAN_CLAIMS_SCHEMA
from ledgerspark.operators.dedup import keep_latest_claims
from ledgerspark.operators.merge import merge_claim_versions, merge_policyholders
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.operators.quality import QualityGateError
from ledgerspark.plans import claims, exports
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import ExportTooLargeError, compact_dataset, export_single_file, write_csv_dataset, write_table
from ledgerspark.sinks.state import MAX_ADDITIONS, VersionedState
from ledgerspark.sources import tables


def _local(p):
    return p[5:] if p.startswith("file:") else p


def _as_read_back(df):
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def gold(spark, sf_small):
    return ClaimRun(spark, sf_small).gold().cache()


def test_partitioned_csv_round_trip_with_quotes(spark, tmp_path):
    # Made-up rows with quotes, commas, padding, tabs, line breaks and empty text.
    rows = [("a\"b", "x,\ny", " pad ", "2023-01"), ("", None, "t\tab", "2023-01"), ("c", "d", "e", "2023-02")]
    df = spark.createDataFrame(rows, "k string, v string, w string, claim_period string")
    back = write_csv_dataset(df, str(tmp_path / "out"), ["claim_period"], "overwrite", 1)
    assert _same(back, _as_read_back(df))
    files = glob.glob(str(tmp_path / "out" / "claim_period=2023-01" / "*.csv"))
    assert len(files) == 2


def test_gold_export_bounds_and_compaction(spark, gold, tmp_path):
    base = str(tmp_path)
    src = write_csv_dataset(gold, f"{base}/src", ["claim_period"], "overwrite", 7)
    assert _same(src, _as_read_back(gold).select(*src.columns))
    out = compact_dataset(src, f"{base}/dst", "claim_period", 20)
    assert _same(out, src)
    for folder in glob.glob(f"{base}/dst/claim_period=*"):
        files = glob.glob(f"{folder}/*.csv")
        counts = [sum(1 for _ in open(f)) - 1 for f in files]
        assert max(counts) <= 20
        assert len(files) <= math.ceil(sum(counts) / 20)


def test_region_month_export_round_trip(spark, gold, sf_small):
    back = exports.gold_by_region_month_export(spark, sf_small, max_rows_per_file=5)
    expected = _as_read_back(gold).withColumn(
        "region_group",
        F.when(F.upper("region").isin("EAST", "WEST", "NORTH", "SOUTH"), F.upper("region")).otherwise("UNASSIGNED"),
    )
    assert _same(back, expected)
    root = _local(back.inputFiles()[0]).split("/region_group=")[0]
    groups = {os.path.basename(d) for d in glob.glob(f"{root}/region_group=*")}
    assert groups <= {f"region_group={g}" for g in ("EAST", "WEST", "NORTH", "SOUTH", "UNASSIGNED")}
    files = glob.glob(f"{root}/region_group=*/claim_period=*/*.csv")
    assert files
    assert max(sum(1 for _ in open(f)) - 1 for f in files) <= 5


def test_single_file_export_and_limit(spark, gold, tmp_path):
    back = export_single_file(gold, str(tmp_path / "one"))
    assert len(glob.glob(str(tmp_path / "one" / "*.csv"))) == 1
    assert _same(back, _as_read_back(gold))
    with pytest.raises(ExportTooLargeError):
        export_single_file(gold, str(tmp_path / "two"), row_limit=10)


def test_batch_run_gate(spark, sf_small):
    with pytest.raises(QualityGateError):
        exports.claims_batch_etl(spark, sf_small, gate=True)
    out = run_dir(spark, "test_batch")
    first = Counter(tuple(r) for r in exports.run_batch(spark, sf_small, out, gate=False).gold.collect())
    assert os.path.isdir(_local(f"{out}/dq_report"))
    second = exports.run_batch(spark, sf_small, out, gate=False).gold
    assert Counter(tuple(r) for r in second.collect()) == first
    assert first == Counter(tuple(r) for r in claims.gold_enriched(spark, sf_small).select(*second.columns).collect())
    added = exports.run_batch(spark, sf_small, out, gate=False, mode="append").gold
    assert Counter(tuple(r) for r in added.collect()) == first + first


def test_overwritten_table_keeps_no_old_month(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for month in ("2023-01", "2023-02"):
            rows = write_table(spark.createDataFrame([(1, month)], "k int, claim_period string"), str(tmp_path / "out"), ["claim_period"])
        assert [r.claim_period for r in rows.collect()] == ["2023-02"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_dynamic_overwrite_keeps_other_months(spark, sf_small):
    out = exports.sink_dynamic_overwrite(spark, sf_small)
    batch = exports.landed_gold(spark, sf_small)
    periods = [r[0] for r in batch.select("claim_period").distinct().collect()]
    gold = ClaimRun(spark, sf_small).gold()
    expected = _as_read_back(gold.where(~F.col("claim_period").isin(periods)).unionByName(batch))
    assert _same(out, expected.select(*out.columns))


def test_state_takes_the_same_batch_number_of_two_streams(spark, sf_small):
    root = run_dir(spark, "test_state_streams")
    state = VersionedState(spark, root, "claim_id", buckets=4)
    rows = keep_latest_claims(normalize_claims(tables.claim_records(spark, sf_small)).where("claim_id IS NOT NULL")).orderBy("claim_id").limit(2)
    first, second = (spark.createDataFrame([r], rows.schema) for r in rows.collect())
    merge_claim_versions(state, first, "a/0")
    assert _same(merge_claim_versions(state, second, "b/0"), first.union(second))
    with pytest.raises(ValueError, match="4 buckets"):
        VersionedState(spark, root, "claim_id", buckets=8)


def test_state_merge_is_idempotent_and_ignores_torn_writes(spark, sf_small):
    root = run_dir(spark, "test_state")
    state = VersionedState(spark, root, "claim_id", buckets=8)
    state.commit(keep_latest_claims(normalize_claims(tables.claim_records(spark, sf_small))))
    landed = normalize_claims(landed_claim_rows(spark, sf_small))
    once = merge_claim_versions(state, landed, batch_id="a/0")
    expected = keep_latest_claims(
        normalize_claims(tables.claim_records(spark, sf_small)).unionByName(landed)
    )
    assert _same(once, expected)
    # Same batch id again: skipped.  Same rows under a new id: no change.
    assert _same(merge_claim_versions(state, landed, batch_id="a/0"), expected)
    assert _same(merge_claim_versions(state, landed, batch_id="a/1"), expected)
    # Made-up torn write: data of a next version without a log entry is never read.
    expected.withColumn("claim_amount", F.col("claim_amount") * 3).write.parquet(f"{root}/v=999/_bucket=0")
    assert _same(state.read(CLEAN_CLAIMS_SCHEMA), expected)


def test_policyholder_batch_applied_twice(spark):
    """The second run of a batch finds every policyholder unchanged and writes nothing."""
    schema = "policyholder_id string, policyholder_name string, region string"
    state = VersionedState(spark, run_dir(spark, "test_policyholders"), "policyholder_id", buckets=4)
    state.commit(spark.createDataFrame([("P1", "Ann", "East"), ("P2", None, "West"), ("P3", "Cy", None)], schema))
    batch = spark.createDataFrame([("P2", None, "West"), ("P3", "Cy", "North"), ("P4", "Di", "East")], schema)
    rows = [("P1", "Ann", "East"), ("P2", None, "West"), ("P3", "Cy", "North"), ("P4", "Di", "East")]
    first = merge_policyholders(state, batch)
    assert sorted(map(tuple, first.collect())) == [(*r, c) for r, c in zip(rows, ("unchanged", "unchanged", "updated", "inserted"), strict=True)]
    versions = state.log().count()
    assert sorted(map(tuple, merge_policyholders(state, batch).collect())) == [(*r, "unchanged") for r in rows]
    assert state.log().count() == versions


def test_state_writes_only_changed_keys(spark):
    """A batch adds its changed rows to their buckets; now and then the buckets are written whole again."""
    schema = "k string, m string, n int"
    root = run_dir(spark, "test_additions")
    state = VersionedState(spark, root, ("k", "m"), buckets=1)
    state.commit(spark.createDataFrame([("a", "1", 0), ("a", None, 0), ("b", "1", 0)], schema))
    sizes = []
    for n in range(1, MAX_ADDITIONS + 2):
        state.upsert(spark.createDataFrame([("a", None, n)], schema), f"s/{n}")
        sizes.append(spark.read.parquet(f"{root}/v={n}").count())
        if n in (1, 2, MAX_ADDITIONS + 1):
            assert _same(state.read(StructType.fromDDL(schema)), spark.createDataFrame([("a", "1", 0), ("a", None, n), ("b", "1", 0)], schema))
    assert sizes == [1] * MAX_ADDITIONS + [3]


def test_state_reads_the_current_rows_of_some_keys(spark):
    schema = "k string, n int"
    state = VersionedState(spark, run_dir(spark, "test_some_keys"), "k", buckets=1)
    state.commit(spark.createDataFrame([("a", 0), (None, 0), ("b", 0)], schema))
    state.upsert(spark.createDataFrame([("a", 1), ("b", 1)], schema))
    keys = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    assert _same(state.read(StructType.fromDDL(schema), keys=keys), spark.createDataFrame([("a", 1), (None, 0)], schema))


def test_whole_version_is_logged_without_reading_it(spark, monkeypatch):
    schema = StructType.fromDDL("k string, n int")
    state = VersionedState(spark, run_dir(spark, "test_logged_buckets"), "k", buckets=16)
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("", 4), ("a", 5)], schema)
    touched = state.touched_buckets(rows)
    monkeypatch.setattr(state, "touched_buckets", None)
    state.commit(rows)
    assert {r["bucket"] for r in state.log().collect()} == touched
    assert _same(state.read(schema), rows)
