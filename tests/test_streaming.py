"""Stream jobs over small landed files built here; results must not depend on batching or restarts."""

import datetime as dt
import os
import time

import pandas as pd
from pyspark.sql import functions as F

from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.plans.reports import monthly_totals
from ledgerspark.plans.stages import clean_claims
from ledgerspark.session import run_dir
from ledgerspark.sinks.state import VersionedState
from ledgerspark.sources.landing import accepted_rows, classify_lines, file_quality
from ledgerspark.streaming.ingest import LANDING_LINES_SCHEMA, landed_stream, run_incremental_ingest
from ledgerspark.streaming.monitors import run_daily_watermarked, run_landing_quality, run_monthly_aggregates

UTC = dt.timezone.utc
HEADER = "claim_id,policyholder_id,region,claim_urgency,claim_amount,claim_date"
# Made-up landed files: resends, a correction that blanks an amount, short and long rows, CRLF, blanks.
FILES = [
    ("f1.csv", dt.datetime(2025, 12, 1, tzinfo=UTC), [HEADER, "CL_1,PH_1,East,Low,100.00,2025-01-01",
                                                      "CL_2,PH_2,West,High,\"5,000.00\",2025-02-01", "", "CL_3,PH_3,East"]),
    ("f2.csv", dt.datetime(2025, 12, 2, tzinfo=UTC), [HEADER + "\r", "CL_1,PH_1,East,Low,150.00,2025-01-05\r",
                                                      "CL_2,PH_2,West,High,,2025-03-01\r", "   \r", "CL_4,PH_4,North,Low,1,2,2025-01-01\r"]),
    ("f3.csv", dt.datetime(2025, 12, 3, tzinfo=UTC), ["CL_9,PH_9,South,Low,9.00,2024-12-31",
                                                      "CL_1,PH_1,East,Low,90.00,2024-12-01", "CL_5,PH_5,south,Low,12.5,2025-01-09"]),
]


def _local(p):
    return p[5:] if p.startswith("file:") else p


def land_files(spark, folder, files=FILES):
    """One Parquet file per landed CSV, modification times in arrival order."""
    for i, (name, arrived, lines) in enumerate(files):
        rows = [(name, n + 1, t, arrived) for n, t in enumerate(lines)]
        spark.createDataFrame(rows, LANDING_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i}")
        for f in os.listdir(_local(f"{folder}/part={i}")):
            t = time.time() - 1000 + 10 * i
            os.utime(os.path.join(_local(f"{folder}/part={i}"), f), (t, t))
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(*[f"{folder}/part={i}" for i in range(len(files))])


def test_incremental_ingest_restart_equals_batch(spark):
    base = run_dir(spark, "test_ingest")
    lines = land_files(spark, f"{base}/landing")
    initial = [("CL_1", "PH_1", "East", "Low", "120.00", "2025-01-03", "old", 2, dt.datetime(2025, 11, 1, tzinfo=UTC)),
               ("CL_7", "PH_7", "West", "Low", "70.00", "2025-01-07", "old", 3, dt.datetime(2025, 11, 1, tzinfo=UTC))]
    raw = spark.createDataFrame(initial, "claim_id string, policyholder_id string, region string, claim_urgency string, "
                                         "claim_amount string, claim_date string, source_file string, source_line long, arrived_at timestamp")
    state = VersionedState(spark, f"{base}/state", "claim_id", buckets=4)
    from ledgerspark.operators.dedup import keep_latest_claims

    state.commit(keep_latest_claims(normalize_claims(raw)))
    args = (spark, f"{base}/landing", state, f"{base}/ckpt", f"{base}/quarantine")
    run_incremental_ingest(*args, max_files_per_trigger=1, max_batches=1)
    run_incremental_ingest(*args, max_files_per_trigger=1)
    # A lost checkpoint starts over with batch 0; nothing is skipped or doubled.
    result = run_incremental_ingest(spark, f"{base}/landing", state, f"{base}/other", f"{base}/quarantine")
    landed = accepted_rows(classify_lines(lines)).drop("file_name", "line_no")
    expected = clean_claims(raw.select(*landed.columns).unionByName(landed))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    ids = {r["claim_id"] for r in result.collect()}
    assert "CL_2" not in ids  # its latest version lost the amount, so the claim is dropped


def test_landing_quality_stream(spark):
    base = run_dir(spark, "test_landing_quality")
    lines = land_files(spark, f"{base}/landing")
    got = run_landing_quality(spark, landed_stream(spark, f"{base}/landing", 1), f"{base}/out", f"{base}/ckpt")
    expected = file_quality(classify_lines(lines))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
    assert not os.path.exists(_local(f"{base}/ckpt/state"))  # counts add up, so batches keep no state
    for r in got.collect():
        assert r["accepted"] + r["skipped"] + r["rejected_count"] == r["line_count"]


def _claim_files(spark, folder, rows, groups):
    schema = ("claim_id string, policyholder_id string, region string, claim_urgency string, claim_amount string, "
              "claim_date string, source_file string, source_line long, arrived_at timestamp")
    for i, idx in enumerate(groups):
        spark.createDataFrame([rows[k] for k in idx], schema).coalesce(1).write.parquet(f"{folder}/part={i}")
        for f in os.listdir(_local(f"{folder}/part={i}")):
            t = time.time() - 1000 + 10 * i
            os.utime(os.path.join(_local(f"{folder}/part={i}"), f), (t, t))
    return spark.createDataFrame(rows, schema), spark.read.parquet(f"{folder}/part=0").schema


def _arrival(day):
    return dt.datetime(2025, 1, day, tzinfo=UTC)


def _rows():
    a = _arrival
    return [
        ("CL_1", "PH_1", "East", "Low", "100.00", "2024-12-20", "f", 1, a(1)),
        ("CL_2", "PH_1", "East", "Low", "50.00", "2024-12-28", "f", 2, a(1)),
        ("CL_1", "PH_1", "East", "Low", "110.00", "2025-01-02", "g", 1, a(2)),
        ("CL_3", "PH_2", "West", "Low", "7.00", "2024-10-01", "g", 2, a(2)),
        ("CL_2", "PH_1", "East", "Low", "", "2025-01-03", "h", 1, a(3)),
        ("CL_4", "PH_2", "West", "Low", "8.00", "2024-12-10", "h", 2, a(3)),
        ("CL_5", "PH_3", "West", "Low", "9.00", None, "h", 3, a(3)),
    ]


def test_monthly_aggregates_stream_equals_batch(spark):
    base = run_dir(spark, "test_monthly_stream")
    raw, schema = _claim_files(spark, f"{base}/landing", _rows(), [[0, 1], [2, 3], [4, 5, 6]])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    state = VersionedState(spark, f"{base}/state", "claim_id", buckets=4)
    got = run_monthly_aggregates(spark, stream, state, f"{base}/out", f"{base}/ckpt")
    expected = monthly_totals(clean_claims(raw))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_daily_watermark_matches_brute_force(spark):
    base = run_dir(spark, "test_daily")
    rows = _rows()
    raw, schema = _claim_files(spark, f"{base}/landing", rows, [[0, 1, 2, 3], [4, 5, 6]])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    got = {r["claim_date"]: (r["rows"], r["amount_total"], r["late_rows"])
           for r in run_daily_watermarked(spark, stream, f"{base}/out", f"{base}/ckpt").collect()}
    n = normalize_claims(raw, keep=("arrived_at",)).toPandas().dropna(subset=["claim_date"])
    out = {}
    for _, r in n.iterrows():
        earlier = n[n.arrived_at < r.arrived_at].claim_date
        late = len(earlier) > 0 and (earlier.max() - r.claim_date).days > 30
        rows_, amt, lates = out.get(r.claim_date, (0, None, 0))
        if late:
            lates += 1
        else:
            rows_ += 1
            if not pd.isna(r.claim_amount):
                amt = r.claim_amount if amt is None else amt + r.claim_amount
        out[r.claim_date] = (rows_, amt, lates)
    assert got == out
    assert any(v[2] > 0 for v in out.values())


def test_daily_watermark_out_of_order_files(spark):
    """A file stamped earlier than one already processed is judged by what had been processed by then."""
    base = run_dir(spark, "test_daily_unordered")
    rows = _rows()
    groups = [[0, 1], [4, 5, 6], [2, 3]]  # arrivals: day 1, then day 3, then day 2
    raw, schema = _claim_files(spark, f"{base}/landing", rows, groups)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    got = {r["claim_date"]: (r["rows"], r["amount_total"], r["late_rows"])
           for r in run_daily_watermarked(spark, stream, f"{base}/out", f"{base}/ckpt").collect()}
    batch_of = {(rows[k][6], rows[k][7]): b for b, idx in enumerate(groups) for k in idx}
    n = normalize_claims(raw, keep=("source_file", "source_line", "arrived_at")).toPandas()
    n = n.dropna(subset=["claim_date"])
    n["batch"] = [batch_of[(f, int(line))] for f, line in zip(n.source_file, n.source_line)]
    out = {}
    for _, r in n.iterrows():
        earlier = n[(n.batch <= r.batch) & (n.arrived_at < r.arrived_at)].claim_date
        late = len(earlier) > 0 and (earlier.max() - r.claim_date).days > 30
        rows_, amt, lates = out.get(r.claim_date, (0, None, 0))
        if late:
            lates += 1
        else:
            rows_ += 1
            if not pd.isna(r.claim_amount):
                amt = r.claim_amount if amt is None else amt + r.claim_amount
        out[r.claim_date] = (rows_, amt, lates)
    assert got == out
    assert any(v[2] > 0 for v in out.values())
