"""The batch run from delivered CSV files, on made-up lines with results written by hand."""

import datetime as dt

import pytest

from ledgerspark.plans.exports import MalformedValueError, run_delivered_files
from ledgerspark.session import run_dir

SCHEMA = "file_name string, line_no long, line_text string, file_arrived_at timestamp"
CLAIMS = [
    "claim_id,policyholder_id,region,claim_urgency,claim_amount,claim_date",
    'CL_1,PH_1, east ,Low,"4,500.00",2023-01-05\r',
    "RX_2,PH_2,WEST,High,20,2023-02-01",
    "CL_3,PH_9,,Low,7.5,2023-02-03",
    "CL_4,PH_1,East,Low",
    "   ",
    "CL_1,PH_1,East,Low,4000,2023-01-04",
]
OLD_HOLDERS = ["policyholder_id,policyholder_name,region", "PH_1,Old Name,West", 'PH_2,"Example & Co, Ltd",West', "PH_3,a,b,c"]
NEW_HOLDERS = ["policyholder_id,policyholder_name,region", "PH_1,First,East", "PH_1,Second,East"]


def _file(name, texts, day):
    when = dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc)
    return [(name, i, text, when) for i, text in enumerate(texts, 1)]


def _lines(spark, claims=CLAIMS):
    rows = _file("a/claims_data.csv", claims, 1) + _file("a/policyholder_data.csv", OLD_HOLDERS, 1)
    rows += _file("b/policyholder_data.csv", NEW_HOLDERS, 2) + _file("b/notes.txt", ["x", "y"], 2)
    return spark.createDataFrame(rows, SCHEMA)


def _key_columns(gold):
    columns = ("claim_id", "policyholder_name", "region", "claim_type", "claim_amount", "claim_period", "source_system_id")
    return sorted(tuple(r) for r in gold.select(*columns).collect())


def test_gold_from_delivered_files_and_append(spark):
    out = run_dir(spark, "test_delivered")
    expected = [
        ("CL_1", "First", "East", "Coinsurance", "$4,500.00", "2023-01", "1"),
        ("CL_3", None, None, "Coinsurance", "$7.50", "2023-02", "3"),
        ("RX_2", "Example & Co, Ltd", "West", "Reinsurance", "$20.00", "2023-02", "2"),
    ]
    assert _key_columns(run_delivered_files(_lines(spark), out, gate=False).gold) == expected
    refused = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, refused)) == [("a/claims_data.csv", 5, "short_row"), ("a/policyholder_data.csv", 4, "long_row")]
    more = _lines(spark, [CLAIMS[0], "CL_7,PH_1,East,Low,1,2023-02-09"])
    added = ("CL_7", "First", "East", "Coinsurance", "$1.00", "2023-02", "7")
    assert _key_columns(run_delivered_files(more, out, gate=False, mode="append").gold) == sorted([*expected, added])


@pytest.mark.parametrize("line", ["CL_8,PH_1,East,Low,abc,2023-01-01", "CL_8,PH_1,East,Low,1,2023-02-30"])
def test_malformed_value_ends_a_strict_run(spark, line):
    with pytest.raises(MalformedValueError, match="line 2"):
        run_delivered_files(_lines(spark, [CLAIMS[0], line]), run_dir(spark, "test_strict"), gate=False, on_malformed="fail")
