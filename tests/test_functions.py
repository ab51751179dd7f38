"""Column functions on small frames built here, including odd values."""

import csv
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.derive import classify_prefix, currency_display, priority_flag, source_system_id
from ledgerspark.functions.digest import hash_id, md4_hex_values
from ledgerspark.functions.parse import amount_malformed, date_malformed, parse_amount, parse_date
from ledgerspark.functions.text import normalize_region, region_group, region_outside_domain
from ledgerspark.sources.landing import split_fields, strip_cr, unquote

AMOUNTS = [
    ("1500.75", Decimal("1500.75"), False),
    ("2,225.63", Decimal("2225.63"), False),
    (" 12 ", Decimal("12.00"), False),
    ("1.005", Decimal("1.01"), False),
    ("-1.005", Decimal("-1.01"), False),
    ("12.345", Decimal("12.35"), False),
    ("1e3", Decimal("1000.00"), False),
    ("+5", Decimal("5.00"), False),
    (".5", Decimal("0.50"), False),
    ("1.", Decimal("1.00"), False),
    ("9999999999999999.99", Decimal("9999999999999999.99"), False),
    ("99999999999999999", None, True),
    ("9999999999999999.995", None, True),
    ("", None, False),
    ("   ", None, False),
    (",", None, False),
    ("abc", None, True),
    ("$1,200.00", None, True),
    ("12.3.4", None, True),
    ("1 200", None, True),
    ("\t12", None, True),
    ("١٢٣", None, True),
    (None, None, False),
]


def test_amount_parsing(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "a string")
    got = df.select(parse_amount("a").alias("v"), amount_malformed("a").alias("m")).collect()
    for (raw, value, malformed), row in zip(AMOUNTS, got):
        assert row["v"] == value, raw
        assert row["m"] == malformed, raw


DATES = [
    ("2023-01-15", date(2023, 1, 15), False),
    ("1999-06-15", date(1999, 6, 15), False),
    ("2024-02-29", date(2024, 2, 29), False),
    ("2024-02-30", None, True),
    ("2023-1-5", None, True),
    ("15/01/2023", None, True),
    ("2023-01-15 ", None, True),
    (" 2023-01-15", None, True),
    ("2023-01-15 10:00:00", None, True),
    ("", None, True),
    (None, None, False),
]


def test_date_parsing(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DATES], "d string")
    got = df.select(parse_date("d").alias("v"), date_malformed("d").alias("m")).collect()
    for (raw, value, malformed), row in zip(DATES, got):
        assert row["v"] == value, raw
        assert row["m"] == malformed, raw


def test_region_normalisation(spark):
    rows = [(" east ",), ("SOUTH",), ("north-east",), ("west\t",), ("Nörth",), ("N/A",), ("",), (None,), ("new  york",)]
    df = spark.createDataFrame(rows, "r string").select(
        normalize_region("r").alias("n"), region_outside_domain(normalize_region("r")).alias("bad")
    )
    got = [(r["n"], r["bad"]) for r in df.collect()]
    assert got == [
        ("East", False),
        ("South", False),
        ("North-east", True),
        ("West\t", True),
        ("Nörth", True),
        ("N/a", True),
        ("", True),
        (None, False),
        ("New  York", True),
    ]
    twice = spark.createDataFrame(rows, "r string").select(
        (normalize_region(normalize_region("r")).eqNullSafe(normalize_region("r"))).alias("same")
    )
    assert all(r["same"] for r in twice.collect())


def test_region_group(spark):
    values = ["East", "EAST", "north", "West\t", "", "N/A", "Nörth", None]
    df = spark.createDataFrame([(v,) for v in values], "region string")
    got = [r["g"] for r in df.select(region_group("region").alias("g")).collect()]
    assert got == ["EAST", "EAST", "NORTH", "UNASSIGNED", "UNASSIGNED", "UNASSIGNED", "UNASSIGNED", "UNASSIGNED"]


def test_gold_derivations(spark):
    rows = [
        ("CL_472", Decimal("1500.75")),
        ("RX_819", Decimal("4000.01")),
        ("cl_1", Decimal("4000.00")),
        ("CL1000", Decimal("-5.00")),
        ("RX_9_R2", Decimal("1234567.89")),
        ("GX-7", Decimal("0.00")),
        ("", Decimal("-1234.50")),
    ]
    df = spark.createDataFrame(rows, "id string, amount decimal(18,2)").select(
        classify_prefix("id").alias("t"),
        priority_flag("amount").alias("p"),
        source_system_id("id").alias("s"),
        currency_display("amount").alias("d"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("Coinsurance", "Normal", "472", "$1,500.75"),
        ("Reinsurance", "Urgent", "819", "$4,000.01"),
        ("Unknown", "Normal", "1", "$4,000.00"),
        ("Coinsurance", "Normal", "CL1000", "$-5.00"),
        ("Reinsurance", "Urgent", "R2", "$1,234,567.89"),
        ("Unknown", "Normal", "GX-7", "$0.00"),
        ("Unknown", "Normal", "", "$-1,234.50"),
    ]


def test_md4_vectors():
    # RFC 1320 test suite plus the expected gold digests of two claim ids.
    vectors = {
        "": "31d6cfe0d16ae931b73c59d7e0c089c0",
        "a": "bde52cb31de33e46245e05fbdbd6fb24",
        "abc": "a448017aaf21d8525fc10ae87aa6729d",
        "message digest": "d9130a8164549fe818874806e1c7014b",
        "abcdefghijklmnopqrstuvwxyz": "d79e1c308aa5bbcdeea8ed63df412da9",
        "1234567890" * 8: "e33b4ddc9c38f2199c3e7b164fcc0536",
        "CL_472": "8caffebad1f05b03c86c8a7e2031b270",
        "RX_819": "1369c228720621ae6c14eeb2e7b267df",
    }
    got = md4_hex_values(pd.Series(list(vectors) + [None]))
    assert list(got[:-1]) == list(vectors.values())
    assert got.iloc[-1] is None


def test_md4_udf_matches_python_across_block_sizes(spark):
    ids = ["x" * n for n in (0, 1, 55, 56, 63, 64, 119, 120, 200)] + ["Thémarar Çimarlun", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", hash_id("id").alias("h"))
    expected = md4_hex_values(pd.Series(ids))
    assert [r["h"] for r in df.collect()] == list(expected)


def test_md5_is_builtin(spark):
    df = spark.createDataFrame([("",)], "id string").select(hash_id("id", "md5").alias("h"))
    assert df.first()["h"] == "d41d8cd98f00b204e9800998ecf8427e"


LINES = [
    "CL_1,PH_1,East,Low,100.00,2025-01-01",
    'CL_2,PH_2,"Nor""th", Low ,"1,909.29",2025-10-17',
    '"RX_3 ",PH_3,East,Low,-580.58,2025-09-28',
    ",a",
    "a,,b",
    "a,",
    '"x,y",z',
    'a,"",b',
    '"only one field, quoted"',
]


@pytest.mark.parametrize("line", LINES)
def test_csv_split_matches_python_csv(spark, line):
    df = spark.createDataFrame([(line,)], "t string").select(split_fields(F.col("t")).alias("f"))
    raw = df.first()["f"]
    unquoted = [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in raw]
    assert unquoted == next(csv.reader([line]))


def test_unquote_empty_is_null(spark):
    df = spark.createDataFrame([('""',), ("",), ('"a""b"',), ("plain",)], "f string")
    got = [r[0] for r in df.select(unquote(F.col("f"))).collect()]
    assert got == [None, None, 'a"b', "plain"]


def test_line_breaks_are_no_part_of_values(spark):
    row = spark.createDataFrame([("12\n", "2024-01-02\n", "a\r\r")], "a string, d string, line string")
    assert tuple(row.select(parse_amount("a"), parse_date("d"), strip_cr("line")).first()) == (None, None, "a\r")


def test_very_long_quoted_field(spark):
    long = "x" * 50_000 + '""' + "y," * 25_000
    fields = spark.createDataFrame([(f'1,"{long}",z',)], "line string").select(split_fields(F.col("line")).alias("f")).first()["f"]
    assert fields == ["1", f'"{long}"', "z"]
