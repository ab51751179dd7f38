"""Records over several lines against a plain character-by-character reader, in parts of any size."""

import random

import pytest

from ledgerspark.plans.csv_files import load_csv_files
from ledgerspark.sources.csv_records import read_records, record_fields


def plain_records(text):
    """The records of a file that ends in a line feed, as lists of values."""
    records, fields, at = [], [], 0
    while at < len(text):
        value, closed = "", True
        if text[at] == '"':
            at, closed = at + 1, False
            while at < len(text) and not closed:
                if text[at] != '"':
                    value, at = value + text[at], at + 1
                elif text[at : at + 2] == '""':
                    value, at = value + '"', at + 2
                else:
                    closed, at = True, at + 1
        end = at
        while end < len(text) and text[end] not in ",\n":
            end += 1
        value, at = value + text[at:end], end
        if at < len(text) and text[at] == ",":
            fields, at = [*fields, value], at + 1
            continue
        if closed:
            # A carriage return before the record's line feed goes, if it is outside quotes or ends them.
            value = value.removesuffix("\r")
        records, fields, at = [*records, [v or None for v in [*fields, value]]], [], at + 1
    return records


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up files of random quotes, commas and line ends."""
    rng, root = random.Random(4), tmp_path_factory.mktemp("csv")
    for k in range(24):
        pieces = rng.choices(['"', '""', ",", "\n", "\r\n", "a", "b c", '","', '"\n', '\n"'], [3, 1, 4, 3, 1, 6, 2, 1, 1, 1], k=rng.randrange(400))
        (root / f"{k}.csv").write_text("".join(pieces) + "\n", newline="")
    return root


@pytest.mark.parametrize("part_bytes", ["128MB", "200b"])
def test_records_equal_plain_reader(spark, folder, part_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        found = {}
        for r in read_records(spark, str(folder)).select("path", "record_no", record_fields("text").alias("fields")).collect():
            found.setdefault(r.path.rsplit("/", 1)[1], {})[r.record_no] = r.fields
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for file in folder.iterdir():
        expected = plain_records(file.read_bytes().decode())
        assert found[file.name] == dict(enumerate(expected, 1)), file.read_text()


def test_loaded_files(spark, tmp_path):
    folder = tmp_path / "in" / "2026"
    folder.mkdir(parents=True)
    (folder / "policyholder_data.csv").write_text('id,name,region\nP1,"Ann &\nCo, Ltd",East\r\n\n  \nP2,Bob\n', newline="")
    (folder / "claims_data.csv").write_text("header\nC1,P1,East,Low,1,2024-01-01\n", newline="")
    (folder / "notes.txt").write_text("a,b,c\na,b,c\n")
    found = sorted(tuple(r) for r in load_csv_files(spark, str(tmp_path / "in")).collect())
    assert found == [
        ("2026/claims_data.csv", 2, ["C1", "P1", "East", "Low", "1", "2024-01-01"], True),
        ("2026/policyholder_data.csv", 2, ["P1", "Ann &\nCo, Ltd", "East"], True),
        ("2026/policyholder_data.csv", 5, ["P2", "Bob"], False),
    ]
