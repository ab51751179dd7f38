import datetime as dt

from ledgerspark.plans import redelivery

HEADER = "claim_id,policyholder_id,region,claim_urgency,claim_amount,claim_date"
A, B, SHORT = "CL_1,P1,East,Low,10,2024-01-01", "CL_2,P1,East,Low,20,2024-01-02", "CL_3,P1"


def lines(spark, *files):
    rows = [(name, n + 1, text, dt.datetime(2024, 5, day)) for name, day, texts in files for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line_text string, file_arrived_at timestamp")


def report(frame):
    return {r.file_name: tuple(r)[1:] for r in frame.collect()}


def test_known_contents_add_nothing(spark, tmp_path):
    root = str(tmp_path / "raw")
    first = lines(
        spark,
        ("b.csv", 2, [HEADER, B, A, SHORT]),
        ("a.csv", 1, [HEADER, A + "\r", "", SHORT, B, "  "]),
        ("twice.csv", 3, [HEADER, A, A, B, SHORT]),
        ("none.csv", 1, [HEADER]),
        ("blank.csv", 1, ["", " "]),
        ("rejects.csv", 1, [HEADER, SHORT]),
    )
    expected = {
        "a.csv": ("new", None, 2),
        "b.csv": ("redelivered", "a.csv", 0),
        "twice.csv": ("new", None, 3),
        "none.csv": ("empty", None, 0),
        "blank.csv": ("empty", None, 0),
        "rejects.csv": ("new", None, 0),
    }
    assert report(redelivery.add_new_files(first, root)) == expected
    assert report(redelivery.add_new_files(first, root)) == {name: (*row[:2], 0) for name, row in expected.items()}

    later = lines(spark, ("c.csv", 1, [HEADER, SHORT, B, A]), ("d.csv", 9, ["no header", B]))
    assert report(redelivery.add_new_files(later, root)) == {"c.csv": ("redelivered", "a.csv", 0), "d.csv": ("new", None, 1)}
    # Made-up run that ended before it reached the ledger.
    redelivery.read_claims(spark, root).write.parquet(f"{root}/claims/load=torn")
    found = sorted((r.source_file, r.source_line, r.claim_id) for r in redelivery.read_claims(spark, root).collect())
    assert found == [("a.csv", 2, "CL_1"), ("a.csv", 5, "CL_2"), ("d.csv", 2, "CL_2"), ("twice.csv", 2, "CL_1"), ("twice.csv", 3, "CL_1"), ("twice.csv", 4, "CL_2")]
