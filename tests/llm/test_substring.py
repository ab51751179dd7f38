import random

import pytest

from ledgerspark.llm.substring import remove_repeats


def expected(rows, window):
    """Brute force: every window against the windows of all documents with smaller ids."""
    words = [(doc, (text or "").encode().split()) for doc, text in rows]
    first = {}
    for doc, own in words:
        for i in range(len(own) - window + 1 if doc is not None else 0):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, own in words:
        gone = set()
        for i in range(len(own) - window + 1 if doc is not None else 0):
            if first[tuple(own[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return sorted(out, key=repr)


def removed(spark, rows, window, anchor_words):
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, source string, n_words int")
    out = remove_repeats(spark, docs, window, anchor_words).collect()
    return sorted([(r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode()) for r in out], key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_same_words_go_as_by_brute_force(spark, seed):
    draw = random.Random(seed)
    passages = [[f"w{draw.randrange(40)}" for _ in range(draw.randrange(5, 60))] for _ in range(6)]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(draw.randrange(5)):
            words += draw.choice(passages) if draw.random() < 0.6 else [f"w{draw.randrange(40)}" for _ in range(20)]
            if words and draw.random() < 0.3:
                words[draw.randrange(len(words))] = "edited"
        rows.append((doc * 3 + 1, " ".join(words)))
    draw.shuffle(rows)
    assert removed(spark, rows, 8, 3) == expected(rows, 8)


def test_odd_rows(spark):
    line = " ".join(f"n{i}" for i in range(12))
    rows = [
        (1, line), (2, line), (2, line), (2, "other " + line), (3, None), (4, ""), (5, "too short"),
        (6, "a " * 100), (7, "a " * 90), (None, line), (8, f"\n{line} x\t\x0b y\n"),
    ]
    assert removed(spark, rows, 8, 3) == expected(rows, 8)
    assert removed(spark, [], 8, 3) == []


def test_white_space_of_kept_words_stays(spark):
    line = " ".join(f"n{i}" for i in range(8))
    docs = spark.createDataFrame([(1, line), (2, f"one\n\ttwo\n{line}\nthree  four")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(spark, docs, 8, 3).collect()} == {1: line, 2: "one\n\ttwo\nthree  four"}
