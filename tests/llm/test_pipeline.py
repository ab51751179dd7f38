"""The pipeline's document stages on small rows, with columns named like those that the operations add."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

EXTRA = {"row": "r", "version": "v", "score": "s", "parts": "p", "repeats": "q", "others": "o", "n_words": "n"}


def prose(seed, n=120):
    """Made-up words that no two seeds share."""
    return " ".join(f"{'abcdefghij'[seed]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyzabcd'[k % 10]}{'efg'[k // 100]}" for k in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(3, 60)
    texts = [(1, prose(1)), (2, prose(1)), (3, f"{shared} {prose(4)}"), (4, f"{prose(5)} {shared}"), (5, "one two"), (None, prose(6)), (7, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    return table.withColumns({name: F.lit(value) for name, value in EXTRA.items()})


def check(table, docs):
    assert table.columns == docs.columns
    rows = table.collect()
    assert all(r[name] == value for r in rows for name, value in EXTRA.items())
    return {r.doc_id: r.text for r in rows}


def test_toxicity_keeps_columns(spark, sf_small, docs):
    assert check(pipeline.drop_toxic(spark, docs, sf_small), docs).keys() <= {1, 2, 3, 4, 5, 7, None}


def test_quality_rules_drop_short_texts(spark, sf_small, docs):
    found = check(pipeline.apply_quality_rules(spark, docs, sf_small), docs)
    assert 1 in found and 5 not in found and 7 not in found


def test_one_document_of_each_group_stays(spark, sf_small, docs):
    found = check(pipeline.drop_near_duplicates(spark, docs, sf_small), docs)
    assert 1 in found and 2 not in found and None in found


def test_shared_passage_stays_in_its_first_document(spark, sf_small, docs):
    found = check(pipeline.cut_repeated_passages(spark, docs, sf_small), docs)
    assert found[3] == f"{prose(3, 60)} {prose(4)}"
    assert found[4] == f"{prose(5)} "
    assert 2 not in found and found[7] is None
