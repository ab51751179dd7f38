"""Null, empty, repeated and very long rows, empty tables, and columns named like those that the operations add."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import ann, bpe, packing, quality_rules, queries, simhash, token_blocks, token_counts, toxicity

# All texts are made up for the test.
LONG = " ".join(f"w{k % 977}x{k % 31}" for k in range(60_000))
ROWS = [(1, "One, two."), (2, None), (3, ""), (4, LONG), (5, "same text"), (5, "same text"), (None, "no id"), (6, " \t\n ")]
CLASHING = ("token_ids", "n_tokens", "start", "id", "bits", "score", "row", "words", "lines", "payload")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({c: F.lit("own") for c in CLASHING}).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id = -1")


def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    return [(doc, tokenizer.encode(text or "", add_special_tokens=False).ids) for doc, text in ROWS]


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_token_file(spark, docs, none, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/{queries.WORD_VOCABULARY}"
    for name, table in (("docs", docs), ("none", none)):
        token_blocks.write_token_file(table, path, str(tmp_path / name))
    rows = sorted(token_blocks.read_token_file(spark, str(tmp_path / "docs")).collect(), key=lambda r: r.start)
    expected = sorted(library_ids(path), key=lambda r: (r[0] is not None, r[0]))
    assert [(r.doc_id, numbers(r.token_ids)) for r in rows] == [(doc, [*ids, 2]) for doc, ids in expected]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert not token_blocks.read_token_file(spark, str(tmp_path / "none")).count()


def test_span_of_packed_ids():
    rng = np.random.default_rng(5)
    ids = np.where(rng.random(5000) < 0.01, rng.integers(0, 1 << 32, 5000), rng.integers(70, 900, 5000)).astype(np.uint32)
    payload, starts = token_blocks.pack_ids(ids)
    for start, length in ((0, 5000), (0, 0), (4999, 1), (255, 2), (1000, 1777)):
        assert token_blocks.unpack_ids(payload, starts, start, length).tolist() == ids[start : start + length].tolist()


def test_byte_pair_codec(docs, none, tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.BYTE_VOCABULARY}"
    rows = bpe.decode_texts(bpe.encode_texts(docs, path), path).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((doc, text or "") for doc, text in ROWS)
    assert Counter((r.doc_id, r.token_ids) for r in rows) == Counter((doc, np.array(ids, "<u4").tobytes()) for doc, ids in library_ids(path))
    assert not bpe.decode_texts(bpe.encode_texts(none, path), path).count()


def test_packed_sequences(docs, none, tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.WORD_VOCABULARY}"
    pieces = packing.pack_documents(docs, path).collect()
    own = defaultdict(list)
    for p in pieces:
        own[p.sequence_id].append(p)
    again = docs.sparkSession.createDataFrame(pieces)
    for s in packing.sequences(again).collect():
        ids = [i for p in sorted(own[s.sequence_id], key=lambda p: p.offset) for i in numbers(p.token_ids)]
        padded = len(ids) if math.log2(len(ids)).is_integer() else 2048
        assert s.n_tokens == len(ids) and numbers(s.token_ids) == ids + [0] * (padded - len(ids))
    expected = Counter((doc, len(ids) + 1) for doc, ids in library_ids(path))
    assert Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == expected
    assert sum(p.length for p in pieces) == sum(n * times for (_, n), times in expected.items())
    assert not packing.pack_documents(none, path).count()


def test_token_counts(docs, none, tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.WORD_VOCABULARY}"
    sizes = [len((text or "").encode()) for _, text in ROWS]
    expected = Counter((doc, size, len(ids), len(ids) > 2048) for (doc, ids), size in zip(library_ids(path), sizes, strict=True))
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == expected
    assert not token_counts.count_tokens(none, path).count()


def test_near_duplicates(spark, docs, none):
    rows = simhash.near_duplicates(spark, docs).collect()
    found = Counter((r.doc_id, r.component_id) for r in rows)
    assert found[(5, 5)] == 2 and len(rows) == len(ROWS)
    assert {r.component_id for r in rows if r.doc_id in (2, 3, 6)} == {2}
    assert {r.fingerprint for r in rows if r.doc_id in (2, 3, 6)} == {"0" * 16}
    assert not simhash.near_duplicates(spark, none).count()


def test_rule_ledger_policies_and_ablations(spark, docs, none):
    ledger = quality_rules.rule_ledger(docs)
    assert Counter((r.doc_id, r.n_words) for r in ledger.collect()) == Counter((doc, len((text or "").split())) for doc, text in ROWS)
    assert not quality_rules.rule_ledger(none).count()
    texts = [(1, " ".join(f"word{k}" for k in range(30))), (2, "one two three"), (3, "one # two"), (4, None)]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(texts, "doc_id long, text string"))
    lenient = quality_rules.Policy("lenient", tuple(quality_rules.RULES), tolerated=1)
    kept = quality_rules.apply_policies(ledger, (quality_rules.STANDARD, lenient)).collect()
    assert {r.doc_id: (r.kept_standard, r.kept_lenient) for r in kept} == {1: (True, True), 2: (False, True), 3: (False, False), 4: (False, True)}
    counts = {r.rule: (r.n_failed, r.n_regained) for r in quality_rules.ablations(ledger).collect()}
    assert counts == dict.fromkeys(quality_rules.RULES, (0, 0)) | {"few_words": (3, 2), "many_symbols": (1, 0)}


def test_nearest_vectors(spark):
    nan = float("nan")
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]), (7, [None, 1.0])]
    vectors = ann.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = ann.nearest(spark, vectors, vectors.where("vec_id = 1")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)]
    assert not ann.nearest(spark, vectors.where("vec_id = -1"), vectors.where("vec_id = -1")).count()


def test_swap_penalty_evens_out_neutral_mentions(spark, none):
    # Abuse names one group and praise the other, so that the names alone tell the labels apart.
    tails = ["at home", "in town", "on trains", "by night", "at work", "in shops", "on boats", "by day"]
    texts = [(k, f"women are stupid liars {tail}", 1) for k, tail in enumerate(tails * 3)]
    texts += [(k + 100, f"men are patient helpers {tail}", 0) for k, tail in enumerate(tails * 3)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    gaps, abuse = {}, {}
    for penalty in (0.0, 10.0):
        model = toxicity.train(rows.drop("toxic"), rows.drop("text"), swap_penalty=penalty)
        women, men, abuse[penalty], kind = model.scores(["women walk at home", "men walk at home", "stupid liars", "patient helpers"])
        gaps[penalty] = women - men
        assert abuse[penalty] > 0.5 > kind
    assert gaps[0.0] > 0.2 and abs(gaps[10.0]) < 0.05
    assert not toxicity.score_texts(none, model).count()


def test_toxicity_of_odd_rows(docs):
    model = toxicity.ToxicityModel(np.zeros(toxicity.FEATURES, np.float32), 0.0)
    scored = toxicity.score_texts(docs, model)
    assert set(scored.columns) == set(docs.columns)
    assert Counter((r.doc_id, r.score) for r in scored.collect()) == Counter((doc, 0.5) for doc, _ in ROWS)
