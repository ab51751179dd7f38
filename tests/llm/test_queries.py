"""The package's queries over whole test tables, against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerspark.llm import queries

SPACE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def texts(sf_mid):
    table = pq.read_table(f"{sf_mid}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return {doc: text or "" for doc, text in zip(table["doc_id"], table["text"], strict=True)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def library_ids(tokenizer_dir, name, texts):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return tokenizer, {doc: e.ids for doc, e in zip(texts, encoded, strict=True)}


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_nearest_vectors_recall(spark, sf_mid):
    table = pq.read_table(f"{sf_mid}/embeddings.parquet").to_pydict()
    ids, vectors = np.array(table["vec_id"]), np.array(table["embedding"], float)
    found = defaultdict(list)
    for r in queries.nearest_vectors(spark, sf_mid).orderBy("query_id", "rank").collect():
        assert r.rank == len(found[r.query_id]) + 1
        distance = np.sqrt(((vectors[ids == r.query_id][0] - vectors[ids == r.vec_id][0]) ** 2).sum())
        assert r.score == pytest.approx(distance, abs=1e-12)
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == [i for i in ids.tolist() if i % 100 == 0]
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, distance))].tolist() if i != query][:10]
        hits += len(set(best) & set(near))
    assert hits >= 9 * len(found)


def test_toxicity_on_held_out_documents(spark, sf_mid):
    table = pq.read_table(f"{sf_mid}/labels.parquet").to_pydict()
    toxic = dict(zip(table["doc_id"], table["toxic"], strict=True))
    rows = [r for r in queries.toxicity_scores(spark, sf_mid).collect() if r.held_out and toxic.get(r.doc_id) is not None]
    assert all(crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == toxic[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_token_file(spark, sf_mid, tokenizer_dir, texts):
    ids = library_ids(tokenizer_dir, queries.WORD_VOCABULARY, texts)[1]
    before, expected = 0, {}
    for doc in sorted(texts):
        own = [*ids[doc], 2]
        expected[doc] = (before, len(own), crc32(as_bytes(own)))
        before += len(own)
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_file(spark, sf_mid).collect()} == expected


def test_encoded_texts(spark, sf_mid, tokenizer_dir, texts):
    tokenizer, ids = library_ids(tokenizer_dir, queries.BYTE_VOCABULARY, texts)
    expected = {
        doc: (len(own), hashlib.sha256(as_bytes(own)).hexdigest(), digest(tokenizer.decode(own, skip_special_tokens=False))) for doc, own in ids.items()
    }
    assert {r.doc_id: tuple(r)[1:] for r in queries.encoded_texts(spark, sf_mid).collect()} == expected


def test_formatted_conversations(spark, sf_mid):
    turns = defaultdict(list)
    table = spark.read.parquet(f"{sf_mid}/conversations.parquet")
    for r in table.orderBy("turn").collect():
        turns[r.conv_id].append((r.role or "", r.text or ""))
    expected = {}
    for conv, own in turns.items():
        loss = "".join(text for role, text in own if role == "assistant")
        expected[conv] = (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(loss), digest(loss))
    found = queries.formatted_conversations(table).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected


def test_repeated_passages(spark, sf_mid, texts):
    first, expected = {}, {}
    for doc in sorted(texts):
        own = words(texts[doc])
        windows = [tuple(own[i : i + 50]) for i in range(len(own) - 49)]
        gone = {j for i, w in enumerate(windows) if w in first for j in range(i, i + 50)}
        expected[doc] = (len(own), len(gone), digest(" ".join(w for i, w in enumerate(own) if i not in gone)))
        first.update(dict.fromkeys(windows))
    assert any(n for _, n, _ in expected.values())
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, sf_mid).collect()} == expected


def test_quality_verdicts(spark, sf_mid, texts):
    expected = {}
    for doc, text in texts.items():
        own = words(text)
        windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)})
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        measured = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        expected[doc] = (*measured, len(own) < 20 or 100 * repeated > 30 * len(own))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = queries.quality_verdicts(spark, sf_mid).collect()
    assert {r.doc_id: tuple(r[c] for c in columns) for r in rows} == expected
    assert not any(r.kept and r.base_failed for r in rows)


def test_packed_documents(spark, sf_mid, tokenizer_dir, texts):
    ids = {doc: [*own, 1] for doc, own in library_ids(tokenizer_dir, queries.WORD_VOCABULARY, texts)[1].items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, sf_mid).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(as_bytes(ids[r.doc_id][r.start : r.start + r.length]))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {doc: sum(n for _, n in own) for doc, own in pieces.items()} == {doc: len(own) for doc, own in ids.items()}
    for own in [*pieces.values(), *sequences.values()]:
        ends = [start + n for start, n in sorted(own)]
        assert [start for start, _ in sorted(own)] == [0, *ends[:-1]]
    assert all(sum(n for _, n in own) <= 2048 for own in sequences.values())
    assert sum(map(len, ids.values())) > 0.98 * 2048 * len(sequences)


def test_near_duplicate_documents(spark, sf_mid, texts):
    bits = {}
    for doc, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in bits}
    docs = sorted(bits)
    values = np.array([bits[d] for d in docs], np.uint64)
    for i, doc in enumerate(docs):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2).tolist():
            a, b = group[doc], group[docs[j]]
            if a != b:
                group = {d: min(a, b) if g in (a, b) else g for d, g in group.items()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, sf_mid).collect()}
    assert found == {doc: (f"{bits[doc]:016x}", group[doc]) for doc in bits}


def test_document_token_counts(spark, sf_mid, tokenizer_dir, texts):
    ids = library_ids(tokenizer_dir, queries.WORD_VOCABULARY, texts)[1]
    expected = {doc: (len(text.encode()), len(ids[doc]), len(ids[doc]) > 2048) for doc, text in texts.items()}
    assert {r.doc_id: tuple(r)[1:] for r in queries.document_token_counts(spark, sf_mid).collect()} == expected
