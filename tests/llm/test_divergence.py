import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerspark.llm import divergence, queries


def plain_audit(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()

    def ranked(lang, source, part, values):
        order = sorted(values, key=lambda item: (-values[item], item))
        return {(lang, source, part, item, values[item], k + 1) for k, item in enumerate(order)}

    for lang, in_docs in docs.items():
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        sources = [s for at, s in counts if at == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            found |= ranked(lang, s, "pair", {o: sum(abs(own[s][t] - own[o][t]) for t in kept) for o in sources if o != s})
            more = {t: own[s][t] - usual[t] for t in kept if counts[lang, s][t] and own[s][t] > usual[t]}
            found |= {r for r in ranked(lang, s, "term", more) if r[5] <= top}
    return found


def test_source_vocabulary(spark, sf_mid):
    table = pq.read_table(f"{sf_mid}/documents.parquet")
    rows = zip(*(table[c].to_pylist() for c in ("lang", "source", "text")), strict=True)
    found = [tuple(r) for r in queries.source_vocabulary(spark, sf_mid).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 30, 50)


@pytest.mark.parametrize("block_words,pairs", [(1 << 21, 1 << 20), (3, 2)])
def test_small_blocks_and_odd_rows(spark, monkeypatch, block_words, pairs):
    monkeypatch.setattr(divergence, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(divergence, "PAIRS", pairs)
    rows = [("en", "a", "Straße, straße STRASSE"), ("en", "a", "one two_three"), ("en", "b", "one Two's"), ("en", None, "two one one"), ("en", "c", None), (None, None, ""), ("de", "a", "1 2 3")]
    rows += rows[:2]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    found = [tuple(r) for r in divergence.source_divergence(spark, docs, min_docs=2, top_terms=2).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 2, 2)
    assert divergence.source_divergence(spark, docs.where("1 = 0")).count() == 0
