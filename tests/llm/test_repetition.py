import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import repetition

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= 3 * period:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((*stretch, period) for stretch, period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS, st.integers(0, 7), st.integers(0, 40)), max_size=3))
def test_runs_of_several_texts(parts):
    texts = [head + (block * times)[: len(block) * times - min(cut, len(block) * times)] + head[:3] for head, block, times, cut in parts]
    words, starts = repetition.joined_texts(texts)
    runs = repetition.find_runs(words, starts)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    for k, text in enumerate(texts):
        assert sorted(map(tuple, (runs[owner == k] - [starts[k], starts[k], 0]).tolist())) == plain_runs(text)


def test_collapsed_texts(spark):
    rows = [(1, "so " + "go  on\n" * 12 + "end", 7), (2, None, 7), (3, "", 7), (None, "ha " * 30, 7), (None, "ha " * 30, 7), (4, "ha " * 23, 7), (5, "ab cd " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = repetition.collapse_runs(docs).select("doc_id", "text", "n_words", "runs", repetition.strongest_run().alias("top")).collect()
    by_id = {r.doc_id: (r.text, r.n_words, [tuple(x) for x in r.runs]) for r in found}
    assert len(found) == 7
    assert by_id == {
        1: ("so go  on\nend", 26, [(1, 24, 2)]),
        2: (None, 0, []),
        3: ("", 0, []),
        None: ("ha ", 30, [(0, 30, 1)]),
        4: ("ha " * 23, 23, []),
        5: ("ab cd ", 100_000, [(0, 100_000, 2)]),
    }
    assert {r.doc_id: r.top and tuple(r.top) for r in found}[1] == (1, 24, 2)
    assert repetition.collapse_runs(docs.where("1 = 0")).count() == 0
