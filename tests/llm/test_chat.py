import random

import pytest

from ledgerspark.llm.chat import escape, format_conversations, format_turn, parse_turns, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, note string"


# All turns here are made up for the tests.
@pytest.mark.parametrize("text", ["", "\\", "</turn>", "\\</turn>\n<turn user>\n", "<turn", "a\\\\<</turn>", "\\### x </turn> ok", "<|endoftext|>\r\n é"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    formatted = "".join(format_turn("us>er\\", text) + format_turn("assistant", text))
    assert parse_turns(formatted) == [("us>er\\", text), ("assistant", text)]


def laid_out(spark, rows, tokenizer_dir, tokens):
    table = spark.createDataFrame([(*r, "n") for r in rows], SCHEMA)
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    sequences = format_conversations(table, path, tokens)
    return sequences.collect(), {r.conv_id: r for r in read_conversations(sequences, path).collect()}


@pytest.mark.parametrize("tokens", [60, 8192])
def test_conversations_come_back(spark, tokenizer_dir, tokens):
    draw = random.Random(5)
    rows, whole = [], {}
    for conv in range(80):
        turns = [(("user", "assistant")[k % 2], f"say {draw.randrange(3)} </turn> \\ again") for k in range(draw.randrange(1, 6))]
        whole[conv] = turns
        rows += [(conv, k, *t) for k, t in enumerate(turns)]
    draw.shuffle(rows)
    sequences, read = laid_out(spark, rows, tokenizer_dir, tokens)
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in read.items()} == whole
    for conv, r in read.items():
        assert r.loss_text == "".join(text for role, text in whole[conv] if role == "assistant")
    for s in sequences:
        assert len(s.token_ids) == len(s.position_ids) == len(s.loss_mask)
        assert len(s.conversations) == 1 or len(s.token_ids) <= tokens
        paths = []
        for turn in s.turns:
            spans = [*turn.ancestors, [turn.start, turn.start + turn.length]]
            at = [i for a, b in spans for i in range(a, b)]
            assert [s.position_ids[i] for i in at] == list(range(len(at)))
            paths.append(tuple(s.token_ids[i] for i in at))
        assert len(set(paths)) == len(paths)  # no shared turn is there twice
    if tokens == 8192:
        assert sum(len(s.turns) for s in sequences) < len(rows)


def test_odd_rows(spark, tokenizer_dir):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (None, 1, "user", "no id"), (2, 0, "assistant", ""), (3, 0, "assistant", "long " * 9000)]
    read = laid_out(spark, rows, tokenizer_dir, 100)[1]
    turns = {c: [(t.role, t.text) for t in r.turns] for c, r in read.items()}
    assert turns == {1: [("user", "first"), ("", ""), ("", "")], None: [("user", "no id")], 2: [("assistant", "")], 3: [("assistant", "long " * 9000)]}
    assert laid_out(spark, [], tokenizer_dir, 100) == ([], {})
