"""Both encoders against the tokenizers library, on every assigned character."""

import sys
import unicodedata

import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import queries
from ledgerspark.llm.bpe import PairIndexCodec
from ledgerspark.llm.encoding import WordEncoder

CHARACTERS = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cn", "Cs", "Co")]


@pytest.mark.parametrize("name,encoder", [(queries.WORD_VOCABULARY, lambda p: WordEncoder(p).ids), (queries.BYTE_VOCABULARY, lambda p: PairIndexCodec(p).encode)])
def test_every_character(tokenizer_dir, name, encoder):
    path = f"{tokenizer_dir}/{name}"
    library, own = Tokenizer.from_file(path), encoder(path)
    texts = [form for c in CHARACTERS for form in (c, f"{c}, {c}", f"A{c}.")]
    for at in range(0, len(texts), 50_000):
        part = texts[at : at + 50_000]
        ids, counts = own([t.encode() for t in part])
        expected = library.encode_batch(part, add_special_tokens=False)
        if ids.tolist() == [i for e in expected for i in e.ids]:
            continue
        ends = counts.cumsum().tolist()
        wrong = [t for t, e, end, n in zip(part, expected, ends, counts.tolist(), strict=True) if ids[end - n : end].tolist() != e.ids]
        assert not wrong, wrong[:20]
