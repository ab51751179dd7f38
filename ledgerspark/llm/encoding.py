"""Token ids of many texts, with each distinct word given to the tokenizer once.

A tokenizer that drops white space never joins characters of two words, so a
text's ids are its words' ids in order.  Words repeat far more often than they
differ; a worker therefore keeps a bounded table of the words it has met.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import normalize

import numpy as np

BATCH_BYTES = 4 << 20
TABLE_WORDS = 400_000
PUNCTUATION = ".,;:!?"


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


def byte_batches(rows: Iterable[tuple], size: Callable[[tuple], int], limit: int = BATCH_BYTES) -> Iterator[list[tuple]]:
    """Rows in groups of about ``limit`` bytes; a larger row is a group of its own."""
    group, held = [], 0
    for row in rows:
        n = size(row)
        if group and held + n > limit:
            yield group
            group, held = [], 0
        group.append(row)
        held += n
    if group:
        yield group


def safe_slices(text: bytes, limit: int = BATCH_BYTES) -> Iterator[bytes]:
    """``text`` in slices of about ``limit`` bytes, cut only at white space."""
    start = 0
    while len(text) - start > limit:
        end = start + limit
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end]
        start = end
    yield text[start:] if start else text


class Numbered(dict):
    """Gives each new key the next number and remembers the new keys."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key):
        n = self[key] = len(self)
        self.new.append(key)
        return n


class TokenTable:
    """Token ids by key.  ``encode_new`` gets new keys and returns all their ids in order, and how many each has."""

    def __init__(self, encode_new: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = TABLE_WORDS) -> None:
        self.encode_new, self.most = encode_new, most
        self.numbers = Numbered()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self.known = self.used = 0

    def look_up(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))

    def learn(self) -> None:
        """Encodes the keys met since the last call."""
        new, self.numbers.new = self.numbers.new, []
        if not new:
            return
        ids, lengths = self.encode_new(new)
        known, used = self.known + len(new), self.used + len(ids)
        self.starts, self.lengths, self.ids = _room(self.starts, known), _room(self.lengths, known), _room(self.ids, used)
        self.lengths[self.known : known] = lengths
        self.starts[self.known : known] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used : used] = ids
        self.known, self.used = known, used

    def make_room(self) -> None:
        """Once the table is full, keeps its older half: common words are met early."""
        if self.known > self.most:
            kept = Numbered()
            kept.update(islice(self.numbers.items(), self.most // 2))
            self.numbers, self.known = kept, len(kept)
            self.used = int(self.starts[self.known])

    def gather(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all keys in order, and the number of ids of each item of ``numbers``."""
        every = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        return ragged_take(self.ids, self.starts[every], self.lengths[every]), self.count(numbers)

    def count(self, numbers: list[np.ndarray]) -> np.ndarray:
        every = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        ends = np.cumsum([0, *map(len, numbers)])
        return np.diff(np.concatenate([[0], np.cumsum(self.lengths[every])])[ends])


def _room(values: np.ndarray, n: int) -> np.ndarray:
    if n <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(n, 2 * len(values)) - len(values), values.dtype)])


class WordEncoder:
    """Ids or id counts of whole texts, for a tokenizer file whose tokenizer drops white space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one thread
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_id = special[0] if special else ("", -1)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(["Ab,", "ab", ","], add_special_tokens=False)]
        self.parts_words = alone[0] == alone[1] + alone[2]  # case is dropped, and punctuation is a word of its own
        self.parts = TokenTable(self._encode_parts)
        self.table = TokenTable(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes words by their parts: letters in lower case, and the punctuation after them."""
        parts, counts = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            letters = text.rstrip(PUNCTUATION)
            small = normalize("NFC", letters.lower())
            # A final sigma has a lower case of its own, and some letters turn into a letter and a mark, which joins what follows.
            if self.parts_words and letters.isalpha() and small.isalpha() and "\u03a3" not in letters:
                parts.append(small)
                if len(letters) < len(text):
                    parts.append(text[len(letters) :])
                    counts.append(2)
                    continue
            else:
                parts.append(text)
            counts.append(1)
        self.parts.make_room()
        numbers = self.parts.look_up(parts)
        self.parts.learn()
        starts, lengths = self.parts.starts[numbers], self.parts.lengths[numbers]
        first = np.cumsum(counts) - counts
        return ragged_take(self.parts.ids, starts, lengths), np.add.reduceat(lengths, first)

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes parts in long strings: letters parted by spaces, all else by a special token that none of them holds."""
        ids, lengths, order = [], [], []
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts)) & self.ends_word.any()
        for letters in (True, False):
            chosen = np.flatnonzero(plain == letters).tolist()
            for group in byte_batches(((i, texts[i]) for i in chosen), lambda r: len(r[1]), 1 << 14):
                order += [i for i, _ in group]
                own = [text for _, text in group]
                found = self._joined(own, letters)
                if found is None:
                    each = [e.ids for e in self.tokenizer.encode_batch_fast(own, add_special_tokens=False)]
                    found = np.array([i for e in each for i in e], np.uint32), np.array([len(e) for e in each])
                ids.append(found[0])
                lengths.append(found[1])
        counts = np.concatenate(lengths)
        back = np.argsort(order)
        return ragged_take(np.concatenate(ids), (np.cumsum(counts) - counts)[back], counts[back]), counts[back]

    def _joined(self, texts: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of texts encoded as one string, or None if they can't be told apart in it."""
        joined = (" " if letters else self.mark).join(texts)
        own = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        if letters:
            ends = np.flatnonzero(self.ends_word[own])
            return (own, np.diff(ends, prepend=-1)) if len(ends) == len(texts) else None
        marks = np.flatnonzero(own == self.mark_id)
        if not self.mark or len(marks) != len(texts) - 1:
            return None
        return np.delete(own, marks), np.diff(marks, prepend=-1, append=len(own)) - 1

    def _numbers(self, texts: list[bytes]) -> list[np.ndarray]:
        self.table.make_room()
        numbers = []
        for text in texts:
            parts = [self.table.look_up(part.split()) for part in safe_slices(text)]
            numbers.append(parts[0] if len(parts) == 1 else np.concatenate(parts))
        self.table.learn()
        return numbers

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """The number of ids of each text."""
        return self.table.count(self._numbers(texts))

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        return self.table.gather(self._numbers(texts))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)
