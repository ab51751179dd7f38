"""Byte-pair encoding and decoding through a pair occurrence index.

All new words of a batch lie in one array of symbols.  An index holds the rank
of the pair at every position, so that a range of ranks leads to all positions
where its pairs occur.  Active ranks are applied in ascending order, each at all
its positions at once, and each merge enters the neighbouring pairs anew.  That
gives each word the same merges as when it is encoded alone.

Ranks are taken in bands.  No merge of a band forms a pair of the same band, so
its merges only compete for symbols, and there the lower rank wins.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerspark.llm.encoding import TokenTable, byte_batches, ragged_take

# The public split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

GROUP_BYTES = 1 << 20  # of text encoded together
KNOWN = 150_000  # words, and pieces, that a worker remembers; two workers share each core of an executor


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class MergeRules:
    """The merges of a vocabulary, given in ascending rank as left, right and merged symbol."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self.merged = merges.T
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.none = len(merges)
        first_use = np.full(int(merges.max(initial=0)) + 1, self.none)
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(self.none), 2))
        ends, end = [], self.none
        for rank, use in enumerate(first_use[self.merged].tolist()):
            if rank >= end:
                ends.append(rank)
                end = self.none
            end = min(end, max(use, rank + 1))
        self.band_ends = np.array([*ends, self.none])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``none``."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), self.none - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], self.none)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merges the symbols of words that are parted by -1, which also stands at both ends; merged ones leave -2 behind."""
        if not self.none:
            return symbols
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), self.none)
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        while (lowest := int(ranks.min())) < self.none:
            end = self.band_ends[np.searchsorted(self.band_ends, lowest, "right")]
            places = np.flatnonzero(ranks < end)
            while len(places):
                own = ranks[places]
                # Of two pairs that share a symbol the lower rank wins, of equal ones the first.
                wins = (ranks[before[places]] > own) & (ranks[after[places]] >= own)
                won = places[wins]
                gone = after[won]
                following = after[gone]
                symbols[won], symbols[gone] = self.merged[own[wins]], -2
                ranks[gone] = self.none
                after[won], before[following] = following, won
                previous = before[won]
                ranks[won] = self.rank(symbols[won], symbols[following])
                ranks[previous] = self.rank(symbols[previous], symbols[won])
                places = places[ranks[places] < end]
        return symbols


class PairIndexCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str) -> None:
        import regex

        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary = data["model"]["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in data["model"]["merges"]]
        self.merges = MergeRules(np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64).reshape(-1, 3))
        symbols = byte_symbols()
        self.first = np.array([vocabulary[s] for s in symbols])
        value = {s: b for b, s in enumerate(symbols)}
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = {i: bytes(value[c] for c in token) for token, i in vocabulary.items() if token not in self.added}
        self.bytes.update({i: content.encode() for content, i in self.added.items()})
        longest_first = sorted(self.added, key=len, reverse=True)
        special = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self.special = regex.compile(special)
        self.split = regex.compile(SPLIT)
        self.joins_space = regex.compile(rf"$|\s|{special}")
        self.words = TokenTable(self._encode_words, KNOWN)
        self.pieces = TokenTable(self._encode_pieces, KNOWN)
        self.uncut = bytearray()

    def _encode_words(self, words: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words; a number stands for the special string of that id."""
        special = [k for k, word in enumerate(words) if isinstance(word, int)]
        data = [b" " if isinstance(word, int) else word.encode() for word in words]
        starts = np.cumsum([0, *map(len, data)]) + np.arange(len(data) + 1)  # of the marks before the words and at the end
        symbols = np.insert(self.first[np.frombuffer(b"".join(data), np.uint8)], starts - np.arange(len(starts)), -1)
        symbols[starts[special] + 1] = [words[k] for k in special]
        merged = self.merges.apply(symbols)
        kept = np.flatnonzero(merged >= 0)
        return merged[kept].astype(np.uint32), np.diff(np.searchsorted(kept, starts))

    def _words(self, text: str) -> list[str | int]:
        """A text's special strings, as ids, and the words between them."""
        if not any(map(text.__contains__, self.added)):
            return self.split.findall(text)
        words, start = [], 0
        for m in self.special.finditer(text):
            words += [*self.split.findall(text, start, m.start()), self.added[m[0]]]
            start = m.end()
        return words + self.split.findall(text, start)

    def _encode_pieces(self, pieces: list[bytes | str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces; a piece in bytes follows a space, which belongs to it."""
        self.words.make_room()
        del self.uncut[self.pieces.known :]
        words, ends = [], []
        for piece in pieces:
            text = piece.decode("utf-8", "replace") if isinstance(piece, bytes) else piece
            spaced = isinstance(piece, bytes)
            if isinstance(text, int) or text.isalpha():
                words.append(" " + text if spaced else text)
                self.uncut.append(False)
            else:
                words += self._words(" " + text if spaced else text)
                self.uncut.append(spaced and self.joins_space.match(text) is not None)
            ends.append(len(words))
        numbers = self.words.look_up(words)
        self.words.learn()
        lengths = self.words.lengths[numbers]
        upto = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return ragged_take(self.words.ids, self.words.starts[numbers], lengths), np.diff(upto, prepend=0)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text.

        A text is cut before its spaces: one that precedes a character always
        starts a word.  Where a space precedes more white space, a special
        string or the end, the whole text is split into words instead.
        """
        self.pieces.make_room()
        numbers = []
        for text in texts:
            pieces = text.split(b" ")
            pieces[0] = pieces[0].decode("utf-8", "replace")
            numbers.append(self.pieces.look_up(pieces))
        self.pieces.learn()
        uncut = np.array(self.uncut, bool)
        for k, text in enumerate(texts):
            if uncut[numbers[k]].any():
                numbers[k] = self.pieces.look_up(self._words(text.decode("utf-8", "replace")))
        self.pieces.learn()
        return self.pieces.gather(numbers)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> PairIndexCodec:
    """The worker's codec for a vocabulary file, kept between tasks."""
    return PairIndexCodec(path)


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) of every text.

    A null text counts as empty and has no ids.  Special strings in a text
    become their own ids.  Repeated rows and null ids stay as they are; other
    columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1)), strict=True)
            for group in byte_batches(rows, lambda r: len(r[1]), GROUP_BYTES):
                ids, counts = codec(vocabulary_path).encode([text for _, text in group])
                data, ends = ids.astype("<u4"), np.cumsum(counts)
                own = [data[a:b].tobytes() for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                columns = [
                    pa.array([doc for doc, _ in group], pa.int64()),
                    pa.array(counts),
                    pa.array(own, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``text``, the text of its ``token_ids``; null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(range(batch.num_rows), batch.column("token_ids"), strict=True)
            for group in byte_batches(rows, lambda r: len(r[1].as_buffer() or b"")):
                texts = [codec(vocabulary_path).decode(np.frombuffer(ids.as_py() or b"", "<u4")) for _, ids in group]
                part = batch.slice(group[0][0], len(group))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(decoded, StructType([*kept.schema, StructField("text", StringType())]))
