"""Toxicity classifier with counterfactual regularisation.

A logistic model over hashed words and word beginnings.  A classifier learns
from abuse that names a group that the group's name itself is toxic.  To undo
that, identity terms in labelled texts are swapped for others of their kind
("women" for "men"), and the fit penalises every change in score that such a
swap causes.  A neutral mention of a group then scores like any other text.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

FEATURES = 1 << 20
FIT_ROWS = 6000
RARE = 3  # features of fewer texts are left out
CACHED_TOKENS = 200_000
WORD = re.compile(r"\w+")

# Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
)


def token_features(token: str) -> list[int]:
    """Hashed features of the words in a token: the word and its first four and five letters."""
    token = token.lower()
    words = (token,) if token.isalpha() else WORD.findall(token)
    return [crc32(part.encode(), kind) % FEATURES for w in words for kind, part in ((0, w), (4, w[:4]), (5, w[:5]))]


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their values.

    A value is the number of distinct tokens with the feature over the fourth
    root of the number of distinct tokens, so that long texts are not diluted.
    """
    tokens = set(text.split())
    counts = Counter(feature for token in tokens for feature in token_features(token))
    found = np.fromiter(counts.keys(), np.int32, len(counts))
    return found, np.fromiter(counts.values(), np.float32, len(counts)) / max(1, len(tokens)) ** 0.25


def counterfactuals(text: str, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Iterator[str]:
    """The text with its identity terms swapped, once for each other term of the largest kind in it."""
    kinds = {term: kind for kind in identity_terms for term in kind}
    met = {kinds[w] for w in map(str.lower, WORD.findall(text)) if w in kinds}
    for shift in range(1, max(map(len, met), default=1)):
        yield WORD.sub(lambda m: (k := kinds[w])[(k.index(w) + shift) % len(k)] if (w := m[0].lower()) in kinds else m[0], text)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and bias of the fitted classifier."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        known: dict[str, float] = _TokenWeights(self.weights)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            tokens = set(text.split())
            if len(known) > CACHED_TOKENS:
                known.clear()
            out[i] = sum(map(known.__getitem__, tokens)) / max(1, len(tokens)) ** 0.25
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


class _TokenWeights(dict):
    """Summed feature weights by token."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.of = array("f", weights.tobytes())

    def __missing__(self, token: str) -> float:
        weight = self[token] = sum(map(self.of.__getitem__, token_features(token)))
        return weight


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], swaps: list[tuple[np.ndarray, np.ndarray]], swap_penalty: float = 10.0, ridge: float = 1e-4, steps: int = 100) -> ToxicityModel:
    """Fits labels, features and values of texts.

    ``swaps`` holds the change in features that each identity swap makes; the
    fit adds ``swap_penalty`` times the mean squared change in score.  Both
    labels weigh the same.  Without rows of both labels the model knows only
    the rate of toxic rows.
    """
    labels = np.array([label for label, _, _ in rows], float)
    rate = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.25
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(FEATURES, np.float32), float(np.log(rate / (1 - rate))))
    every = [(f, v) for _, f, v in rows] + swaps
    feature = np.concatenate([f for f, _ in every])
    value = np.concatenate([v for _, v in every]).astype(float)
    row = np.repeat(np.arange(len(every)), [len(f) for f, _ in every])
    common = np.bincount(feature, minlength=FEATURES)[feature] >= RARE
    used, column = np.unique(feature[common], return_inverse=True)
    value, row = value[common], row[common]
    # Features count by how unevenly they are spread over the labels, so that frequent words add no noise.
    toxic = np.append(labels == 1, np.zeros(len(swaps), bool))[row]
    clean = np.append(labels == 0, np.zeros(len(swaps), bool))[row]
    rates = [(np.bincount(column[of], minlength=len(used)) + 1) / (n + 2) for of, n in ((toxic, labels.sum()), (clean, (labels == 0).sum()))]
    scale = np.log(rates[0] / rates[1])
    value = value * scale[column]
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    weights, bias = np.zeros(len(used)), 0.0
    square, moment, bias_square = np.zeros(len(used)), np.zeros(len(used)), 0.0
    for step in range(1, steps + 1):  # Adam
        z = np.bincount(row, value * weights[column], len(every))
        slope = np.empty(len(every))
        slope[: len(labels)] = share * (1 / (1 + np.exp(-np.clip(z[: len(labels)] + bias, -30, 30))) - labels)
        slope[len(labels) :] = 2 * swap_penalty * z[len(labels) :] / max(1, len(swaps))
        gradient = np.bincount(column, value * slope[row], len(used)) + ridge * weights
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        bias_slope = slope[: len(labels)].sum()
        bias_square = 0.99 * bias_square + 0.01 * bias_slope**2
        bias -= 0.1 * bias_slope / (np.sqrt(bias_square / (1 - 0.99**step)) + 1e-6)
    dense = np.zeros(FEATURES, np.float32)
    dense[used] = weights * scale
    return ToxicityModel(dense, float(bias))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, swap_penalty: float = 10.0) -> ToxicityModel:
    """Fits the model on a sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  At most ``fit_rows / 2``
    rows of each label are used, picked by a hash of the id.  Rows with a null
    id, label or text are left out.
    """

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                own = dict(zip(*text_features(text.as_py()), strict=True))
                rows = [(toxic.as_py(), own)]
                for swapped in counterfactuals(text.as_py(), identity_terms):
                    other = Counter(dict(zip(*text_features(swapped), strict=True)))
                    other.subtract(own)
                    rows.append((None, {f: v for f, v in other.items() if v}))
                columns = [
                    pa.array([label for label, _ in rows], pa.int32()),
                    pa.array([list(f) for _, f in rows], pa.list_(pa.int32())),
                    pa.array([list(f.values()) for _, f in rows], pa.list_(pa.float32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "features", "value"])

    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(fit_rows // 2) for label in (0, 1)]
    sample = docs.where("text IS NOT NULL").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    found = sample.select("text", "toxic").mapInArrow(prepared, "toxic int, features array<int>, value array<float>").toArrow()
    labelled, swaps = [], []
    for toxic, features, value in zip(*(found[c] for c in ("toxic", "features", "value")), strict=True):
        pair = features.values.to_numpy(), value.values.to_numpy()
        if toxic.is_valid:
            labelled.append((toxic.as_py(), *pair))
        else:
            swaps.append(pair)
    return fit(labelled, swaps, swap_penalty)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, from 0 to 1.

    Whole texts are scored.  A null text counts as empty, whose score is the
    model's bias.  Repeated rows and null ids stay; a column named ``score`` is
    replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(scored, StructType([*kept.schema, StructField("score", DoubleType())]))
