"""Token counts of texts.

Texts reach Python in Arrow batches and only counts go back.  Inside a task,
batches are balanced by bytes, and long texts are cut at white space, where no
token can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.encoding import byte_batches, word_encoder


def _sentencepiece_counts(path: str, texts: list[bytes]) -> list[int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [len(ids) for ids in model.encode([t.decode("utf-8", "replace") for t in texts], num_threads=1)]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` is a ``.json`` file of a tokenizer that drops white space,
    or a sentencepiece ``.model``, whose texts are encoded whole.  A null text
    counts as empty, repeated rows give repeated rows, null ids stay null, and
    other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = []
            for group in byte_batches(texts, len):
                if tokenizer_path.endswith(".model"):
                    counts += _sentencepiece_counts(tokenizer_path, group)
                else:
                    counts.append(word_encoder(tokenizer_path).counts(group))
            n = np.array(counts) if tokenizer_path.endswith(".model") else np.concatenate(counts or [np.zeros(0)])
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(n.astype(np.int64))], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    out = texts.mapInArrow(counted, "id long, n_bytes long, n_tokens long")
    return out.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
