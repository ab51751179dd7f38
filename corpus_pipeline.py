"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and writes its own:
toxic documents go, then those that fail the quality rules, then all but one of
each group of near duplicates; passages that an earlier document holds are cut
out, and what is left is packed into windows of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import packing, quality_rules, queries, simhash, substring, toxicity
from ledgerspark.session import run_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``others``, where no operation's own columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select("text", "others.*").select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity score is below one half."""
    scored = toxicity.score_texts(set_aside(docs), queries.toxicity_model(spark, data_dir, docs))
    return put_back(scored.where("score < 0.5"), docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the standard policy."""
    ledger = quality_rules.rule_ledger(set_aside(docs), with_rows=True)
    return put_back(ledger.where(quality_rules.passes(quality_rules.STANDARD)).select("row.*"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, and all documents without an id.

    Texts that share an id are one document: it stays or goes as a whole.
    """
    others = simhash.near_duplicates(spark, docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of 50 words or more that an earlier one has; those left empty go."""
    kept = substring.remove_repeats(spark, set_aside(docs)).where("n_removed < n_words OR n_words = 0")
    return put_back(kept, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces with their token ids and places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``; each stage's result is written and read again."""
    folder = run_dir(spark, "pipeline")
    docs = queries.documents(spark, data_dir)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
