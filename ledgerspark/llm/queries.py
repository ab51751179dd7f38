"""The operations of this package applied to whole tables, each ``query(spark, data_dir) -> DataFrame``.

Tokenizer files lie in the folder that ``tokenizer_dir`` or the environment
variable ``TOKENIZER_DIR`` names.  Token ids and texts are returned as digests:
ids as little-endian unsigned 32-bit integers, texts in UTF-8.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import ann, bpe, chat, divergence, packing, quality_rules, repetition, simhash, substring, token_blocks, token_counts, toxicity
from ledgerspark.llm import vector_duplicates
from ledgerspark.session import run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that the classifier never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = ann.usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return ann.nearest(spark, vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, data_dir)
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in a token file of the corpus, and their checksum as read from it."""
    path = f"{run_dir(spark, 'token_file')}/ids"
    token_blocks.write_token_file(documents(spark, data_dir), _tokenizer(WORD_VOCABULARY, tokenizer_dir), path)
    read = token_blocks.read_token_file(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text decoded from them."""
    path = _tokenizer(BYTE_VOCABULARY, tokenizer_dir)
    decoded = bpe.decode_texts(bpe.encode_texts(documents(spark, data_dir), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each conversation's turns and trained-on text, as read back from merged sequences."""
    path = _tokenizer(BYTE_VOCABULARY, tokenizer_dir)
    read = chat.read_conversations(chat.format_conversations(conversations, path), path)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def single_spaced(text: str) -> Column:
    """A text's words with one space between them; a null text has none."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses as repeats of earlier documents, and a digest of the words it keeps."""
    kept = substring.remove_repeats(spark, documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(single_spaced("text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the standard policy's verdict for every document."""
    ledger = quality_rules.rule_ledger(documents(spark, data_dir))
    base = quality_rules.POLICIES[0]
    return ledger.withColumns({"base_failed": ~quality_rules.passes(base), "kept": quality_rules.passes(base) & quality_rules.passes(quality_rules.STANDARD)})


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(documents(spark, data_dir), _tokenizer(WORD_VOCABULARY, tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 2048 tokens."""
    return token_counts.count_tokens(documents(spark, data_dir), _tokenizer(WORD_VOCABULARY, tokenizer_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, by a cosine of 0.95 or more."""
    return vector_duplicates.near_duplicate_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def source_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their vocabulary, and the terms that mark each source."""
    return divergence.source_divergence(spark, documents(spark, data_dir))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the one with most repetitions, and digests of all runs and of the text without repetitions."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = repetition.collapse_runs(docs.select("doc_id", "text")).withColumn("top", repetition.strongest_run())
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(single_spaced("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
