"""Continuous ingest of landed claim files into the claim version state.

A file stream over landed line files (one file per landed CSV) feeds
``foreachBatch``.  Each micro-batch parses its lines, quarantines rejected
lines, and merges the accepted claim versions into the hash-bucketed
:class:`VersionedState`, rewriting only the touched buckets.  The stream's
checkpoint records which files were taken; the state log records which batches
of which stream were committed, so a batch replayed after a crash is skipped or redone
with the same outcome.  The clean claim table is the state filtered to
complete winners, so it is current after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerspark.config import CLEAN_CLAIMS_SCHEMA, CRITICAL_CLAIM_COLUMNS
from ledgerspark.operators.dedup import drop_incomplete
from ledgerspark.operators.merge import store_claims
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.sinks.state import VersionedState
from ledgerspark.sources.landing import ACCEPTED, claim_fields, classify_lines, rejected_lines

LANDING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line_text", StringType(), True),
        StructField("file_arrived_at", TimestampType(), True),
    ]
)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint; a new checkpoint has a new one."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Landed line files as a stream, oldest files first."""
    return (
        spark.readStream.schema(LANDING_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def clean_view(state: VersionedState) -> DataFrame:
    """The clean claim table: current winners with every critical field present."""
    return drop_incomplete(state.read(CLEAN_CLAIMS_SCHEMA), CRITICAL_CLAIM_COLUMNS)


def ingest_batch(state: VersionedState, quarantine_dir: str, lines: DataFrame, stream: str, batch_id: int) -> None:
    """Parse one micro-batch of landed lines, quarantine rejects, merge accepted versions."""
    classified = classify_lines(lines)
    rejected_lines(classified).write.mode("overwrite").parquet(f"{quarantine_dir}/stream={stream}/batch={batch_id}")
    accepted = classified.where(F.col("kind") == ACCEPTED).select(*claim_fields(classified))
    store_claims(state, normalize_claims(accepted), f"{stream}/{batch_id}")


def run_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    state: VersionedState,
    checkpoint: str,
    quarantine_dir: str,
    max_files_per_trigger: int = 8,
    max_batches: int | None = None,
) -> DataFrame:
    """Process every landed file not yet processed, then return the clean claim table.

    ``max_batches`` stops the stream after that many micro-batches (a
    controlled stop); running again with the same checkpoint resumes after
    the last committed file.
    """
    seen = {"n": 0}

    def process(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and seen["n"] >= max_batches:
            raise _StopIngest()
        ingest_batch(state, quarantine_dir, batch, stream_id(spark, checkpoint), batch_id)
        seen["n"] += 1

    query = (
        landed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if not _is_stop(exc):
            raise
    return clean_view(state)


class _StopIngest(RuntimeError):
    """Raised inside a batch to stop the stream before it is processed."""


def _is_stop(exc: BaseException) -> bool:
    return "_StopIngest" in str(exc) or isinstance(exc, _StopIngest)
