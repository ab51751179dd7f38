"""Streaming monitors over the raw claim and landed-line streams.

Results are written as per-batch folders keyed by the micro-batch id, which
the stream checkpoint makes stable across restarts: a replayed batch rewrites
its own folder, so nothing is counted twice.  Readers combine the folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.config import CRITICAL_CLAIM_COLUMNS, TOTAL_TYPE
from ledgerspark.functions.parse import utc_date, year_month
from ledgerspark.functions.text import region_outside_domain
from ledgerspark.operators.dedup import keep_latest_claims, keep_min_by
from ledgerspark.operators.merge import changed_claims, stored_versions
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sinks.state import VersionedState
from ledgerspark.sources.landing import classify_lines, file_quality
from ledgerspark.streaming.ingest import stream_id

BATCH = "_batch"


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run ``handler`` on every micro-batch until the available input is consumed."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")


def _read_batches(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """For a changelog of per-batch upserts, the newest row of each key."""
    df = _read_batches(spark, out)
    payload = [c for c in df.columns if c not in keys and c != BATCH]
    return keep_min_by(df, keys, [-F.col(BATCH)], payload).select(*keys, *payload)


# --- arrival quality: a stateful streaming aggregation --------------------------------


def arrival_quality_counts(claims: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows and failures of the row-level checks (streaming or batch)."""
    n = normalize_claims(claims, keep=("arrived_at",))
    return n.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("claim_id").isNull()).alias("null_claim_id"),
        F.count_if(F.col("policyholder_id").isNull()).alias("null_policyholder_id"),
        F.count_if(F.col("claim_date").isNull()).alias("null_claim_date"),
        F.count_if(F.col("claim_amount").isNull()).alias("null_claim_amount"),
        F.count_if(region_outside_domain("region")).alias("bad_region"),
        F.count_if(F.col("claim_amount") < 0).alias("negative_amount"),
    )


def run_arrival_quality(spark: SparkSession, claim_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Maintain per-day quality counts as rows stream in (update mode); returns the current table."""
    run_batches(
        arrival_quality_counts(claim_stream),
        lambda df, bid: _write_batch(df, out, bid),
        checkpoint,
        mode="update",
    )
    return latest_per_key(spark, out, ["arrival_date"])


# --- landed-file quality ---------------------------------------------------------------


def run_landing_quality(spark: SparkSession, line_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per landed file: accepted, skipped and rejected lines, kept current as files stream in.

    Each batch stores the counts of its own lines.  Counts add up, so a file that
    spans several batches needs no state in the stream.
    """
    run_batches(line_stream, lambda df, bid: _write_batch(file_quality(classify_lines(df)), out, bid), checkpoint)
    counts = _read_batches(spark, out).drop(BATCH)
    return counts.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "file_name"])


# --- daily claims with a lateness cut ----------------------------------------------------


def run_daily_watermarked(
    spark: SparkSession, claim_stream: DataFrame, out: str, checkpoint: str, allowed_days: int = 30
) -> DataFrame:
    """Daily on-time counts and amounts by loss date, with late rows counted apart.

    A row is late when its claim_date is more than ``allowed_days`` before the
    latest claim_date among rows that arrived strictly earlier.  That maximum
    comes from a table of (arrival instant, latest claim_date) kept per
    batch - one row per landed file, not per claim row.  Per batch, every
    earlier instant before the batch's first arrival folds into one row, and
    the running maximum over that row and the batch's instants is broadcast
    back to the batch's rows.  Late rows go to a side
    table.  Once the stream is 30 days past a loss date, later rows for it are
    late, so that day's on-time totals are final.
    """
    marks, aggs, late = f"{out}/marks", f"{out}/daily", f"{out}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = normalize_claims(batch, keep=("source_file", "source_line", "arrived_at")).where(
            F.col("claim_date").isNotNull()
        )
        per_arrival = rows.groupBy("arrived_at").agg(F.max("claim_date").alias("max_date"))
        first = per_arrival.agg(F.min(F.unix_micros("arrived_at"))).first()[0]
        try:
            earlier = spark.read.parquet(marks).where(F.col(BATCH) < batch_id).select("arrived_at", "max_date")
        except AnalysisException:
            earlier = spark.createDataFrame([], "arrived_at timestamp, max_date date")
        # Instants before the batch's first arrival matter only through their
        # overall maximum, so they collapse into one row.  What is left to rank
        # is the batch's own instants and earlier ones that arrived out of
        # order after its first: bounded by the files of a few batches, not by
        # how long the stream has run.
        before_first = F.unix_micros("arrived_at") < F.lit(first)
        collapsed = (
            earlier.where(before_first)
            .agg(F.max("arrived_at").alias("arrived_at"), F.max("max_date").alias("max_date"))
            .where(F.col("arrived_at").isNotNull())
        )
        recent = earlier.where(~before_first)
        instants = (
            collapsed.unionByName(recent)
            .unionByName(per_arrival)
            .groupBy("arrived_at")
            .agg(F.max("max_date").alias("max_date"))
        )
        w = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        seen = instants.select("arrived_at", F.max("max_date").over(w).alias("_before"))
        late_cut = F.date_sub(F.col("_before"), allowed_days)
        marked = rows.join(F.broadcast(seen), "arrived_at").withColumn(
            "_late", F.coalesce(F.col("claim_date") < late_cut, F.lit(False))
        )
        marked.where("_late").drop("_late", "_before").write.mode("overwrite").parquet(f"{late}/{BATCH}={batch_id}")
        on_time = ~F.col("_late")
        daily = marked.groupBy("claim_date").agg(
            F.count_if(on_time).alias("rows"),
            F.sum(F.when(on_time, F.col("claim_amount"))).cast(TOTAL_TYPE).alias("amount_total"),
            F.count_if(F.col("_late")).alias("late_rows"),
        )
        _write_batch(daily, aggs, batch_id)
        _write_batch(per_arrival, marks, batch_id)

    run_batches(claim_stream, handle, checkpoint)
    daily = spark.read.parquet(aggs)
    return daily.groupBy("claim_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("amount_total").cast(TOTAL_TYPE).alias("amount_total"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


# --- policyholder monthly totals under corrections ----------------------------------------


def _contribution(winners: DataFrame, sign: int) -> DataFrame:
    complete = None
    for c in CRITICAL_CLAIM_COLUMNS:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    return winners.where(complete).select(
        "policyholder_id",
        year_month("claim_date").alias("year_month"),
        (F.col("claim_amount") * sign).cast(TOTAL_TYPE).alias("total_amount"),
        F.lit(sign).cast("bigint").alias("claim_count"),
    )


TOTALS = "policyholder_id string, year_month string, total_amount decimal(38,2), claim_count bigint"


def run_monthly_aggregates(
    spark: SparkSession, claim_stream: DataFrame, state: VersionedState, out: str, checkpoint: str
) -> DataFrame:
    """Policyholder-month totals kept current while claim versions stream in.

    Per batch, the changed claims' previous winners are subtracted and their
    new winners added (incomplete winners count nowhere), and the totals of the
    policyholders and months concerned are rewritten under ``out``.  The claim state is
    merged last.  Each of the two commits is skipped for a batch that it
    already holds, so a replay after a crash neither loses nor doubles a change.
    """
    totals = VersionedState(spark, f"{out}/totals", ("policyholder_id", "year_month"), state.buckets)
    schema = StructType.fromDDL(TOTALS)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("policyholder_id", "year_month").agg(
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"), F.sum("claim_count").alias("claim_count")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream_id(spark, checkpoint)}/{batch_id}"
        if state.has_committed(name):
            return
        staging = run_dir(spark, "monthly_totals")
        incoming = write_table(keep_latest_claims(normalize_claims(batch)), f"{staging}/incoming")
        stored = write_table(stored_versions(state, incoming), f"{staging}/before")
        changed = write_table(changed_claims(stored, incoming), f"{staging}/claims")
        if not totals.has_committed(name):
            old = state.only(stored, changed)
            change = write_table(summed(_contribution(old, -1).unionByName(_contribution(changed, 1))), f"{staging}/change")
            buckets = totals.touched_buckets(change)
            before = totals.read(schema, buckets, change)
            totals.upsert(write_table(summed(before.unionByName(change)), f"{staging}/totals"), name, buckets)
        state.upsert(changed, name)

    run_batches(claim_stream, handle, checkpoint)
    return totals.read(schema).where(F.col("claim_count") > 0)
