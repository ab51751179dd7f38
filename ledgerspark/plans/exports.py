"""The whole batch run and the gold exports (partitioned, single-file, typed, dynamic, append, compact)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerspark.config import CLAIM_TEXT_FIELDS, CRITICAL_CLAIM_COLUMNS, GOLD_COLUMNS, POLICYHOLDER_TEXT_FIELDS, TOTAL_TYPE
from ledgerspark.functions.derive import displayed_amount
from ledgerspark.functions.parse import amount_malformed, date_malformed, year_month
from ledgerspark.functions.text import region_group
from ledgerspark.operators.dedup import drop_incomplete
from ledgerspark.operators.enrich import gold_rows, left_enrich, typed_gold_rows
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.operators.quality import enforce_gate, gate_decision, quality_report
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.plans.quality import write_report
from ledgerspark.plans.stages import ClaimRun, clean_claims, latest_claims, policyholder_dimension
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import (
    compact_dataset,
    export_single_file,
    read_csv_dataset,
    write_csv_dataset,
    write_table,
)
from ledgerspark.sources.landing import ACCEPTED, REJECTED, classify_lines
from ledgerspark.sources.tables import read_table, table_path

PARTITION = "claim_period"
MAX_ROWS_PER_FILE = 1_000_000
GOLD_DATA_COLUMNS = [c for c in GOLD_COLUMNS if c != PARTITION]

# Fixed read schemas: business fields as text plus the load lineage the jobs order by.
CLAIMS_READ_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CLAIM_TEXT_FIELDS]
    + [
        StructField("source_file", StringType(), True),
        StructField("source_line", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
    ]
)
POLICYHOLDERS_READ_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in POLICYHOLDER_TEXT_FIELDS]
    + [
        StructField("source_file", StringType(), True),
        StructField("source_line", LongType(), True),
        StructField("extracted_at", TimestampType(), True),
    ]
)


@dataclass
class BatchRunResult:
    report: DataFrame
    decision: dict
    gold: DataFrame | None
    totals: DataFrame | None = None


class MalformedValueError(ValueError):
    """Raised when a run that allows no malformed text meets a malformed amount or date."""


def refuse_malformed(claims: DataFrame) -> None:
    """Raise ``MalformedValueError`` if any raw claim row has an amount or date that does not parse."""
    bad = claims.where(amount_malformed("claim_amount") | date_malformed("claim_date"))
    row = bad.select("source_file", "source_line", "claim_amount", "claim_date").first()
    if row:
        raise MalformedValueError(
            f"{row['source_file']}, line {row['source_line']}: amount {row['claim_amount']!r}, date {row['claim_date']!r}"
        )


def run_batch(spark: SparkSession, data_dir: str, output: str, **options) -> BatchRunResult:
    """The batch run over the raw tables of ``data_dir``; options as in ``run_batch_rows``."""
    claims_raw = spark.read.schema(CLAIMS_READ_SCHEMA).parquet(table_path(data_dir, "claim_records"))
    ph_raw = spark.read.schema(POLICYHOLDERS_READ_SCHEMA).parquet(table_path(data_dir, "policyholder_records"))
    return run_batch_rows(claims_raw, policyholder_dimension(ph_raw), output, **options)


def run_batch_rows(
    claims_raw: DataFrame,
    dimension: DataFrame,
    output: str,
    gate: bool = True,
    single_file: bool = False,
    single_file_row_limit: int | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    mode: str = "overwrite",
    on_malformed: str = "reject",
    control_totals: bool = False,
) -> BatchRunResult:
    """Raw claims -> clean claims and dimension (written) -> report (written) -> gate -> gold (written).

    A malformed amount or date counts as missing; with ``on_malformed``
    "fail" it ends the run before anything is written.  With ``gate`` on, a failed ERROR rule raises ``QualityGateError`` after the
    report is written and before any gold is written.  Gold is written as
    Parquet partitioned by claim_period, which keeps null and empty text apart.
    A rerun replaces it; with ``mode`` "append" earlier gold stays and this
    run's rows are added.

    ``control_totals`` adds rows and claimed money per claim month after each
    stage, written too.  The latest version of every claim is then stored on
    the way, so that no stage is computed twice.
    """
    if on_malformed not in ("reject", "fail"):
        raise ValueError("on_malformed must be 'reject' or 'fail'")
    if on_malformed == "fail":
        refuse_malformed(claims_raw)
    spark = claims_raw.sparkSession
    latest = latest_claims(claims_raw)
    if control_totals:
        latest = write_table(latest, f"{output}/claims_latest")
    clean = write_table(drop_incomplete(latest, CRITICAL_CLAIM_COLUMNS), f"{output}/claims_clean")
    dim = write_table(dimension, f"{output}/policyholders")
    joined = write_table(left_enrich(clean, dim, with_match_flag=True), f"{output}/joined")
    report = write_report(quality_report(spark, joined), f"{output}/dq_report")
    decision = enforce_gate(gate_decision(report), enabled=gate)
    gold = gold_rows(joined).hint("rebalance", PARTITION)
    write_table(gold, f"{output}/gold", [PARTITION], mode, max_rows_per_file)
    written = spark.read.schema(gold.schema).parquet(f"{output}/gold")
    if single_file:
        export_single_file(written.select(*GOLD_COLUMNS), f"{output}/gold_single", single_file_row_limit)
    totals = None
    if control_totals:
        stages = {"loaded": normalize_claims(claims_raw), "latest": latest, "clean": clean}
        amounts = written.select(PARTITION, displayed_amount("claim_amount").alias("claim_amount"))
        by_stage = [monthly_control_totals(rows, year_month("claim_date"), stage) for stage, rows in stages.items()]
        by_stage.append(monthly_control_totals(amounts, F.col(PARTITION), "gold"))
        totals = write_table(reduce(DataFrame.unionByName, by_stage), f"{output}/control_totals")
    return BatchRunResult(report, decision, written.select(*GOLD_COLUMNS), totals)


def monthly_control_totals(rows: DataFrame, month: Column, stage: str) -> DataFrame:
    """Number of rows and exact sum of ``claim_amount`` per month; rows without a date are one group."""
    total = F.coalesce(F.sum(F.col("claim_amount").cast(TOTAL_TYPE)), F.lit(0)).cast(TOTAL_TYPE)
    return rows.groupBy(month.alias(PARTITION)).agg(F.count("*").alias("row_count"), total.alias("amount_total")).select(
        F.lit(stage).alias("stage"), PARTITION, "row_count", "amount_total"
    )


def batch_run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and claimed money per claim month from load to written gold, as the batch run itself reports them."""
    return run_batch(spark, data_dir, run_dir(spark, "control_totals"), gate=False, control_totals=True).totals


def claims_batch_etl(spark: SparkSession, data_dir: str, gate: bool = True) -> DataFrame:
    """The whole batch run; with the gate on (default) it stops when an ERROR rule fails."""
    return run_batch(spark, data_dir, run_dir(spark, "batch_run"), gate=gate).gold


def claims_batch_etl_gate_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run with the gate switched off: report written, gold always written."""
    return claims_batch_etl(spark, data_dir, gate=False)


CLAIMS_FILE_END = "claims_data.csv"
POLICYHOLDERS_FILE_END = "policyholder_data.csv"


def run_delivered_files(lines: DataFrame, output: str, **options) -> BatchRunResult:
    """The batch run over delivered CSV files, given as raw text lines; options as in ``run_batch_rows``.

    Claims and policyholder files are told apart by the end of their names;
    other files are ignored.  Lines with a wrong field count go to
    ``output``/quarantine.  Per policyholder the latest file wins, then the
    smallest file name, then the lowest line.
    """
    claims, holders = (
        classify_lines(lines.where(F.col("file_name").endswith(end)), names)
        for end, names in ((CLAIMS_FILE_END, CLAIM_TEXT_FIELDS), (POLICYHOLDERS_FILE_END, POLICYHOLDER_TEXT_FIELDS))
    )
    refused = [
        rows.where(F.col("kind") == REJECTED).select(
            "file_name",
            "line_no",
            "line_text",
            F.when(F.col("n_fields") > len(names), F.lit("long_row")).otherwise(F.lit("short_row")).alias("reason"),
        )
        for rows, names in ((claims, CLAIM_TEXT_FIELDS), (holders, POLICYHOLDER_TEXT_FIELDS))
    ]
    write_table(refused[0].unionByName(refused[1]), f"{output}/quarantine")
    lineage = {"file_name": "source_file", "line_no": "source_line"}
    holders = holders.where(F.col("kind") == ACCEPTED).withColumnsRenamed(lineage | {"file_arrived_at": "extracted_at"})
    claims = claims.where(F.col("kind") == ACCEPTED).withColumnsRenamed(lineage)
    dimension = policyholder_dimension(holders, tie_break=("source_file", "source_line"))
    return run_batch_rows(claims, dimension, output, **options)


def csv_batch_run(
    spark: SparkSession, data_dir: str, gate: bool = False, mode: str = "overwrite", on_malformed: str = "reject"
) -> DataFrame:
    """Gold from the delivered claims and policyholder files, written and returned."""
    lines = read_table(spark, data_dir, "delivery_lines")
    return run_delivered_files(lines, run_dir(spark, "csv_batch"), gate=gate, mode=mode, on_malformed=on_malformed).gold


def gold_by_month(joined: DataFrame) -> DataFrame:
    """Gold rows of joined claims, brought together by claim month.

    Digests and display texts are made after the shuffle, so that it carries neither.
    """
    return gold_rows(joined.withColumn(PARTITION, year_month("claim_date")).hint("rebalance", PARTITION))


def gold_partitioned_export(spark: SparkSession, data_dir: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Gold as header CSV, one folder per claim_period, bounded files; returns it read back."""
    gold = gold_by_month(ClaimRun(spark, data_dir).joined())
    return write_csv_dataset(gold, f"{run_dir(spark, 'gold_export')}/gold", [PARTITION], "overwrite", max_rows_per_file, cluster=False)


REGION_FOLDER = "region_group"


def gold_by_region_month_export(spark: SparkSession, data_dir: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Gold as header CSV in one folder per region group and claim month, bounded files; read back.

    Folders are keyed by ``region_group`` (an allowed region in upper case,
    else UNASSIGNED), so a regional team reads only its own folders and the
    folder count stays five per month whatever region text arrives; the
    claim's own region text is kept unchanged inside the files.  Rows are
    clustered by group and month, and the folders of a large region are
    written by several tasks, each file at most
    ``max_rows_per_file`` rows.
    """
    gold = ClaimRun(spark, data_dir).gold()
    keyed = gold.withColumn(REGION_FOLDER, region_group("region"))
    path = f"{run_dir(spark, 'gold_region_export')}/gold"
    return write_csv_dataset(keyed, path, [REGION_FOLDER, PARTITION], "overwrite", max_rows_per_file)


def gold_single_file_export(spark: SparkSession, data_dir: str, row_limit: int = 50_000_000) -> DataFrame:
    """Gold as exactly one CSV file with one header; refuses to run above ``row_limit`` rows."""
    gold = ClaimRun(spark, data_dir).gold()
    return export_single_file(gold, f"{run_dir(spark, 'gold_single')}/gold", row_limit)


def gold_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with decimal amount and date, written as Parquet partitioned by claim_period."""
    typed = typed_gold_rows(ClaimRun(spark, data_dir).joined()).hint("rebalance", PARTITION)
    return write_table(typed, f"{run_dir(spark, 'gold_typed')}/gold", partition_by=[PARTITION])


def landed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows built from the accepted landed rows alone, joined to the same policyholders and brought together by claim month."""
    run = ClaimRun(spark, data_dir)
    landed_clean = clean_claims(landed_claim_rows(spark, data_dir))
    return gold_by_month(left_enrich(landed_clean, run.dimension(), run.broadcast))


def _existing_and_batch(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    path = f"{run_dir(spark, job)}/gold"
    write_csv_dataset(gold_by_month(ClaimRun(spark, data_dir).joined()), path, [PARTITION], "overwrite", cluster=False)
    return path, landed_gold(spark, data_dir)


def sink_dynamic_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace only the claim_period folders the landed batch has rows for; returns the whole output."""
    path, batch = _existing_and_batch(spark, data_dir, "gold_dynamic")
    return write_csv_dataset(batch, path, [PARTITION], "overwrite", dynamic=True, cluster=False)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed batch to the partitioned gold output; returns the whole output."""
    path, batch = _existing_and_batch(spark, data_dir, "gold_append")
    return write_csv_dataset(batch, path, [PARTITION], "append", cluster=False)


def compact_partitions(spark: SparkSession, data_dir: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """The partitioned gold export rewritten into the fewest bounded files per folder."""
    source = gold_partitioned_export(spark, data_dir, max_rows_per_file)
    return compact_dataset(source, f"{run_dir(spark, 'gold_compact')}/gold", PARTITION, max_rows_per_file)


def read_gold_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned gold CSV export back (claim_period from the folder names)."""
    return read_csv_dataset(spark, path, GOLD_DATA_COLUMNS, [PARTITION]).select(F.col("*"))
