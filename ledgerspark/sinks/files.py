"""Writers for tables and CSV datasets, compaction and single-file export.

Every writer goes through Spark's commit protocol, so a failed or retried task
never leaves partial files in the target, and returns the written data read
back, which also cuts the lineage of whatever produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV dialect of exported files: header, comma, '"' quoting with doubled inner
# quotes, UTF-8, null and empty text both as an empty field, values untrimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Digests are hexadecimal text, which this codec stores in half the space of the default one.
COMPRESSION = "zstd"


class ExportTooLargeError(RuntimeError):
    """Raised when a single-file export would exceed its row limit."""


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Write Parquet (optionally partitioned) and return the table read back."""
    # Static, whatever the session says: an overwrite leaves no partition of an earlier run behind.
    w = df.write.mode(mode).format("parquet").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.save(path)
    return df.sparkSession.read.parquet(path)


def folder_values(rows: DataFrame, column: str) -> list:
    """The distinct values of a partition column; a calendar or a bucket count bounds their number."""
    return sorted(r[0] for r in rows.select(column).where(F.col(column).isNotNull()).distinct().collect())


def overwrite_folders(rows: DataFrame, path: str, column: str, emptied: set, max_records_per_file: int | None = None) -> None:
    """Put ``rows`` in place of the folders ``column=value`` they fall in; all folders without rows keep their files.

    Those ``emptied`` lose their rows and keep one empty file.  ``rows`` may come from the table itself: Spark replaces
    the folders only after all rows are written.
    """
    writer = rows.write.mode("overwrite").partitionBy(column).option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)
    nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    for value in emptied:
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_folders(rows: DataFrame, path: str, column: str, values: list, staging: str, max_records_per_file: int | None = None) -> None:
    """Put ``rows`` in place of the folders ``column=value`` of a stored Parquet table; all other folders keep their files.

    ``rows`` may come from that table: they are written to ``staging`` first,
    since a folder can't be read and replaced at once.  A folder left without
    rows keeps one empty file.
    """
    ready = write_table(rows, staging)
    emptied = set(values) - set(folder_values(ready, column))
    overwrite_folders(ready.hint("rebalance", column), path, column, emptied, max_records_per_file)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_dataset(spark: SparkSession, path: str, data_columns: list[str], partition_by: list[str]) -> DataFrame:
    """Read a CSV dataset with explicit all-text schema; partition folders become columns.

    Values may hold line breaks, so each file is read by one task; exports bound their files.
    """
    schema = text_schema([*data_columns, *partition_by])
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


def write_csv_dataset(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
    dynamic: bool = False,
    cluster: bool = True,
) -> DataFrame:
    """Write header CSV partitioned by ``partition_by`` and return it read back.

    With ``cluster`` rows are first brought together by the partition columns,
    so each folder is written by few tasks and gets few files, while adaptive
    execution splits a hot month over several tasks;
    ``max_records_per_file`` bounds each file.  Without it every task writes
    its own file per folder (fast, many small files; see ``compact_dataset``).
    ``dynamic`` with mode overwrite replaces only the folders the batch has
    rows for.
    """
    if cluster:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).options(**CSV_OPTIONS).partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        w = w.option("partitionOverwriteMode", "static")
    w.csv(path)
    data_columns = [c for c in df.columns if c not in partition_by]
    return read_csv_dataset(df.sparkSession, path, data_columns, partition_by)


def export_single_file(df: DataFrame, path: str, row_limit: int | None = None) -> DataFrame:
    """Write all rows into exactly one CSV file with one header line.

    The rows are counted first and the export refuses to run above
    ``row_limit``.  Upstream work stays parallel; only the final write is one
    task (``repartition(1)``, not ``coalesce(1)``, which would also collapse
    the computation that feeds it).
    """
    if row_limit is not None:
        n = df.count()
        if n > row_limit:
            raise ExportTooLargeError(f"{n} rows exceed the single-file limit of {row_limit}")
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv_dataset(df.sparkSession, path, df.columns, [])


def dealt_to_files(source: DataFrame, partition_by: str, max_rows_per_file: int) -> DataFrame:
    """Rows as read from their files, dealt so that each task gets the rows of whole output files of one folder.

    A first pass counts the rows of each source file, which gives every row its
    place in its folder; the place names the output file.  The counts, one row per
    source file, are broadcast, so the rows themselves are shuffled once.
    """
    placed = source.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    files = placed.groupBy(partition_by, "_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(partition_by).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    shift = files.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    bucket = F.floor((F.col("_id") + F.col("_shift")) / max_rows_per_file)
    rows = placed.join(F.broadcast(shift), "_file").withColumn("_bucket", bucket).repartition(partition_by, "_bucket")
    return rows.select(*source.columns)


def compact_dataset(source: DataFrame, target: str, partition_by: str, max_rows_per_file: int) -> DataFrame:
    """Rewrite a dataset as read from its files into ``target``, with the fewest files of at most ``max_rows_per_file`` rows per folder.

    Nothing is sorted, and each output file is written by one task.
    """
    rows = dealt_to_files(source, partition_by, max_rows_per_file)
    return write_csv_dataset(rows, target, [partition_by], "overwrite", max_rows_per_file, cluster=False)
