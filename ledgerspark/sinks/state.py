"""A keyed state table that is rewritten only where a batch touches it.

Rows are spread over ``buckets`` hash buckets of the key
(``pmod(xxhash64(key), buckets)``), so a key never changes bucket and
rewriting the touched buckets is complete.  Every commit writes rows into a
fresh version folder and then appends one small log entry per bucket
``(version, bucket, batch_id, buckets, whole)``.  A whole version holds all rows
of its bucket.  An addition holds only the rows of keys that changed, of all buckets
together, so that a small batch writes few files; after ``MAX_ADDITIONS`` of them a bucket is written
whole again.  Readers take, per bucket, the newest whole version and the
additions since, in which a key's newest rows replace its earlier ones:

* a crash while writing data leaves an unlogged folder that nobody reads, so
  the table stays at its last committed version (nothing is lost or doubled);
* old versions are never modified, so a reader is never disturbed by a writer;
* a batch id that is already logged is skipped, which makes replays of the
  same micro-batch after a restart harmless.  Batch ids name their stream, as
  every stream counts its batches from 0;
* the bucket count is logged too, and a table can't be opened with another one,
  since a key's rows would then be sought in the wrong bucket.

The driver reads one row per bucket from the log, however many commits it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerspark.sinks.files import COMPRESSION

LOG_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("bucket", LongType(), False),
        StructField("batch_id", StringType(), True),
        StructField("buckets", LongType(), False),
        StructField("whole", BooleanType(), True),
    ]
)
BUCKET = "_bucket"
MAX_ADDITIONS = 16


class VersionedState:
    def __init__(self, spark: SparkSession, root: str, key: str | tuple[str, ...], buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.keys = (key,) if isinstance(key, str) else tuple(key)
        self.buckets = buckets
        stored = self.log().select("buckets").first()
        if stored and stored["buckets"] != buckets:
            raise ValueError(f"{self.root} has {stored['buckets']} buckets, not {buckets}")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def bucket_of(self, key: str | Column | None = None) -> Column:
        return F.pmod(F.xxhash64(*(self.keys if key is None else (key,))), F.lit(self.buckets)).cast("long")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _current(self, buckets: set[int] | None = None) -> list:
        """Per bucket, its newest whole version and the additions since (at most ``buckets`` rows)."""
        whole = F.max(F.when(F.coalesce("whole", F.lit(True)), F.col("version")))
        found = self.log().groupBy("bucket").agg(whole.alias("whole"), F.collect_set("version").alias("versions"))
        later = F.filter("versions", lambda v: v > F.coalesce("whole", F.lit(-1)))
        return [e for e in found.select("bucket", "whole", later.alias("added")).collect() if buckets is None or e["bucket"] in buckets]

    def has_committed(self, batch_id: str) -> bool:
        return self.log().where(F.col("batch_id") == batch_id).first() is not None

    def _next_version(self) -> int:
        row = self.log().agg(F.max("version").alias("v")).first()
        return 0 if row["v"] is None else row["v"] + 1

    def _same_key(self, other: str) -> Column:
        return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{other}{k}")) for k in self.keys])

    def without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """``rows`` whose key is not among ``keys``; null is a key like any other."""
        return rows.join(keys.select(*[F.col(k).alias(f"_not_{k}") for k in self.keys]), self._same_key("_not_"), "left_anti")

    def only(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """``rows`` whose key is among ``keys``; null is a key like any other."""
        return rows.join(keys.select(*[F.col(k).alias(f"_in_{k}") for k in self.keys]), self._same_key("_in_"), "left_semi")

    def read(self, schema: StructType, buckets: set[int] | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Current rows (optionally only of some buckets or some ``keys``), without the bucket column."""
        current = self._current(buckets)
        whole = [f"{self.root}/v={e['whole']}/{BUCKET}={e['bucket']}" for e in current if e["whole"] is not None]
        added = sorted({f"{self.root}/v={v}" for e in current for v in e["added"]})
        rows = self.spark.read.schema(schema).parquet(*whole) if whole else self.spark.createDataFrame([], schema)
        if not added:
            return rows if keys is None else self.only(rows, keys)
        versions = self.spark.read.option("basePath", self.root).schema(StructType([*schema, StructField("v", LongType())])).parquet(*added)
        # An addition holds rows of many buckets; those written whole since, or not asked for, have no use for theirs.
        since = {e["bucket"]: -1 if e["whole"] is None else e["whole"] for e in current}
        versions = versions.where(F.col("v") > F.get(F.lit([since.get(b) for b in range(self.buckets)]).cast("array<bigint>"), self.bucket_of()))
        if keys is not None:
            # Whole versions and additions meet the keys together, so that each is read once and only rows of the keys are ranked.
            if whole:
                versions = versions.unionByName(rows.withColumn("v", F.lit(-1).cast("long")))
            versions = self.only(versions, keys)
        if len(added) > 1 or (whole and keys is not None):
            newest = F.rank().over(Window.partitionBy(*self.keys).orderBy(F.desc("v")))
            versions = versions.withColumn("_rank", newest).where("_rank = 1")
        changed = versions.select(*schema.names)
        return self.without(rows, changed).unionByName(changed) if whole and keys is None else changed

    def commit(self, rows: DataFrame, batch_id: str | None = None, buckets: set[int] | None = None, whole: bool = True) -> int:
        """Write ``rows`` as the new content of every bucket they fall in; returns the version.

        Buckets without rows in ``rows`` keep their current version.  Callers
        that already know which buckets ``rows`` covers pass ``buckets``.  With
        ``whole`` off the rows replace only those of their own keys.
        """
        version = self._next_version()
        target = f"{self.root}/v={version}"
        if whole:
            # Each task gets whole buckets, adaptive execution splits a large one, files stay few.
            clustered = rows.withColumn(BUCKET, self.bucket_of()).hint("rebalance", BUCKET)
            clustered.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(BUCKET).parquet(target)
        else:
            rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(target)
        if buckets is None:
            written = self.spark.read.parquet(target)
            buckets = self._folders(written) if whole else self.touched_buckets(written)
        entries = [(version, b, batch_id, self.buckets, whole) for b in sorted(buckets)]
        if entries:
            self.spark.createDataFrame(entries, LOG_SCHEMA).repartition(1).write.mode("append").parquet(self.log_path)
        return version

    def upsert(self, rows: DataFrame, batch_id: str | None = None, buckets: set[int] | None = None) -> None:
        """Put ``rows`` in place of all stored rows with their keys; buckets of other keys are not written.

        Callers that already know which buckets ``rows`` fall in pass ``buckets``.
        """
        if buckets is None:
            buckets = self.touched_buckets(rows)
        if not buckets:
            return
        if any(len(e["added"]) >= MAX_ADDITIONS for e in self._current(buckets)):
            others = self.without(self.read(rows.schema, buckets), rows)
            self.commit(others.unionByName(rows), batch_id, buckets)
        else:
            self.commit(rows, batch_id, buckets, whole=False)

    def _folders(self, written: DataFrame) -> set[int]:
        """Buckets that a whole version has folders for, taken from its file names without reading rows."""
        return {int(file.rsplit("/", 2)[1].removeprefix(f"{BUCKET}=")) for file in written.inputFiles()}

    def touched_buckets(self, keys: DataFrame, key: str | None = None) -> set[int]:
        """Buckets of the given keys (bounded by the bucket count)."""
        rows = keys.select(self.bucket_of(key).alias("b")).distinct().collect()
        return {int(r["b"]) for r in rows}
