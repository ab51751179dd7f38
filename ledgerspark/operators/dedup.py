"""Keep one row per key under a total order, so reruns agree.

Two formulations, both reduced map-side before the shuffle so a hot key (one
id holding a large share of the rows, or the group of null ids) reaches the
reducer as one row per map task, never as all of its rows:

* ``keep_top_by`` - ``row_number() = 1`` over the key; Spark plans it as a
  per-task ``WindowGroupLimit`` before the exchange and a final one after.
  Used for claim versions (measured faster than the aggregate).
* ``keep_min_by`` - ``min(struct(ordering..., payload...))`` per key as an
  aggregate; flags put nulls last and negation turns "latest"/"largest" into
  ascending order.  Used where the order mixes timestamps and lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.config import CLEAN_CLAIM_COLUMNS


FINE_PARTS = 8


def dealt_finely(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt by ``key`` into several times the usual number of parts, for steps that hold a whole part in memory.

    The number is given, as adaptive execution would merge the parts into few large ones.
    It passes ``spark.shuffle.sort.bypassMergeThreshold`` only where the usual number does:
    up to there a task writes each row straight to its part, above it first gathers its whole input in memory.
    """
    conf = df.sparkSession.conf
    usual = int(conf.get("spark.sql.shuffle.partitions"))
    straight = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(max(usual, min(FINE_PARTS * usual, straight)), key)


def asc_nulls_last(c: str | Column) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def desc_nulls_last_number(c: str | Column) -> list[Column]:
    """Largest first for a numeric column, nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -c]


def desc_nulls_last_date(c: str | Column) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -F.unix_date(c)]


def desc_nulls_last_timestamp(c: str | Column) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -F.unix_micros(c)]


def keep_min_by(
    df: DataFrame, keys: list[str], order: list[Column], payload: list[str]
) -> DataFrame:
    """One row per ``keys``: the payload of the row with the smallest ``order``.

    ``payload`` columns are appended to the ordering struct, so rows that tie on
    ``order`` are decided by their values and the choice is deterministic.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(f"_p_{p}") for p in payload]
    winner = F.min(F.struct(*fields)).alias("_w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_w._p_{p}").alias(p) for p in payload])


def keep_top_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (sort expressions)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def claim_version_sort() -> list[Column]:
    """Latest claim_date, then largest amount, then smallest id/region/priority; nulls last."""
    return [
        F.col("claim_date").desc_nulls_last(),
        F.col("claim_amount").desc_nulls_last(),
        F.col("policyholder_id").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("claim_priority").asc_nulls_last(),
        F.col("claim_type").asc_nulls_last(),
    ]


def claim_version() -> Column:
    """A claim row as a struct whose minimum is the version that ``keep_latest_claims`` keeps."""
    order = desc_nulls_last_date("claim_date") + desc_nulls_last_number("claim_amount")
    for c in ("policyholder_id", "region", "claim_priority", "claim_type"):
        order += asc_nulls_last(c)
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *CLEAN_CLAIM_COLUMNS[1:])


def winner_changes(rows: DataFrame, step: str) -> DataFrame:
    """Per claim_id and value of ``step``, the version that stood before that step and the one after it.

    Null steps come first.  Each step's rows are reduced to one version before
    the window, so a claim costs at most one row per step, however often it was sent.
    """
    own = rows.groupBy("claim_id", step).agg(F.min(claim_version()).alias("own"))
    w = Window.partitionBy("claim_id").orderBy(step)
    return own.select(
        "claim_id",
        step,
        F.min("own").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("own").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("after"),
    )


def keep_latest_claims(df: DataFrame) -> DataFrame:
    """One row per claim_id (null ids form one group) in clean-claim column order."""
    return keep_top_by(df.select(*CLEAN_CLAIM_COLUMNS), ["claim_id"], claim_version_sort())


def keep_latest_extract(
    df: DataFrame, key: str = "policyholder_id", tie_break: tuple[str, ...] = ("source_line", "source_file")
) -> DataFrame:
    """Per key, the row of the latest extracted_at, then the smallest ``tie_break`` columns."""
    order = desc_nulls_last_timestamp("extracted_at")
    for c in tie_break:
        order += asc_nulls_last(c)
    return keep_min_by(df, [key], order, ["policyholder_name", "region"])


def keep_first_loaded(df: DataFrame, key: str = "policyholder_id") -> DataFrame:
    """Per key, the first row in load order (extracted_at, then source_line)."""
    order = (
        asc_nulls_last("extracted_at")
        + asc_nulls_last("source_line")
        + asc_nulls_last("source_file")
    )
    return keep_min_by(df, [key], order, ["policyholder_name", "region"])


def drop_incomplete(df: DataFrame, critical: tuple[str, ...]) -> DataFrame:
    """Rows with every critical column non-null (empty strings are kept)."""
    cond = None
    for c in critical:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def missing_fields(critical: tuple[str, ...]) -> Column:
    """Sorted array of the names of null columns among ``critical``."""
    names = sorted(critical)
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in names]))
