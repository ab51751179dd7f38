"""Groups of rows that agree on some columns and lie close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def close_groups(rows: DataFrame, keys: list[str], day: str, row_id: str, max_gap: int) -> DataFrame:
    """Rows in groups of two or more, with ``group_id`` (the smallest ``row_id``) and ``group_size``.

    Rows with equal ``keys`` form one group as long as each is dated at most
    ``max_gap`` days after the one before.  Rows without a key or day are in
    none.  The windows run over one row per key and day, so a key that holds
    many of the rows costs no more than its calendar.
    """
    days = rows.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_rows"), F.min(row_id).alias("_first"))
    in_order = Window.partitionBy(*keys).orderBy(day)
    starts = F.coalesce(F.date_diff(day, F.lag(day).over(in_order)) > max_gap, F.lit(True))
    numbered = days.withColumn("_start", starts.cast("int")).withColumn("_group", F.sum("_start").over(in_order))
    group = Window.partitionBy(*keys, "_group")
    groups = numbered.select(*keys, day, F.min("_first").over(group).alias("group_id"), F.sum("_rows").over(group).alias("group_size"))
    return rows.join(groups.where("group_size > 1"), [*keys, day]).select(*rows.columns, "group_id", "group_size")
