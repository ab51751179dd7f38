"""Versioned dimensions, point-in-time snapshots and change detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parse import year_month
from ledgerspark.operators.dedup import asc_nulls_last, keep_min_by


def same_values(cols: list[str], left_prefix: str = "", right_prefix: str = "_prev_") -> Column:
    """Null-safe equality of several columns (null equals null)."""
    cond = None
    for c in cols:
        eq = F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def attribute_history(
    rows: DataFrame, key: str, time_col: str, attrs: list[str], tie_break: list[str]
) -> DataFrame:
    """Slowly changing history: one row per period in which ``attrs`` stayed the same.

    ``rows`` may hold several rows per (key, time); the one smallest by
    ``tie_break`` stands for that time.  A version starts at a key's first time
    and wherever the attributes differ from the previous time's (null equals
    null; a return to earlier values is a new version).  The window runs per
    key over one row per time, so its size is bounded by the number of
    snapshots, not by the data volume.
    """
    order = []
    for c in tie_break:
        order += asc_nulls_last(c)
    per_time = keep_min_by(rows, [key, time_col], order, attrs)
    w = Window.partitionBy(key).orderBy(time_col)
    prev = [F.lag(a).over(w).alias(f"_prev_{a}") for a in attrs]
    marked = per_time.select(key, time_col, *attrs, *prev, F.row_number().over(w).alias("_n"))
    starts = marked.where((F.col("_n") == 1) | ~same_values(attrs))
    wv = Window.partitionBy(key).orderBy(time_col)
    valid_to = F.lead(time_col).over(wv)
    return starts.select(
        key,
        *attrs,
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def changed_months(old: DataFrame, new: DataFrame, key: str, date_col: str, compare: list[str]) -> DataFrame:
    """Months touched by keys added, removed or changed between two versions of a keyed table.

    A changed key touches the month of its old and of its new row; it counts
    once per touched month.
    """
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    both = o.join(n, key, "full")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    same = same_values(compare, left_prefix="_o_", right_prefix="_n_")
    kind = (
        F.when(~in_old, F.lit("added"))
        .when(~in_new, F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    months = F.array_distinct(
        F.array_compact(F.array(year_month(f"_o_{date_col}"), year_month(f"_n_{date_col}")))
    )
    touched = both.select(kind.alias("kind"), months.alias("months")).where(F.col("kind").isNotNull())
    exploded = touched.select("kind", F.explode("months").alias("year_month"))
    return exploded.groupBy("year_month").agg(
        F.count_if(F.col("kind") == "added").alias("claims_added"),
        F.count_if(F.col("kind") == "removed").alias("claims_removed"),
        F.count_if(F.col("kind") == "changed").alias("claims_changed"),
    )
