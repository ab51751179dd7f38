"""Ids that are at most one typing error apart, found without comparing all with all.

Two texts are at most one insertion, deletion or replacement apart only if they
agree once a character is left out of one or both.  Each text is therefore
listed under itself and under every form that lacks one character, and only
texts that meet in such a form are compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shorter_forms(text: Column) -> Column:
    """The text, and the text without each of its characters."""
    size = F.length(text)
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    return F.array_distinct(F.when(size > 0, F.concat(F.array(text), cut)).otherwise(F.array(text)))


def one_error_apart(left: DataFrame, right: DataFrame, left_id: str, right_id: str) -> DataFrame:
    """All pairs of distinct ids at most one edit apart, with ``distance`` 0 or 1; ASCII letters are equal in both cases."""

    def listed(ids: DataFrame, name: str, folded: str) -> DataFrame:
        own = ids.select(name, F.translate(name, ascii_lowercase, ascii_uppercase).alias(folded)).where(F.col(name).isNotNull()).distinct()
        return own.select("*", F.explode(shorter_forms(F.col(folded))).alias("form"))

    met = listed(left, left_id, "_left").join(listed(right, right_id, "_right"), "form")
    distance = F.levenshtein("_left", "_right", 1).alias("distance")
    return met.select(left_id, right_id, distance).where(F.col("distance") >= 0).distinct()
