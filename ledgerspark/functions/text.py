"""Text normalisation expressions (JVM built-ins, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import ALLOWED_REGIONS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner text stay."""
    return F.trim(_col(c))


def title_case(c: str | Column) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word.

    'north-east' gives 'North-east'.  Applying it twice changes nothing.
    """
    return F.initcap(F.lower(_col(c)))


def normalize_region(c: str | Column) -> Column:
    """Region as the jobs compare it: space-trimmed, then title-cased."""
    return title_case(trim_spaces(c))


def region_allowed(normalized: str | Column, allowed=ALLOWED_REGIONS) -> Column:
    """Whether the upper-cased normalised region is in the allowed set (null stays null)."""
    return F.upper(_col(normalized)).isin(list(allowed))


def region_outside_domain(normalized: str | Column, allowed=ALLOWED_REGIONS) -> Column:
    """True for a non-null region outside the allowed set, false otherwise (never null)."""
    c = _col(normalized)
    return c.isNotNull() & ~F.upper(c).isin(list(allowed))


UNASSIGNED_REGION = "UNASSIGNED"


def region_group(normalized: str | Column, allowed=ALLOWED_REGIONS) -> Column:
    """The allowed region a value names, in upper case, or UNASSIGNED (null and out-of-domain text)."""
    c = _col(normalized)
    return F.when(c.isNotNull() & F.upper(c).isin(list(allowed)), F.upper(c)).otherwise(F.lit(UNASSIGNED_REGION))
